"""Quality classifier that separates well-formed prose from low-quality text.

Case and punctuation are preserved because they signal all-caps text, symbol runs and navigation menus. Word
bigrams capture patterns that unigrams miss, such as repeated words.
"""

from pyspark.sql import DataFrame

from starmart.llm.classifier import ClassifierConfig, SubwordClassifier, train
from starmart.llm.subwords import SubwordHasher

CLASSIFIER_CONFIG = ClassifierConfig(
    SubwordHasher((3, 4), word_pairs=True, bucket_bits=20), learning_rate=8.0
)
THRESHOLD = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    recipe: ClassifierConfig = CLASSIFIER_CONFIG,
) -> SubwordClassifier:
    """Train on the `text` of documents whose `doc_id` has a `quality` label of 0 or 1; see `classifier.train`."""
    return train(documents, labels, "quality", recipe)


def score_quality(
    documents: DataFrame, model: SubwordClassifier, name: str = "quality"
) -> DataFrame:
    """Add column `name` with the probability that each document's full `text` is high quality.

    The score depends only on the text, so identical texts get identical scores; null is treated as empty. All rows
    and columns are preserved, except that an existing column `name` is overwritten.
    """
    return documents.withColumn(name, model.probability("text"))


def drop_low_quality(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents whose `score_quality` score is at least `threshold`, leaving their columns unchanged."""
    return documents.filter(model.probability("text") >= threshold)
