"""Toxicity scoring and filtering for documents.

Words are lowercased and stripped of sentence punctuation, but keep digits and symbols. Obfuscated spellings such as
`1diot`, `idiooot` and `id*ot` therefore stay single words and share character n-gram vectors with the original.
"""

from pyspark.sql import DataFrame

from starmart.llm.classifier import ClassifierConfig, SubwordClassifier, train
from starmart.llm.subwords import SubwordHasher

RECIPE = ClassifierConfig(
    SubwordHasher((3, 4, 5, 6), lower_case=True, separators='.,;:!?"()[]'),
    selective=True,
    dropout=0.3,
)
THRESHOLD = 0.3


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, recipe: ClassifierConfig = RECIPE
) -> SubwordClassifier:
    """Train on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1. See `classifier.train`."""
    return train(documents, labels, "toxic", recipe)


def score_toxicity(
    documents: DataFrame, model: SubwordClassifier, name: str = "toxicity"
) -> DataFrame:
    """Add a column with the probability that each document's full `text` is toxic.

    The score depends only on the text, so identical texts get identical scores. Null is scored as an empty string.
    All rows and columns are preserved, except that an existing column called `name` is overwritten.
    """
    return documents.withColumn(name, model.probability("text"))


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents whose `score_toxicity` score is below `threshold`, leaving their columns unchanged."""
    return documents.filter(model.probability("text") < threshold)
