"""Binary text classifier with mean-pooled subword embeddings and a linear softmax layer (Joulin et al., 2017).

The embeddings and output layer are trained jointly with stochastic gradient descent in NumPy, on a bounded
sample of labelled documents. Scoring uses the full text and requires no shuffle.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import offsets_to_segment_ids
from starmart.llm.columns import map_slices, text_or_empty
from starmart.llm.subwords import PADDING, SubwordHasher
from starmart.storage.files import FileSystem, literal_path
from starmart.storage.scratch import checkpoint

FeatureBag = tuple[np.ndarray, np.ndarray]

_MODEL_ARRAYS = {
    "buckets": "long",
    "embeddings": "float",
    "output": "float",
    "bias": "float",
}
_HEAD_FILE = "_head.json"
_OUTPUT_LEARNING_RATE = 0.02
_BIAS_LEARNING_RATE = 0.1
_ERROR_TOLERANCE = 1e-3
_MIN_STEP_SIZE = 1e-7
_MIN_RATE_SCALE = 1e-4
# G-test critical value for the association between a bucket and a class, at about p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature extraction settings and training hyperparameters.

    Attributes:
        learning_rate: Approximate initial change in a fully misclassified example's log-odds. Decays to 0.
        selective: Whether to scale each bucket's learning rate by the strength of its class association. Useful
            when a few words in a long text determine the label.
        dropout: Fraction of a text's buckets dropped at each step, so the model learns to match partial words.
        epochs, min_steps: Minimum number of passes over the sample and minimum number of training steps.
        sample_documents, sample_bytes: Per-class limits on the training sample. Texts are never truncated.
    """

    hasher: SubwordHasher
    dimensions: int = 8
    learning_rate: float = 1.0
    selective: bool = False
    dropout: float = 0.0
    epochs: int = 4
    min_steps: int = 6_000
    sample_documents: int = 2_000
    sample_bytes: int = 8 << 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Trained model holding `embeddings` for the `buckets` with non-zero vectors and one output row per class."""

    hasher: SubwordHasher
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text_col: str | Column) -> Column:
        """Return the probability that each text has label 1. Null, empty or blank texts are scored by the bias alone.

        The output layer is linear, so it is applied to the embeddings once and executors receive one weight per bucket.
        """
        hasher = self.hasher
        bias = float(self.bias[1] - self.bias[0])
        log_odds = np.zeros(1 << hasher.bucket_bits, np.float32)
        log_odds[self.buckets] = self.embeddings @ (self.output[1] - self.output[0])

        def score(texts: pa.Array) -> pa.Array:
            total, count = np.zeros(len(texts)), PADDING
            for buckets, offsets in hasher.features(texts):
                total += np.bincount(
                    offsets_to_segment_ids(offsets), log_odds[buckets], len(texts)
                )
                count = count + np.diff(offsets)
            return pa.array(np.exp(-np.logaddexp(0, -(total / count + bias))))

        return map_slices(score, text_or_empty(text_col), "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet in a new directory."""
        offsets = np.arange(len(self.buckets) + 1) * self.output.shape[1]
        vectors = pa.ListArray.from_arrays(offsets, self.embeddings.ravel())
        spark.createDataFrame(
            pa.table({"bucket": self.buckets, "vector": vectors})
        ).write.parquet(path)
        head = {
            "hasher": asdict(self.hasher),
            "output": self.output.tolist(),
            "bias": self.bias.tolist(),
        }
        FileSystem(spark, path).create_text(f"{path}/{_HEAD_FILE}", json.dumps(head))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        """Load a model written by `save`."""
        head = json.loads(FileSystem(spark, path).read_text(f"{path}/{_HEAD_FILE}"))
        hasher = SubwordHasher(**head["hasher"])
        output = np.float32(head["output"])
        bias = np.float32(head["bias"])
        table = spark.read.parquet(literal_path(path)).toArrow()
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, output.shape[1])
        )
        return cls(hasher, table["bucket"].to_numpy(), vectors, output, bias)


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    config: ClassifierConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SubwordClassifier:
    """Train a classifier on the output of `sample_training_data` in a single task, collecting only the model.

    A single-class sample biases every prediction towards that class. An empty sample makes every probability 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        texts = pa.array([row[2] for row in rows], pa.string())
        labels = np.array([row[0] for row in rows], int)
        model = fit(texts, labels, config)
        yield pa.record_batch(
            {name: [getattr(model, name).ravel()] for name in _MODEL_ARRAYS}
        )

    sample_df = sample_training_data(
        docs_df, labels_df, label_col, config, id_col, text_col
    )
    schema = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in _MODEL_ARRAYS.items()
    )
    model_table = sample_df.coalesce(1).mapInArrow(fit_partition, schema).toArrow()
    if not len(model_table):
        return fit(pa.array([], pa.string()), np.array([], int), config)
    buckets, embeddings, output, bias = (
        column[0].values.to_numpy() for column in model_table.columns
    )
    shape = (-1, config.dimensions)
    return SubwordClassifier(
        config.hasher, buckets, embeddings.reshape(shape), output.reshape(shape), bias
    )


def sample_training_data(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    config: ClassifierConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample documents labelled 0 or 1 in `labels_df`, returning `label`, a pseudorandom `rank` and `text`.

    Ids are selected per class in hash order, up to the configured limits, so the sample is independent of
    partitioning and row order. Rows with a null id or any other label are ignored, rows are deduplicated,
    and null text is treated as empty.
    """
    rank = F.xxhash64("id", F.lit(config.seed))
    labelled_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    ).dropna()
    negative_df, positive_df = (
        labelled_df.filter(F.col("label") == class_label)
        .distinct()
        .orderBy(rank)
        .limit(config.sample_documents)
        for class_label in (0, 1)
    )
    texts_df = docs_df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grouped = texts_df.join(F.broadcast(negative_df.union(positive_df)), "id").groupBy(
        "label", rank.alias("rank")
    )
    candidates_df = checkpoint(grouped.agg(F.min(text_or_empty("text")).alias("text")))
    candidates_df = candidates_df.filter(F.octet_length("text") <= config.sample_bytes)

    sizes = sorted(
        candidates_df.select("label", "rank", F.octet_length("text")).collect()
    )
    within_budget = F.lit(False)
    for class_label in 0, 1:
        class_sizes = [
            (rank, size) for label, rank, size in sizes if label == class_label
        ]
        if count := sum(
            total <= config.sample_bytes
            for total in accumulate(size for _, size in class_sizes)
        ):
            within_budget |= (F.col("label") == class_label) & (
                F.col("rank") <= class_sizes[count - 1][0]
            )
    return candidates_df.filter(within_budget)


def fit(
    texts: pa.Array, labels: np.ndarray, config: ClassifierConfig
) -> SubwordClassifier:
    """Fit a classifier by minimising cross-entropy with per-example SGD.

    Each update is divided by the squared norm of the feature bag so that long and short texts train equally fast.
    """
    rng = np.random.default_rng(config.seed)
    num_buckets = 1 << config.hasher.bucket_bits
    prior = (np.bincount(labels, minlength=2) + 0.5) / (len(labels) + 1)
    if config.selective:
        rate_scales = _compute_rate_scales(
            config.hasher.bags(texts), labels, prior, num_buckets
        )
    else:
        rate_scales = np.ones(num_buckets, np.float32)
    # Buckets with a negligible learning rate keep a zero embedding, so pruning them does not change any mean.
    trainable = rate_scales >= _MIN_RATE_SCALE
    bags = [
        (indices[trainable[indices]], weights[trainable[indices]])
        for indices, weights in config.hasher.bags(texts)
    ]
    used_buckets = _reindex_buckets(bags, num_buckets)
    rate_scales = rate_scales[used_buckets]

    embeddings = np.zeros((len(used_buckets), config.dimensions), np.float32)
    bias = np.log(prior, dtype=np.float32)
    output = rng.standard_normal((2, config.dimensions), np.float32)
    output /= np.linalg.norm(output[1] - output[0])

    epochs = max(config.epochs, -(-config.min_steps // max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example in enumerate(order):
        indices, weights = bags[example]
        if config.dropout:
            weights = weights * (rng.random(len(weights), np.float32) >= config.dropout)
        vectors = embeddings.take(indices, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        if abs(error[0]) < _ERROR_TOLERANCE:
            continue
        error *= 1 - step / len(order)
        step_sizes = rate_scales[indices] * weights
        step_sizes *= config.learning_rate / (step_sizes @ weights + _MIN_STEP_SIZE)
        embeddings[indices] = vectors - np.outer(step_sizes, error @ output)
        output -= (
            _OUTPUT_LEARNING_RATE / (1 + hidden @ hidden) * np.outer(error, hidden)
        )
        bias -= _BIAS_LEARNING_RATE * error
    nonzero = embeddings.any(axis=1)
    return SubwordClassifier(
        config.hasher, used_buckets[nonzero], embeddings[nonzero], output, bias
    )


def _reindex_buckets(bags: list[FeatureBag], num_buckets: int) -> np.ndarray:
    """Remap the bucket ids in `bags` to dense indices in place and return the original id of each index."""
    is_used = np.zeros(num_buckets, bool)
    for indices, _ in bags:
        is_used[indices] = True
    dense_indices = is_used.cumsum(dtype=np.int32) - 1
    for indices, _ in bags:
        indices[:] = dense_indices[indices]
    return np.flatnonzero(is_used)


def _compute_rate_scales(
    bags: Iterable[FeatureBag], labels: np.ndarray, prior: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rate scales in [0, 1]: the squared log-odds ratio, weighted by G-test significance."""
    doc_counts = np.zeros((2, num_buckets), np.int32)
    for (indices, _), label in zip(bags, labels):
        doc_counts[label, indices] += 1
    rate_scales = np.zeros(num_buckets, np.float32)
    prior = prior[:, None]
    for buckets in np.array_split(np.flatnonzero(doc_counts.any(axis=0)), 16):
        observed = doc_counts[:, buckets]
        g_stat = 2 * (
            observed * np.log(np.maximum(observed, 1) / (prior * observed.sum(axis=0)))
        ).sum(axis=0)
        smoothed = np.log(observed / prior + 2)
        rate_scales[buckets] = (smoothed[1] - smoothed[0]) ** 2 * (
            g_stat / (g_stat + _SIGNIFICANCE_THRESHOLD)
        ) ** 4
    return rate_scales / (rate_scales.max() or 1)
