"""Queries that run the operators with production parameters on the tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    sharding,
    toxicity,
    vector_search,
)
from starmart.llm.classifier import SubwordClassifier

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "7m"

SHARDS = 16
NEIGHBOURS = 20
VECTOR_SCALE = 64
QUERY_SPACING = 20
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
JOIN_SHINGLE_WORDS = 4
JOIN_THRESHOLD = 0.85
# (number of folds, index of the fold held out for evaluation)
TOXICITY_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (5, 0)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns, the copies of a single batch use hundreds of megabytes of
    off-heap memory per executor.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `conversations`. Also calls `limit_arrow_batch_size`."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 16 size-balanced shards, with each document's position, size and checksum."""
    return sharding.shard_by_bytes(
        read_table(spark, folder, "documents"), SHARDS
    ).select(
        "doc_id",
        sharding.document_size("text").alias("size"),
        F.expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate that is true when a row's `doc_id` hashes to the given fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} = {fold}")


def toxicity_model(spark: SparkSession, folder: str) -> SubwordClassifier:
    """Train a toxicity model on the labelled documents outside the test fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    return toxicity.train_toxicity_model(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, its predicted label and a held-out flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder), "score"
    )
    return _verdicts(scored, in_fold(*TOXICITY_TEST_FOLD), toxicity.THRESHOLD)


def quality_model(spark: SparkSession, folder: str) -> SubwordClassifier:
    """Train a quality model on the labelled documents outside the test fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))
    return quality.train_quality_model(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and a held-out flag."""
    scored = quality.score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder), "score"
    )
    return _verdicts(scored, in_fold(*QUALITY_TEST_FOLD), quality.THRESHOLD)


def _verdicts(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and count the lines removed from each document."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_join.similarity_groups(
        read_table(spark, folder, "documents"), JOIN_SHINGLE_WORDS, JOIN_THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by fixed-point inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id",
        vector_search.quantize_vector("embedding", VECTOR_SCALE).alias("vector"),
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return vector_search.top_inner_products(vectors, queries, NEIGHBOURS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    documents = read_table(spark, folder, "documents")
    chunks = packing.split_into_chunks(
        documents, bpe.WordBpe(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), bpe.WordBpe()
    ).select(
        "doc_id",
        bpe.token_count("tokens.ids").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
