"""Tests that results are identical when recomputed after all executor state is lost."""

import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    chat,
    jaccard_join,
    line_dedup,
    packing,
    sharding,
    vector_search,
)
from tests.llm.corpus import documents, random_sentence
from tests.support import collect_sorted


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does for a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def shards(docs):
    return sharding.shard_by_bytes(docs, 3, tolerance=0.2)


def sequences(docs):
    return packing.pack_chunks(
        docs.withColumn("length", F.length("text")), 1000, key=["doc_id"], pool_size=20
    )


def conversations(docs):
    return chat.format_conversations(
        docs.selectExpr("1 conv_id", "0 turn", "'user' role", "text"), turns_per_part=7
    )


def neighbours(docs):
    vectors_df = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id % 3, length(text) % 2) AS vector"
    )
    return vector_search.top_inner_products(vectors_df, vectors_df, 3, index_block=20)


@pytest.mark.parametrize(
    "operator",
    [
        shards,
        sequences,
        conversations,
        neighbours,
        line_dedup.remove_repeated_lines,
        jaccard_join.similarity_groups,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, rng, operator):
    texts = [random_sentence(rng, 40) for _ in range(20)]
    result_df = operator(
        documents(spark, [*texts, *texts, *(f"{text}\nMore." for text in texts)])
    )
    expected = collect_sorted(result_df)
    simulate_executor_loss(spark)
    assert expected and collect_sorted(result_df) == expected
