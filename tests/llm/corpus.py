"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def table(
    spark: SparkSession, schema_ddl: str, rows, num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `rows` and a DDL schema string such as `"id int, name string"`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(num_partitions)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` synthetic words of one to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: random.Random, word_count: int) -> str:
    """Generate a sentence of `word_count` synthetic words."""
    return " ".join(random_words(rng, word_count)).capitalize() + "."
