"""Predefined queries on the raw feeds in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.delivery import Delivery, count_feed_rows, landing_path
from starmart.sources.parquet import ParquetSource


def raw_players(spark: SparkSession, folder: str) -> DataFrame:
    """Read the players feed as stored, without any type conversion."""
    return ParquetSource(spark, landing_path(folder, "players")).read()


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four feeds, validate their required columns, and return the row counts for each."""
    return count_feed_rows(Delivery.landed(spark, folder))
