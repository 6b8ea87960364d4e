"""Test helpers for comparing results and inspecting query plans."""

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.schema import create_local_df


def data_folder(scale_factor: str) -> str:
    """Return the landing directory containing the sample feeds for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the landing directory."""
    connection = duckdb.connect()
    for path in Path(landing_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first. Select only `columns` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_matches_sql(df: DataFrame, sql: str, landing_dir: str) -> None:
    """Assert that `df` has the same columns and rows as DuckDB's result for `sql`, ignoring row order."""
    with connect(landing_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = sorted(result.fetchall(), key=_sort_key)
    actual = collect_sorted(df)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame with a DDL schema such as `"id int, name string"`."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    stages = {}
    for job_id in jvm_context.statusTracker().getJobIdsForTag(job_tag):
        job_stages = dict(
            _retained_stages(
                status_store, sc.statusTracker().getJobInfo(job_id).stageIds
            )
        )
        completed_count = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert (
            completed_count >= status_store.job(job_id).numCompletedStages()
        ), "Spark has forgotten stages that ran"
        stages.update(job_stages)
    return list(stages.values())


def _retained_stages(status_store, stage_ids) -> Iterator[tuple]:
    """Yield (stage ID, last attempt) for each stage still in the status store.

    At the retention limit, Spark evicts skipped stages first, regardless of age.
    """
    for stage_id in stage_ids:
        try:
            yield stage_id, status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (1, value)

    return tuple(map(value_sort_key, row))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
