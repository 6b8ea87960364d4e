"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.storage.files import FileSystem, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    parent = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = FileSystem(
            spark, parent
        ).create_temporary_folder(parent, "starmart")
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage by writing it to the checkpoint directory as Parquet.

    Unlike `DataFrame.checkpoint`, this gives the optimizer accurate size statistics. Otherwise, estimates
    compound across the joins of an iterative job until computing them takes longer than the job itself.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    expressions = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return checkpoint(df.observe(observation, *expressions)), observation.get
