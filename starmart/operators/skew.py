"""Data skew detection: check whether any group is too large for a single task.

Aggregations combine rows before the shuffle and adaptive query execution splits skewed joins, but a window
sends each group to a single task. Window-based operators use this module to decide whether they need
their slower implementation, which splits groups across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions

SPLIT_SETTING = "spark.starmart.splitHeavyGroups"
SPLIT_MODES = ("auto", "always", "never")

# Below these thresholds, a group is not worth splitting and an input is not worth sampling.
MIN_SKEWED_GROUP_ROWS = 50_000
MIN_INPUT_BYTES = 3 * 2**20
SAMPLE_FRACTION = 0.001


def has_skewed_group(
    df: DataFrame, group_by: Sequence[str], *, unique_by: Sequence[str] = ()
) -> bool:
    """Estimate from a sample whether any group has more rows than an average shuffle partition.

    The result only selects between equivalent plans. Setting `spark.starmart.splitHeavyGroups`
    to `always` or `never` forces the result without reading the data.

    Args:
        unique_by: Optional columns that uniquely identify a row. If given, rows are sampled by their hash,
            a filter that Spark pushes down to the scan through any deduplication or join on those columns.
    """
    spark = df.sparkSession
    if (mode := split_mode(spark)) != "auto":
        return mode == "always"
    if is_small_input(df):
        return False

    if unique_by:
        sample_df = df.filter(
            F.xxhash64(*unique_by) < -(2**63) + int(SAMPLE_FRACTION * 2**64)
        )
    else:
        sample_df = df.select(*group_by).sample(SAMPLE_FRACTION, seed=0)
    max_group_size, sample_size = (
        sample_df.groupBy(*group_by)
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    if sample_size is None:
        return False
    return max_group_size > max(
        MIN_SKEWED_GROUP_ROWS * SAMPLE_FRACTION, sample_size / shuffle_partitions(spark)
    )


def split_mode(spark: SparkSession) -> str:
    """Return the session's configured split mode, which must be one of `SPLIT_MODES`."""
    mode = spark.conf.get(SPLIT_SETTING, "auto")
    if mode not in SPLIT_MODES:
        raise ValueError(
            f"{SPLIT_SETTING} must be one of {', '.join(SPLIT_MODES)}, not {mode!r}"
        )
    return mode


def is_small_input(df: DataFrame, threshold_bytes: int = MIN_INPUT_BYTES) -> bool:
    """Return whether the total size of the sources of `df` is below `threshold_bytes`."""
    return source_bytes(df) < threshold_bytes


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources of `df`, using Spark's existing plan statistics."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )
