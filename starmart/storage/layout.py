"""Range partitioning that clusters adjacent keys in the same files, so a change rewrites few of them."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.operators.skew import MIN_SKEWED_GROUP_ROWS, source_bytes
from starmart.session import shuffle_partitions

SAMPLES_PER_RANGE = 100
# Minimum range size, applied when AQE partition coalescing is enabled.
MIN_RANGE_ROWS = 20_000
MIN_RANGE_BYTES = 2**20
# Each range is sorted in memory by one task, so larger inputs get more ranges regardless of the shuffle partition
# count. Source file size also matters, because one source row may explode into dozens.
MAX_RANGE_ROWS = 500_000
MAX_RANGE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class KeyRanges:
    """Ascending `boundaries` that split a key into balanced ranges, plus the `heavy` keys too skewed for one task."""

    boundaries: Sequence = ()
    heavy: Sequence = ()

    @classmethod
    def sample(cls, keys_df: DataFrame) -> "KeyRanges":
        """Estimate boundaries and skewed keys from one column. `repartitionByRange` would sample full rows."""
        spark = keys_df.sparkSession
        coalesce_enabled = (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
        )
        size = source_bytes(keys_df)
        if coalesce_enabled and size < MIN_RANGE_BYTES:
            return cls()
        n_rows, n_ranges = keys_df.count(), shuffle_partitions(spark)
        if coalesce_enabled:
            n_ranges = min(n_ranges, n_rows // MIN_RANGE_ROWS)
        # Spark reports Long.MaxValue when the size of a source is unknown.
        n_ranges = max(
            n_ranges,
            n_rows // MAX_RANGE_ROWS + 1,
            size // MAX_RANGE_BYTES + 1 if size < 2**63 - 1 else 0,
        )
        if n_ranges < 2 or not n_rows:
            return cls()

        fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows)
        key_counts = Counter(
            key for (key,) in keys_df.dropna().sample(fraction, seed=0).collect()
        )
        skew_threshold = max(2 * n_rows / n_ranges, MIN_SKEWED_GROUP_ROWS) * fraction
        non_skewed = sorted(
            key for key in key_counts.elements() if key_counts[key] <= skew_threshold
        )
        boundaries = (
            {non_skewed[len(non_skewed) * i // n_ranges] for i in range(1, n_ranges)}
            if non_skewed
            else ()
        )
        return cls(
            sorted(boundaries),
            sorted(key for key in key_counts if key_counts[key] > skew_threshold),
        )


def with_range_partition_id(
    df: DataFrame, key_col: str, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of ascending `boundaries` at or below `key_col`, using binary search."""
    # A single JSON literal, which Spark constant-folds into an array, avoids a Py4J call per boundary.
    bounds = F.from_json(
        F.lit(json.dumps(list(boundaries))), ArrayType(df.schema[key_col].dataType)
    )
    result_df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        is_at_or_above = F.col(key_col) >= F.get(bounds, F.col(output_col) + step - 1)
        result_df = result_df.withColumn(
            output_col, F.col(output_col) + F.when(is_at_or_above, step).otherwise(0)
        )
    return result_df
