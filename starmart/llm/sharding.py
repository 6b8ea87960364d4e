"""Split documents into shards of nearly equal byte size using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed on a narrow table of keys and sizes. Each pass counts the exact bytes between probe keys,
and the next pass refines only the bins where a splitter is still too far from its target. The documents
themselves are shuffled only once, after the splitters are known.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import unpack_binary_array
from starmart.llm.columns import temp_column_name
from starmart.session import shuffle_partitions
from starmart.storage.scratch import checkpoint

KEY_BYTES = 16
PROBES_PER_BIN = 16
# Boundaries within a shard only split work between tasks, so they can be approximate.
TASK_TOLERANCE = 0.2


class HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes: min key, max key, row count and total bytes."""

    low: int
    high: int
    rows: int
    size: int


def document_size(text: str | Column) -> Column:
    """Return the UTF-8 byte length of a text (0 for null), plus one for its trailing separator in a shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(
    documents: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.01,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each document a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Documents are ordered by text hash, then id hash. This mixes the sources regardless of the input layout and
    makes identical texts adjacent; they are split across shards only when the tolerance requires it.
    Each shard is sorted by several tasks, so the number of shards does not limit parallelism.

    No rows are dropped: a null text has size 1, a null id is treated like any other id, and rows with the same id
    and text get consecutive slots in one shard. With fewer rows than shards, some shards are empty. Existing
    `shard` and `slot` columns are overwritten.

    Args:
        tolerance: Maximum deviation of a shard's byte size from the mean, as a fraction of the mean. If a single
            document is larger than that, the boundary snaps to its nearer end.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative"
        )
    tasks_per_shard = -(-shuffle_partitions(documents.sparkSession) // num_shards)
    num_tasks = num_shards * tasks_per_shard
    sort_key = F.unhex(
        F.concat(
            *(F.lpad(F.hex(F.xxhash64(name)), 16, "0") for name in (text, id_column))
        )
    )
    sizes = checkpoint(
        documents.select(sort_key.alias("key"), document_size(text).alias("size"))
    )
    tolerances = [
        (
            TASK_TOLERANCE / num_tasks
            if i % tasks_per_shard
            else tolerance / num_shards / 2
        )
        for i in range(1, num_tasks)
    ]
    splitters, rows_below = find_splitters(sizes, tolerances)

    offsets = [0, *rows_below]
    first_slots = ",".join(
        f"{offsets[i] - offsets[i - i % tasks_per_shard]}L" for i in range(num_tasks)
    )
    key = temp_column_name("key")
    task = temp_column_name("task")
    repartitioned = (
        documents.withColumn(key, sort_key)
        .withColumn(task, _bin_index(F.col(key), splitters))
        .repartitionById(num_tasks, task)
    )
    position = F.row_number().over(Window.partitionBy(task).orderBy(key)) - 1
    columns = {
        "shard": F.expr(f"int({task} DIV {tasks_per_shard})"),
        "slot": F.expr(f"array({first_slots})[{task}]") + position,
    }
    return repartitioned.withColumns(columns).drop(key, task)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_by_bytes` partitioned by shard, with file names that sort in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, tolerances: Sequence[float]
) -> tuple[list[int], list[int]]:
    """Return the keys that split (`key`, `size`) rows into equal-sized ranges, and the exact row count below each.

    `tolerances` gives each splitter's maximum distance from its target, as a fraction of the total bytes. Probing
    a bin shrinks its key range by a factor of at least `PROBES_PER_BIN`, so the search terminates for any keys.
    """
    num_ranges = len(tolerances) + 1
    probes = _evenly_spaced_keys(
        0, (1 << 8 * KEY_BYTES) - 1, PROBES_PER_BIN * num_ranges
    )
    while bins := _build_histogram(sizes, sorted(probes)):
        bytes_below = [0, *accumulate(hist_bin.size for hist_bin in bins)]
        split_indices, probes, converged = [], set(), True
        for split_number, tolerance in enumerate(tolerances, 1):
            target = bytes_below[-1] * split_number / num_ranges
            index = bisect_right(bytes_below, target) - 1
            hist_bin = bins[index]
            split_indices.append(
                min(index, index + 1, key=lambda i: abs(bytes_below[i] - target))
            )
            probes |= {neighbour.low for neighbour in bins[index : index + 2]}
            if (
                abs(bytes_below[split_indices[-1]] - target)
                > tolerance * bytes_below[-1]
                and hist_bin.low < hist_bin.high
            ):
                probes |= _evenly_spaced_keys(
                    hist_bin.low, hist_bin.high, PROBES_PER_BIN
                )
                converged = False
        if converged:
            rows_below = [0, *accumulate(hist_bin.rows for hist_bin in bins)]
            return [bins[i].low for i in split_indices if i < len(bins)], [
                rows_below[i] for i in split_indices
            ]
    return [], [0] * len(tolerances)


def _evenly_spaced_keys(low: int, high: int, count: int) -> set[int]:
    return {low + (high - low) * step // count for step in range(1, count + 1)}


def _build_histogram(sizes: DataFrame, probes: Sequence[int]) -> list[HistogramBin]:
    """Return the non-empty bins in key order. There are at most `len(probes) + 1`."""
    grouped = sizes.groupBy(_bin_index(F.col("key"), probes).alias("cell"))
    bin_stats = grouped.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    ).collect()
    return sorted(
        HistogramBin(
            int.from_bytes(low, "big"), int.from_bytes(high, "big"), row_count, size
        )
        for _, low, high, row_count, size in bin_stats
    )


def _bin_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the number of boundaries less than or equal to the key. `boundaries` must be in ascending order."""
    bounds = np.array(
        [boundary.to_bytes(KEY_BYTES, "big") for boundary in boundaries],
        f"S{KEY_BYTES}",
    )

    def find_bins(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds, unpack_binary_array(keys, bounds.dtype)[0], "right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_bins, "int")(key)
