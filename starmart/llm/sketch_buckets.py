"""Pigeonhole join: bucket sets by matching sketch blocks so that similar sets share at least one bucket."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    pack,
    flag_group_starts,
    span_indices,
    unpack_binary_array,
)
from starmart.llm.columns import iter_slices
from starmart.llm.parity_sketch import NUM_BANDS, ShingleSets
from starmart.operators.keys import join_lookup
from starmart.session import shuffle_partitions
from starmart.storage.scratch import checkpoint

# Approximate number of blocks a task holds in memory, both when emitting and when comparing them.
BLOCKS_AT_ONCE = 1_000_000

_FIELDS = {"key": np.int64, "set_id": np.int64, "needed": np.int32}


def build_candidate_buckets(
    texts: DataFrame, width: int, threshold: Fraction, shingles: int
) -> DataFrame:
    """Return (`key`, `set_id`) rows such that any two distinct sets with similarity >= `threshold` share a key.

    Nearly all blocks are unique to one set, and a set with too few shared blocks cannot have a match. Prefix
    filtering then drops the n - 1 most frequent blocks of a set that must share n, since the rarest block it shares
    with a match is never among them. This stops boilerplate from putting unrelated texts in the same bucket.

    Args:
        texts: A single `text` column whose shingle sets have `shingles` elements in total.
    """
    band = F.pmod("key", F.lit(NUM_BANDS)).alias("band")
    shared = _find_shared_blocks(texts, width, threshold, shingles).groupBy(
        "set_id", band, "needed"
    )
    candidates = checkpoint(
        shared.agg(F.collect_set("key").alias("keys")).filter("size(keys) >= needed")
    )
    blocks = candidates.selectExpr("set_id", "band", "needed", "explode(keys) AS key")
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("count"), "key"
    )
    return (
        join_lookup(blocks, blocks.groupBy("key").count().filter("count > 1"), ["key"])
        .withColumn("position", F.row_number().over(frequency_window))
        .filter("position >= needed")
        .select("key", "set_id")
    )


def _find_shared_blocks(
    texts: DataFrame, width: int, threshold: Fraction, shingles: int
) -> DataFrame:
    """Find blocks that occur in more than one set. All blocks are shuffled, as packed arrays rather than rows."""
    num_tasks = shuffle_partitions(texts.sparkSession)
    num_partitions = num_tasks * max(
        1, round(shingles / 2 / BLOCKS_AT_ONCE / num_tasks)
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, seen = [], set()
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            sets = ShingleSets.of(chunk, width)
            ids, (keys, set_indices, needed) = sets.ids, sets.blocks(threshold)
            is_new = np.zeros(len(ids), bool)
            for i, set_id in enumerate(ids.tolist()):
                is_new[i] = set_id not in seen
                seen.add(set_id)
            buffer.append(
                [
                    values[is_new[set_indices]]
                    for values in (keys, ids[set_indices], needed)
                ]
            )
            if sum(len(keys) for keys, _, _ in buffer) >= BLOCKS_AT_ONCE:
                yield _pack_by_partition(
                    *map(np.concatenate, zip(*buffer)), num_partitions
                )
                buffer, seen = [], set()
        if buffer:
            yield _pack_by_partition(*map(np.concatenate, zip(*buffer)), num_partitions)

    packed = texts.mapInArrow(
        emit_blocks, "lane int, key binary, set_id binary, needed binary"
    )
    grouped = packed.repartitionById(num_tasks, "lane").groupBy("lane")
    return grouped.applyInArrow(
        _filter_shared_blocks, "key long, set_id long, needed int"
    )


def _pack_by_partition(
    keys: np.ndarray, set_ids: np.ndarray, needed: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Partition blocks by key and pack them into one row per logical partition (`lane`).

    To limit skew, a key sends at most three blocks per batch to its partition. If it has more, only two go there,
    to match single occurrences from other batches. The rest are salted and routed together to another partition.
    """
    order = np.argsort(keys)
    bounds = np.append(np.flatnonzero(flag_group_starts(keys[order])), len(keys))
    counts = np.diff(bounds)
    hot_starts = bounds[:-1][counts > 3]
    excess = counts[counts > 3] - 2
    partition_ids = keys // NUM_BANDS
    partition_ids[order[span_indices(hot_starts + 2, excess)]] ^= np.repeat(
        set_ids[order[hot_starts]], excess
    )
    partition_ids = (partition_ids % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )

    order = np.argsort(partition_ids, kind="stable")
    bounds = np.append(
        np.flatnonzero(flag_group_starts(partition_ids[order])), len(keys)
    )
    columns = [
        pack(values[order], bounds).cast(pa.binary())
        for values in (keys, set_ids, needed)
    ]
    return pa.record_batch(
        [partition_ids[order[bounds[:-1]]].astype(np.int32), *columns],
        ["lane", *_FIELDS],
    )


def _filter_shared_blocks(lane: pa.Table) -> pa.Table:
    blocks = {
        name: unpack_binary_array(lane[name].combine_chunks(), dtype)[0]
        for name, dtype in _FIELDS.items()
    }
    order = np.argsort(blocks["key"])
    starts = np.flatnonzero(flag_group_starts(blocks["key"][order]))
    set_ids = blocks["set_id"][order]
    is_shared = np.minimum.reduceat(set_ids, starts) < np.maximum.reduceat(
        set_ids, starts
    )
    shared_indices = order[np.repeat(is_shared, np.diff(starts, append=len(order)))]
    return pa.table({name: values[shared_indices] for name, values in blocks.items()})
