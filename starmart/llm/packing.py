"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A sequence fits at most two chunks longer than a third of its capacity, so placing those is a matching problem,
solved by greedy pairing. The smaller chunks are then packed using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.arrays import (
    lengths_to_offsets,
    pack,
    span_indices,
    unpack_binary_array,
)
from starmart.llm.bpe import ENCODE_BATCH_BYTES, ID_TYPE, Bpe, token_count
from starmart.llm.columns import stream_slices, text_or_empty, temp_column_name
from starmart.session import shuffle_partitions
from starmart.storage.scratch import checkpoint_with_metrics

# Target chunks per pool. Pools are packed independently, so each leaves about one sequence underfilled.
POOL_SIZE = 20_000
# Approximate limit on source text per pool when the chunks include their token ids.
POOL_TEXT_BYTES = 8 << 20
# Pools are assigned round-robin to at most this many tasks per configured shuffle partition.
POOL_TASKS_PER_PARTITION = 2


def pack_documents(
    documents: DataFrame,
    tokenizer: Bpe,
    capacity: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Combine `split_into_chunks` and `pack_chunks`, sizing pools from the texts to shuffle token ids only once."""
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length(text))
    ).first()
    num_pools = 1 + max(num_rows // POOL_SIZE, (total_bytes or 0) // POOL_TEXT_BYTES)
    chunks = split_into_chunks(
        documents, tokenizer, capacity, eos_id, id_column=id_column, text=text
    )
    return _pack_in_pools(chunks, capacity, ("doc_id", "piece"), num_pools)


def split_into_chunks(
    documents: DataFrame,
    tokenizer: Bpe,
    capacity: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode each document, append `eos_id`, and split the result into chunks of at most `capacity` tokens.

    A null or empty text yields one chunk containing only `eos_id`. Each row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and binary `ids`.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1")

    def encode_and_split(texts: pa.Array) -> pa.Array:
        token_ids, offsets = unpack_binary_array(tokenizer.encode(texts), ID_TYPE)
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], chunk_counts) + capacity * span_indices(
            np.zeros_like(chunk_counts), chunk_counts
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts),
            pack(token_ids, np.append(starts, len(token_ids))),
        )

    chunks = F.posexplode(
        stream_slices(
            encode_and_split, text_or_empty(text), "array<binary>", ENCODE_BATCH_BYTES
        )
    )
    return documents.select(
        F.col(id_column).alias("doc_id"), chunks.alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        F.expr(f"piece * {capacity:d}L AS start"),
        token_count("ids").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    key: Sequence[str] = ("doc_id", "piece"),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`, contiguous from 0, in that sequence.

    Rows are hash-partitioned on `key` and length into pools of about `pool_size`. Each pool is a representative
    sample of lengths across all sources, independent of the input partitioning. Ties in length are broken by key.

    Every row is packed, including duplicates and rows with null keys; a null length counts as 0. A length outside
    0 to `capacity` is an error. All columns are preserved, except that `sequence_id` and `offset` are overwritten.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        chunks.drop("sequence_id", "offset"), pieces="count(*)"
    )
    return _pack_in_pools(
        checkpointed, capacity, key, max(1, -(-metrics["pieces"] // pool_size))
    )


def _pack_in_pools(
    chunks: DataFrame, capacity: int, key: Sequence[str], num_pools: int
) -> DataFrame:
    pool_col = temp_column_name("pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in key])
        sequences, offsets = place(table["length"].fill_null(0).to_pylist(), capacity)
        sequence_ids = np.array(sequences, np.int64) + (
            table[pool_col][0].as_py() << 32
        )
        packed = table.drop_columns(pool_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )
    pooled = chunks.withColumn(
        pool_col, F.pmod(F.xxhash64(*key, "length"), F.lit(num_pools)).cast("int")
    )
    num_partitions = min(
        num_pools, POOL_TASKS_PER_PARTITION * shuffle_partitions(chunks.sparkSession)
    )
    return (
        pooled.repartitionById(num_partitions, pool_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its binary `ids`, and the `doc_ids` and `offsets` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack one pool, returning each item's zero-based sequence index and offset."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Lengths must lie between 0 and {capacity}")
    sequences = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sequence_lengths = []

    def add_to_sequence(item: int, sequence: int | None) -> int:
        if sequence is None:
            sequence = len(sequence_lengths)
            sequence_lengths.append(0)
        sequences[item], offsets[item] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[item]
        return sequence

    large_items = _SizeIndex()
    small_items = []
    free_space = _SizeIndex()
    for item in reversed(range(len(lengths))):
        if 3 * lengths[item] > capacity:
            large_items.add(lengths[item], item)
        else:
            small_items.append(item)

    while (item := large_items.take_at_most(capacity)) is not None:
        sequence = add_to_sequence(item, None)
        if (
            paired_item := large_items.take_at_most(capacity - lengths[item])
        ) is not None:
            add_to_sequence(paired_item, sequence)
        free_space.add(capacity - sequence_lengths[sequence], sequence)

    for item in sorted(small_items, key=lambda item: (-lengths[item], item)):
        sequence = add_to_sequence(item, free_space.take_at_least(lengths[item]))
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    return sequences, offsets


class _SizeIndex:
    """Integer ids indexed by size. Only the distinct sizes are kept sorted, and the capacity bounds their count."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item_id: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item_id)

    def take_at_most(self, size: int) -> int | None:
        """Remove and return the id of the largest item no larger than `size`, if any."""
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        """Remove and return the id of the smallest item no smaller than `size`, if any."""
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        item_ids = self._things[self._sizes[index]]
        if len(item_ids) == 1:
            del self._sizes[index]
        return item_ids.pop()
