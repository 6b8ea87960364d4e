"""Format conversations as training text with a loss mask, using columnar byte operations.

No per-turn strings are built. Output offsets are computed from the segment lengths, and each segment type
(markers, roles, content) is scattered into one preallocated Arrow buffer with a single assignment.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    iter_chunk_ranges,
    lengths_to_offsets,
    span_indices,
    unpack_binary_array,
)
from starmart.llm.columns import SLICE_BYTES, text_or_empty
from starmart.operators.keys import KeySet
from starmart.operators.ordered import add_running_totals
from starmart.session import shuffle_partitions

TURNS_PER_CHUNK = 1024
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    any marker or `reserved` string. This is reversible and prevents text from ending its turn or spoofing a role.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Control strings in this format cannot overlap, so none can form across a text/marker boundary.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        ):
            raise ValueError(
                "A control string must be enclosed in <> or [] and hold no bracket or backslash"
            )
        if len({self.turn_start, self.text_start, self.turn_end}) < 3:
            raise ValueError("The three markers of a turn must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    def masked_texts(
        self, formatted: str, loss_spans: Iterable[dict[str, int]]
    ) -> list[str]:
        """Return the unescaped text of each loss span."""
        data = formatted.encode()
        return [
            self.unescape(data[span["start"] : span["end"]].decode())
            for span in loss_spans
        ]


class LongConversations:
    """Conversations with more than `max_turns` rows, keyed by a hash of `conv_id` so that null ids also match."""

    def __init__(self, turns_df: DataFrame, max_turns: int = TURNS_PER_CHUNK):
        counts_df = turns_df.groupBy(
            F.xxhash64("conv_id").alias("_conversation")
        ).count()
        self._hashes = KeySet(
            counts_df.filter(F.col("count") > max_turns).drop("count")
        )

    def __bool__(self) -> bool:
        return self._hashes.size > 0

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of (short, long) conversations."""
        keyed_df = df.withColumn("_conversation", F.xxhash64("conv_id"))
        short_df = self._hashes.remove_from(keyed_df)
        long_df = self._hashes.select_from(keyed_df)
        return short_df.drop("_conversation"), long_df.drop("_conversation")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`. Only long conversations need more than one shuffle.

    Null roles and texts are treated as empty. Rows are sorted by turn (nulls first) with ties broken by role and
    text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output.

    Args:
        turns_per_part: Longer conversations are split into parts of this many rows, regardless of turn numbering,
            and formatted by separate tasks. Concatenating their texts in `part` order gives the full conversation.

    Returns:
        A DataFrame with `conv_id`, zero-based `part`, `text` and `loss_spans`. Each span holds the `start` and
        exclusive `end`, as UTF-8 byte offsets into `text`, of the content of a turn whose role is in `trained_roles`.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    df = df.withColumn("part", F.lit(0).cast("long"))
    if long_conversations := LongConversations(turns_df, turns_per_part):
        short_df, long_df = long_conversations.separate(df)
        df = short_df.unionByName(_assign_turn_chunks(long_df, turns_per_part))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    ordered_df = df.withColumn(
        "closes", F.lead("role").over(turn_window).isNull()
    ).drop("turn")

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            bounds = np.append(
                0, np.flatnonzero(batch["closes"].to_numpy(zero_copy_only=False)) + 1
            )
            for start, end in iter_chunk_ranges(
                unpack_binary_array(batch["text"])[1][bounds], SLICE_BYTES
            ):
                batch_slice = batch[bounds[start] : bounds[end]]
                yield _format_conversation_batch(
                    batch_slice, bounds[start : end + 1] - bounds[start], template
                )
            carryover = [batch[bounds[-1] :]]

    id_type = df.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part long, text string, loss_spans array<struct<start: long, end: long>>"
    return ordered_df.mapInArrow(format_partition, schema)


def _assign_turn_chunks(turns_df: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each turn a `part` using a distributed running count. Duplicate rows are collapsed, then re-expanded."""
    sort_cols = ["turn", "role", "text"]
    distinct_df = turns_df.groupBy("conv_id", *sort_cols).agg(
        F.count("*").alias("copies")
    )
    totals_df = add_running_totals(
        distinct_df,
        ["conv_id"],
        sort_cols,
        totals={"through": F.col("copies")},
        split=True,
    )
    parts_expr = (
        f"sequence((through - copies) DIV {chunk_size}, (through - 1) DIV {chunk_size})"
    )
    copies_expr = f"least(through, (part + 1) * {chunk_size}) - greatest(through - copies, part * {chunk_size})"
    return (
        totals_df.withColumn("part", F.expr(f"explode({parts_expr})"))
        .repartition(shuffle_partitions(turns_df.sparkSession), "conv_id", "part")
        .withColumn("copy", F.expr(f"explode(sequence(1L, {copies_expr}))"))
        .select("conv_id", "part", *sort_cols)
    )


def _format_conversation_batch(
    turns: pa.RecordBatch, bounds: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Format a batch of complete conversations delimited by the row offsets in `bounds`."""
    segments = [
        unpack_binary_array(pa.repeat(template.turn_start, len(turns))),
        unpack_binary_array(template.escape(turns["role"])),
        unpack_binary_array(pa.repeat(template.text_start, len(turns))),
        unpack_binary_array(template.escape(turns["text"])),
        unpack_binary_array(pa.repeat(template.turn_end, len(turns))),
    ]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_index, (data, _) in enumerate(segments):
        output[span_indices(starts[:, segment_index], lengths[:, segment_index])] = data
    text_offsets = offsets[bounds * len(segments)]
    texts = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(text_offsets), buffer
    )

    loss_mask = pc.is_in(
        turns["role"], pa.array(template.trained_roles, turns["role"].type)
    )
    loss_mask = loss_mask.to_numpy(zero_copy_only=False)
    content_bounds = (
        starts[:, -2:] - np.repeat(text_offsets[:-1], np.diff(bounds))[:, None]
    )[loss_mask]
    spans = pa.StructArray.from_arrays(list(content_bounds.T), ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(bounds[:-1]),
            "part": turns["part"].take(bounds[:-1]),
            "text": texts.cast(turns["text"].type),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(loss_mask)[bounds], spans
            ),
        }
    )
