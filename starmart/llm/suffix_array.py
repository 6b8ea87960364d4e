"""Generalized suffix array construction, longest common prefix (LCP) computation and repeat detection.

The `sequences` input has a unique, non-negative `sequence` id and an array of `symbols`. A suffix is identified
by its `sequence` and its zero-based start position, `place`. Suffixes never cross sequence boundaries: each
sequence ends in a unique sentinel that sorts before every symbol.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import join_lookup
from starmart.operators.ordered import add_running_totals
from starmart.operators.reshape import union_by_name
from starmart.session import shuffle_partitions
from starmart.storage.scratch import checkpoint, checkpoint_with_metrics

# Number of adjacent suffixes whose LCP intervals are traversed by one task.
BLOCK_SUFFIXES = 100_000
# Number of blocks whose unresolved intervals are merged into one block for the next pass.
BLOCK_FAN_IN = 256
# Tied suffixes are sorted by one task, unless their count exceeds both this and twice the mean partition size.
FEW_TIES = 250


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's zero-based `rank` by prefix doubling (Manber and Myers, 1993).

    Once suffixes are ranked by their first h symbols, breaking ties on the rank h positions ahead orders them by
    their first 2h. A sequence is excluded from later passes once none of its suffixes are tied. Also returns
    `depth`, a prefix length that uniquely identifies the suffix, and `before`, the preceding symbol.
    """
    suffixes = sequences.selectExpr(
        "sequence", "symbols", "posexplode(symbols) AS (place, next)"
    ).selectExpr(
        "sequence",
        "place",
        "get(symbols, place - 1) AS before",
        "int(NULL) AS depth",
        "0L AS rank",
        "next",
    )
    ranked = _rank_distributed(suffixes)
    depth = 1
    resolved = []
    while True:
        ranked = ranked.withColumn(
            "depth", F.expr(f"coalesce(depth, IF(ties = 1, {depth}, NULL))")
        ).drop("next")
        ranked, metrics = checkpoint_with_metrics(
            ranked, size="count(*)", ties="coalesce(max(ties), 1)"
        )
        resolved.append(ranked.filter(F.col("depth") == depth).drop("ties"))
        if metrics["ties"] == 1:
            return union_by_name(resolved)

        sequence_window = Window.partitionBy("sequence")
        next_rank = F.coalesce(
            F.lead("rank", depth).over(sequence_window.orderBy("place")),
            -1 - F.col("sequence"),
        )
        suffixes = ranked.withColumns(
            {"next": next_rank, "open": F.max("ties").over(sequence_window) > 1}
        )
        suffixes = suffixes.filter("open").drop("open")
        skew_threshold = max(
            FEW_TIES, 2 * metrics["size"] // shuffle_partitions(sequences.sparkSession)
        )
        ranked = _rank_single_partition(
            suffixes.filter(F.col("ties") <= skew_threshold)
        )
        if metrics["ties"] > skew_threshold:
            ranked = ranked.unionByName(
                _rank_distributed(
                    suffixes.filter(F.col("ties") > skew_threshold).drop("ties")
                )
            )
        depth *= 2


def _rank_single_partition(suffixes: DataFrame) -> DataFrame:
    rank_offset = F.rank().over(Window.partitionBy("rank").orderBy("next")) - 1
    tie_count = F.count("*").over(Window.partitionBy("rank", "next"))
    return suffixes.withColumns(
        {"rank": F.col("rank") + rank_offset, "ties": tie_count}
    )


def _rank_distributed(suffixes: DataFrame) -> DataFrame:
    """Rank distinct (`rank`, `next`) pairs with a distributed running total, then join back to the suffixes."""
    groups = suffixes.groupBy("rank", "next").agg(F.count("*").alias("ties"))
    groups = add_running_totals(
        groups, ["rank"], ["next"], totals={"through": F.col("ties")}, split=True
    )
    ranked = join_lookup(suffixes, groups, ["rank", "next"])
    return ranked.withColumn("rank", F.expr("rank + through - ties")).drop("through")


def compute_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the LCP length `lcp` between each suffix from `build_suffix_array` and its predecessor by rank.

    If both are preceded by the same symbol, their common prefix ends where the previous position's does. Only the
    remaining pairs are compared, for O(n log n) symbol comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = suffixes.selectExpr(
        "rank + 1 AS rank", "sequence AS other", "struct(place, depth, before) AS rival"
    )
    max_lcp_expr = "CASE WHEN before = rival.before THEN NULL ELSE least(depth, coalesce(rival.depth, 1)) - 1 END"
    pairs = suffixes.join(previous, "rank", "left").withColumn(
        "reach", F.expr(max_lcp_expr)
    )
    with_prefix = join_lookup(
        pairs, sequences.selectExpr("sequence AS other", "symbols"), ["other"], "left"
    ).selectExpr(
        "rank",
        "sequence",
        "place",
        "reach",
        "coalesce(slice(symbols, rival.place + 1, reach), array()) AS theirs",
    )
    matches_expr = "zip_with(slice(symbols, place + 1, reach), theirs, (own, their) -> own <=> their)"
    compared = with_prefix.join(
        sequences.select("sequence", "symbols"), "sequence"
    ).selectExpr(
        "rank",
        "sequence",
        "place",
        f"place + array_position(array_append({matches_expr}, false), false) - 1 AS end",
    )
    end = F.last("end", ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("place")
    )
    return compared.select(
        "rank", "sequence", "place", (end - F.col("place")).alias("lcp")
    )


def find_maximal_repeats(
    sequences: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Find symbol runs that also occur earlier in (`sequence`, `place`) order and are not part of a longer repeat.

    Returns:
        `sequence`, `place` and `length`. Repeats may overlap each other and their own earlier occurrence.
    """
    num_suffixes = sequences.selectExpr("coalesce(sum(size(symbols)), 0)").first()[0]
    pending = compute_lcp(build_suffix_array(sequences), sequences)
    num_blocks = max(1, -(-num_suffixes // block_suffixes))
    duplicates = []
    while True:
        flagged = checkpoint(
            _traverse_lcp_blocks(
                pending,
                -(-max(num_suffixes, 1) // num_blocks),
                is_whole=num_blocks == 1,
            )
        )
        duplicates.append(flagged.filter("is_later AND lcp > 0"))
        if num_blocks == 1:
            break
        pending = flagged.filter("NOT is_later").drop("is_later")
        num_blocks = -(-num_blocks // BLOCK_FAN_IN)
    runs = (
        union_by_name(duplicates)
        .groupBy("sequence", F.expr("place + lcp AS end"))
        .agg(F.expr("min(place) place"))
    )
    return runs.selectExpr("sequence", "place", "int(end - place) AS length")


def _traverse_lcp_blocks(suffixes: DataFrame, width: int, is_whole: bool) -> DataFrame:
    def traverse_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("rank")
        starts = list(zip(block["sequence"].to_pylist(), block["place"].to_pylist()))
        lcps = [*block["lcp"].to_pylist(), 0 if is_whole else math.inf]
        is_later = traverse_lcp_intervals(starts, lcps)
        return (
            block.drop_columns("lcp")
            .append_column("lcp", [lcps[:-1]])
            .append_column("is_later", [is_later])
        )

    grouped = suffixes.withColumn("block", F.expr(f"rank DIV {width}")).groupBy("block")
    return grouped.applyInArrow(
        traverse_block,
        "rank long, sequence long, place int, lcp long, is_later boolean",
    )


def traverse_lcp_intervals(
    starts: list[tuple[int, int]], lcps: list[float]
) -> list[bool]:
    """Traverse the LCP intervals of adjacent suffixes bottom-up and flag later occurrences.

    Each interval is represented by its earliest suffix. When two intervals merge, the later representative is
    flagged, and their common prefix is its longest match with any earlier suffix. That length overwrites its entry
    in `lcps`, which has one extra trailing entry for the suffix after this block. Intervals that extend beyond the
    block stay unresolved; their representatives and updated `lcps` form a shorter suffix array for the next pass.
    """
    is_later, stack = [False] * len(starts), []
    for i in range(len(starts)):
        right, next_lcp = i, lcps[i + 1]
        while stack:
            left, lcp = stack[-1], lcps[right]
            if starts[left] > starts[right] and lcp >= lcps[left]:
                is_later[stack.pop()] = True
                lcps[left], lcps[right] = lcp, lcps[left]
            elif starts[left] < starts[right] and lcp >= next_lcp:
                is_later[right] = True
                right = stack.pop()
            else:
                break
        stack.append(right)
    return is_later
