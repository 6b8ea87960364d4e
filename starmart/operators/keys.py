"""Key-based operators: deduplication, lookups, and detection of duplicate or orphan keys."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starmart.functions.convert import quote

# This many IDs, or ID pairs, take a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

_RANK = "_rank"


class KeySet:
    """Keys used to filter a much larger table, with cached statistics to optimise the lookup.

    Small key sets are broadcast to avoid shuffling the table; larger ones use a regular join. A min/max
    filter on the first column lets a Parquet scan skip files outside that range.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys

    @cached_property
    def _measured(self) -> Row:
        first_column = quote(self.keys.columns[0])
        return self.keys.selectExpr(
            "count(*) size", f"min({first_column}) low", f"max({first_column}) high"
        ).first()

    @property
    def size(self) -> int:
        return self._measured.size

    @property
    def span(self) -> tuple:
        """The minimum and maximum values of the first key column."""
        return self._measured.low, self._measured.high

    @property
    def is_broadcast(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set (left semi join)."""
        in_range = F.col(self.keys.columns[0]).between(*self.span)
        return self._join(df.filter(in_range), "left_semi")

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set (left anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.keys) if self.is_broadcast else self.keys,
            self.keys.columns,
            how,
        )


def plan_broadcast_groups(key_counts: Mapping[str, int]) -> list[list[str]]:
    """Group names so that each group's keys fit in one broadcast. A name over the limit gets its own group."""
    groups, group_key_count = [], 0
    for name, count in key_counts.items():
        if not groups or group_key_count + count > MAX_BROADCAST_KEYS:
            groups.append([])
            group_key_count = 0
        groups[-1].append(name)
        group_key_count += count
    return groups


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of `columns` is null."""
    return F.expr(" OR ".join(f"{quote(name)} IS NULL" for name in columns))


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order_by`. Rows with a null key column are dropped.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits one row per key,
    so a heavily duplicated key cannot overload the downstream task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.filter(~any_null(key))
        .withColumn(_RANK, rank)
        .filter(f"{_RANK} = 1")
        .drop(_RANK)
    )


def flag_first(
    df: DataFrame, key: Sequence[str], position: str, name: str
) -> DataFrame:
    """Add a boolean column `name` marking the rows `keep_first` would keep. `position` must be unique per row.

    The first rows are joined back on position rather than on key, so a hot key cannot skew the join.
    """
    first_positions_df = (
        df.filter(~any_null(key)).groupBy(*key).agg(F.min(position).alias(position))
    )
    flagged_df = df.join(
        first_positions_df.selectExpr(position, "true AS _wins"), position, "left"
    )
    return flagged_df.selectExpr(*df.columns, f"_wins IS NOT NULL AS {name}")


def count_by_key(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Return the row count per key as column `name`. Null keys are grouped together."""
    return df.groupBy(*key).agg(F.expr(f"count(*) AS {name}"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys, with their row counts as `cnt`."""
    return count_by_key(df, key, "cnt").filter("cnt > 1")


def find_duplicate_integer_keys(
    df: DataFrame, group_column: str, number: str
) -> DataFrame:
    """Compute `repeated_keys` for integers that are dense within a group, without shuffling every row.

    An eager first pass builds a bitmap for each block of 64 integers. Only blocks with more rows than set bits can
    contain duplicates, so only their rows are counted, unless there are too many such blocks to broadcast.
    """
    blocks_df = df.selectExpr(
        group_column, number, f"shiftright({number}, 6) AS _block"
    )
    bit_count_sql = f"bit_count(bit_or(shiftleft(1L, int({number} & 63))))"
    block_flags_df = blocks_df.groupBy(group_column, "_block").agg(
        F.expr(f"count(*) > coalesce({bit_count_sql}, 1) AS _repeats")
    )
    # Joining on a hash is null-safe, and a collision only causes an extra block to be counted.
    block_id = F.xxhash64(group_column, "_block").alias("_block_id")
    candidate_blocks = KeySet(block_flags_df.filter("_repeats").select(block_id))
    candidates_df = (
        candidate_blocks.select_from(blocks_df.select("*", block_id))
        if candidate_blocks.is_broadcast
        else df
    )
    return repeated_keys(candidates_df, [group_column, number])


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `child_df` missing from `parent_df`. Keys containing a null never match."""
    # Spark pushes an anti join below a plain `distinct`; an outer join ensures deduplication runs first.
    parent_keys_df = parent_df.select(*key).distinct().withColumn("_known", F.lit(True))
    return (
        child_df.select(*key)
        .distinct()
        .join(parent_keys_df, list(key), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def orphan_rows(
    child_df: DataFrame,
    foreign_keys: Sequence[str],
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return the rows of `child_df` where any of `foreign_keys` has no match in `parent_df`."""
    parent_keys_df = parent_df.select(parent_key).distinct()
    joined_df = child_df
    for fk in foreign_keys:
        joined_df = join_lookup(
            joined_df,
            parent_keys_df.toDF(fk).selectExpr("*", f"true AS _known_{fk}"),
            [fk],
            "left",
        )
    return joined_df.filter(any_null([f"_known_{fk}" for fk in foreign_keys])).select(
        *child_df.columns
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with unique join keys.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle and nothing
    depends on the output partitioning. That does not hold if an input was just grouped by the join key, or if
    the next step groups by it. Wrapping the keys in an expression hides those partitionings from the planner.
    """
    return _join_with_comparator(
        df, lookup_df, on, "greatest({left}, {left}) = greatest({right}, {right})", how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    return _join_with_comparator(left, right, on, "{left} <=> {right}", how)


def _join_with_comparator(
    left: DataFrame, right: DataFrame, on: Sequence[str], comparator: str, how: str
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        comparator.format(left=quote(name), right=quote(right_aliases[name]))
        for name in on
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())
