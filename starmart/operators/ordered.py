"""Row numbering and window calculations that stay distributed on skewed data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import join_null_safe
from starmart.operators.skew import has_skewed_group
from starmart.session import shuffle_partitions
from starmart.storage.scratch import checkpoint

_PARTITION_ID_COLUMN = "_slice"
_ROW_ID_COLUMN = "_serial"


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str | Column],
    output_column: str,
    *,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in `order` without moving all rows to a single partition.

    Rows are globally sorted and assigned IDs within each partition. Per-partition row counts then
    give the offsets that convert those IDs to global row numbers.
    """
    id_columns = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        _ROW_ID_COLUMN: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*order).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_ROW_ID_COLUMN), F.count("*"))
        .collect()
    )

    offsets = [0] * (
        partition_stats[-1][_PARTITION_ID_COLUMN] + 1 if partition_stats else 1
    )
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    row_number = F.col(_ROW_ID_COLUMN) + F.lit(offsets)[F.col(_PARTITION_ID_COLUMN)]
    return sorted_df.withColumn(output_column, row_number).drop(
        _PARTITION_ID_COLUMN, _ROW_ID_COLUMN
    )


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Add running totals and previous non-null values within each group, in ascending `order`.

    Args:
        order: Sort columns with no ties within a group. The last should uniquely identify a row in its group.
        totals: Maps each output column to an expression summed from the group's first row to the current row.
        previous: Maps each output column to an expression whose last non-null value in preceding rows is used.
        split: Whether to split groups across tasks. By default, they are split only if a group is skewed.
    """
    totals, previous = totals or {}, previous or {}
    if split is None:
        split = has_skewed_group(rows, group, unique_by=[*group, order[-1]])
    values_df = rows.withColumns({**totals, **previous})
    accumulate = _accumulate_by_partition if split else _accumulate_by_group
    return accumulate(values_df, group, order, list(totals), list(previous))


def add_rolling_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    window_size: int,
    *,
    position: str,
    aggregates: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add `aggregates` over the current row and the `window_size - 1` preceding rows in its group.

    Also adds the 1-based row number within the group as `position`, and `previous` as in `add_running_totals`.
    If any group is skewed, all groups are split into blocks of `block_rows` rows, each padded with the
    trailing rows of the preceding block so that its window frames are complete.
    """
    split = has_skewed_group(rows, group, unique_by=[*group, order[-1]])
    numbered_df = add_running_totals(
        rows, group, order, totals={position: F.lit(1)}, previous=previous, split=split
    )

    def aggregate_over(*partition_by: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(1 - window_size, Window.currentRow)
        )
        return {name: aggregate.over(window) for name, aggregate in aggregates.items()}

    def get_block_id(offset: int) -> Column:
        return F.expr(f"({position} + {offset}) DIV {block_rows}")

    if not split:
        return numbered_df.withColumns(aggregate_over(*group))
    padded_df = numbered_df.withColumn(
        _PARTITION_ID_COLUMN,
        F.explode(F.sequence(get_block_id(0), get_block_id(window_size - 1))),
    )
    return (
        padded_df.withColumns(aggregate_over(*group, _PARTITION_ID_COLUMN))
        .filter(F.col(_PARTITION_ID_COLUMN) == get_block_id(0))
        .drop(_PARTITION_ID_COLUMN)
    )


def _accumulate_by_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: list[str],
    previous: list[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
            for name in totals
        }
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )


def _accumulate_by_partition(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: list[str],
    previous: list[str],
) -> DataFrame:
    """Accumulate within evenly sized range partitions in parallel, then merge in state from preceding partitions."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    # Range boundaries are sampled; checkpoint so that both uses below see the same partitioning.
    repartitioned_df = rows.repartitionByRange(num_partitions, *group, *order)
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )

    end_states_df = checkpointed_df.groupBy(*group, _PARTITION_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.struct(*order))).alias(name)
            for name in previous
        ),
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_states_df = end_states_df.select(
        *group,
        _PARTITION_ID_COLUMN,
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_start_{name}")
            for name in totals
        ),
        *(
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_start_{name}")
            for name in previous
        ),
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    carryover_df = F.broadcast(start_states_df.filter("_earlier_slices > 0"))

    partial_df = _accumulate_by_group(
        checkpointed_df.repartitionById(num_partitions, _PARTITION_ID_COLUMN),
        [*group, _PARTITION_ID_COLUMN],
        order,
        totals,
        previous,
    )
    return (
        join_null_safe(partial_df, carryover_df, [*group, _PARTITION_ID_COLUMN], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_start_{name}", F.lit(0))
                for name in totals
            }
        )
        .withColumns({name: F.coalesce(name, f"_start_{name}") for name in previous})
        .select(*rows.columns)
    )
