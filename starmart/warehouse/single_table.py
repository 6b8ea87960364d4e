"""Single-table loads, for corrections and backfills outside a full delivery."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import conform, unconvertible_columns
from starmart.operators.diff import compare_by_key, label_upserted
from starmart.operators.keys import KeySet, join_lookup
from starmart.storage.table import Change, StoredTable
from starmart.warehouse.screening import StagedRows, stage_rows

log = logging.getLogger(__name__)


def append_coerced(table: StoredTable, df: DataFrame) -> dict[str, int]:
    """Cast and append rows by column name, and return the number of failed casts per column.

    The table is created if it does not exist. Columns missing from `df` and values that cannot be cast
    are stored as null. If the table has a `failed_values` column, it stores each row's failed cast count.
    """
    checked_df = df.withColumn("_failed", unconvertible_columns(df, table.spec.schema))
    failure_counts = dict(
        checked_df.selectExpr("explode(_failed) AS name")
        .groupBy("name")
        .count()
        .collect()
    )
    change = table.append(
        conform(
            checked_df.withColumn("failed_values", F.size("_failed")), table.spec.schema
        )
    )
    log.info(
        "%s: appended %d rows; failed conversions: %s",
        table.spec.name,
        change.inserted.rows,
        failure_counts,
    )
    return failure_counts


def upsert_and_label(table: StoredTable, df: DataFrame) -> DataFrame:
    """Upsert rows, one per key, and return the stored table with `change`: `updated`, `new` or `kept`."""
    change = table.upsert(df)
    new_row_count = change.inserted.rows - change.removed_rows
    log.info(
        "%s: %d rows updated, %d new",
        table.spec.name,
        change.removed_rows,
        new_row_count,
    )
    before_df = table.read(change.base)
    incoming_df = table.scan(change.inserted.files)
    return label_upserted(table.read(), before_df, incoming_df, table.spec.key)


def replace_games(
    table: StoredTable, incoming_df: DataFrame, games_df: DataFrame
) -> Change:
    """Overwrite the games in `games_df` with the incoming rows, and upsert rows of other games by key.

    The rows are validated first. If `games_df` has no game ids, this is a no-op even with incoming rows.
    """
    game_ids = KeySet(_distinct_game_ids(games_df))
    staged = stage_rows(incoming_df, table) if game_ids.size else StagedRows(table)
    change = table.publish(table.plan_upsert(staged.accepted, game_ids))
    counts = (change.removed_rows, change.inserted.rows, staged.rejected_rows)
    log.info("%s: %d rows deleted, %d inserted, %d rejected", table.spec.name, *counts)
    return change


def preview_replace_games(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    games_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the changes that `replace_games` would make to `stored_df`, in `compare_by_key` format.

    The resulting table is never built: a stored row missing from `incoming_df` counts as removed only if
    its game is in `games_df`.
    """
    game_ids_df = _distinct_game_ids(games_df)
    diff_df = compare_by_key(stored_df, incoming_df, key, compare_columns)
    if game_ids_df.isEmpty():
        return diff_df.filter(F.lit(False))
    flagged_df = join_lookup(
        diff_df, game_ids_df.withColumn("_in_scope", F.lit(True)), ["game_id"], "left"
    )
    return flagged_df.filter("change != 'removed' OR _in_scope").drop("_in_scope")


def _distinct_game_ids(games_df: DataFrame) -> DataFrame:
    return games_df.select("game_id").filter("game_id IS NOT NULL").distinct()
