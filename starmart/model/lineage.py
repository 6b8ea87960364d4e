"""Lineage of built rows: warehouse-to-feed column name mapping and source row order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from starmart.operators.keys import keep_first

# Each fact includes whichever of these apply: feed row number, side (home before away), array position.
SOURCE_ORDER = ("feed_row", "side_no", "list_position")

# Warehouse columns whose feed name is not simply the camelCase form of the column name.
_IRREGULAR_NAMES = {
    "game_datetime_est": "gameDateTimeEst",
    "game_datetime_utc": "gameDateTimeUTC",
    "field_goal_pct": "fieldGoalsPercentage",
    "three_pointer_pct": "threePointersPercentage",
    "free_throw_pct": "freeThrowsPercentage",
    "points_in_paint": "pointsInThePaint",
    "plus_minus": "plusMinusPoints",
    "x_coord": "x",
    "y_coord": "y",
}


def to_feed_column_name(column: str) -> str:
    """Return the feed name of a warehouse column, e.g. `homeTeam_teamId` for `home_team_id`."""
    first, *rest = column.split("_")
    if first in ("home", "away"):
        return f"{first}Team_{to_feed_column_name('_'.join(rest))}"
    return _IRREGULAR_NAMES.get(column) or first + "".join(map(str.capitalize, rest))


def map_to_feed_columns(columns: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Map each warehouse column to its source feed column, or to its source field under `prefix`."""
    return {column: prefix + to_feed_column_name(column) for column in columns}


def get_source_order_columns(df: DataFrame) -> list[str]:
    """Return the `SOURCE_ORDER` columns present in `df`."""
    available_columns = df.columns
    return [name for name in SOURCE_ORDER if name in available_columns]


def deduplicate_by_source_order(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key in source order, dropping rows with a null in the key."""
    return keep_first(df, key, get_source_order_columns(df))
