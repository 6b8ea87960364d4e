"""Builders for the four dimension tables. Each takes typed feeds and returns one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_id, iso_weekday
from starmart.model.lineage import map_to_feed_columns, deduplicate_by_source_order
from starmart.model.tables import ARENAS, PLAYERS, TEAMS
from starmart.operators.keys import join_null_safe, keep_first
from starmart.operators.ordered import add_row_numbers
from starmart.operators.reshape import HOME, project, unpivot_home_away

ARENA_NATURAL_KEY = ["arena_name", "arena_city", "arena_state"]


def build_teams(players: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build the team dimension from both feeds, taking all of a team's attributes from a single source row.

    Source priority is the players feed, then the schedule's home teams, then its away teams; within a source
    the first row is kept. Only the players feed has the defunct flag, and it has no slug, so one is derived.
    """
    from_players = project(
        players,
        map_to_feed_columns(["team_id", "team_name", "team_city", "feed_row"])
        | {
            "team_tricode": "teamAbbreviation",
            "team_slug": "replace(lower(teamName), ' ', '-')",
            "is_defunct": "coalesce(teamIsDefunct != 0, false)",
            "priority": str(HOME - 1),
        },
    )
    from_schedule = unpivot_home_away(
        schedule,
        map_to_feed_columns(TEAMS.columns, "{side}Team_")
        | {"is_defunct": "false", "feed_row": "feedRow"},
    )
    candidates = from_players.unionByName(
        from_schedule.withColumnRenamed("side_no", "priority")
    )
    return keep_first(candidates, TEAMS.key, ["priority", "feed_row"]).select(
        *TEAMS.columns
    )


def build_players(players: DataFrame) -> DataFrame:
    """Build the player dimension from each player's first row, with or without a season. Nulls are not backfilled."""
    return deduplicate_by_source_order(
        project(players, map_to_feed_columns([*PLAYERS.columns, "feed_row"])),
        PLAYERS.key,
    )


def build_arenas(schedule: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Build the arena dimension, assigning surrogate keys from 0 in order of first appearance. Nulls compare equal.

    Args:
        known: The existing dimension table. Its arenas keep their ids because stored games reference them, and
            new ids continue from its maximum.
    """
    arenas = (
        project(schedule, map_to_feed_columns([*ARENA_NATURAL_KEY, "feed_row"]))
        .groupBy(*ARENA_NATURAL_KEY)
        .agg(F.min("feed_row").alias("feed_row"))
    )
    max_id = None if known is None else known.agg(F.max("arena_id")).first()[0]
    if max_id is None:
        return add_row_numbers(arenas, ["feed_row"], "arena_id").select(
            *ARENAS.columns, "feed_row"
        )

    # New arenas have a null id and so sort first; the row numbers assigned to existing arenas are unused.
    matched = join_null_safe(
        arenas, known.select(*ARENAS.columns), ARENA_NATURAL_KEY, "left"
    )
    numbered = add_row_numbers(
        matched, ["arena_id", "feed_row"], "next_id", start=max_id + 1
    )
    return numbered.selectExpr(
        "coalesce(arena_id, next_id) AS arena_id", *ARENA_NATURAL_KEY, "feed_row"
    )


def build_dates(schedule: DataFrame) -> DataFrame:
    """Build the date dimension from scheduled game dates, without filling the gaps between them.

    `season_type` is always null because games of several types can fall on the same date.
    """
    full_date = F.col("full_date")
    game_dates = (
        schedule.selectExpr("gameDateEst AS full_date")
        .filter(full_date.isNotNull())
        .distinct()
    )
    return game_dates.select(
        date_id(full_date).alias("date_id"),
        full_date,
        F.year(full_date).alias("year"),
        F.month(full_date).alias("month"),
        iso_weekday(full_date).alias("day_of_week"),
        F.weekofyear(full_date).alias("week_number"),
        F.lit(None).cast("string").alias("season_type"),
    )
