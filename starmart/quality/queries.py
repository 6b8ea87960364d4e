"""Standalone queries that run each quality check on the unvalidated feeds in a landing folder."""

import datetime as dt
from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model.facts import build_games_with_arena_natural_key
from starmart.model.lineage import deduplicate_by_source_order
from starmart.model.star import StarModel
from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    GAMES,
    HEADLINE_STATS,
    LEADERS,
    PLAYER_STATS,
    TEAM_STATS,
    TEAMS,
)
from starmart.operators.reshape import HOME
from starmart.quality import checks, integrity, profile, reconcile, rules, statistics
from starmart.session import run_concurrently
from starmart.sources.delivery import (
    FIRST_DELIVERY,
    NEXT_DELIVERY,
    Delivery,
    landing_path,
)
from starmart.sources.feeds import FEED_ROW
from starmart.sources.parquet import ParquetSource
from starmart.warehouse.store import Warehouse

# Validate game dates as of the first delivery date, so results do not depend on the current date.
AS_OF = dt.datetime(2025, 1, 1)


def duplicate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return actions delivered more than once, as exact duplicates or with edits."""
    return checks.duplicate_actions(StarModel.landed(spark, folder))


def duplicate_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return players listed more than once for a game, within or across box scores."""
    return checks.duplicate_player_stats(
        _build_tables_with_player_details(spark, folder)
    )


def duplicate_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return teams that have a duplicate box score or are listed as both home and away."""
    return checks.duplicate_team_stats(StarModel.landed(spark, folder))


def orphan_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return players who appear in box scores but are missing from the players feed."""
    return checks.orphan_players(_build_tables_with_player_details(spark, folder))


def orphan_game_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return games in the next delivery that would have no matching team if loaded before their dimensions."""
    teams = StarModel.landed(spark, folder)[TEAMS.name]
    games = build_games_with_arena_natural_key(
        Delivery.landed(spark, folder, NEXT_DELIVERY)["schedule"]
    )
    return checks.orphan_game_teams({GAMES.name: games, TEAMS.name: teams})


def orphan_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return games that have a box score but are missing from the schedule."""
    return checks.orphan_team_stats(_build_tables_without_arena_ids(spark, folder))


def orphan_arenas(spark: SparkSession, folder: str) -> DataFrame:
    """Return games in the next delivery that would have no matching arena if loaded before their dimensions."""
    arenas = StarModel.landed(spark, folder)[ARENAS.name]
    games = StarModel(
        Delivery.landed(spark, folder, NEXT_DELIVERY), known_arenas=arenas
    )[GAMES.name]
    return checks.orphan_arenas({GAMES.name: games, ARENAS.name: arenas})


def missing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return schedule rows with a missing score."""
    return checks.missing_scores(_build_tables_without_arena_ids(spark, folder))


def negative_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return player stats rows with negative points, rebounds or assists."""
    return checks.negative_stats(
        _build_tables_with_player_details(spark, folder, *HEADLINE_STATS)
    )


def missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return players whose first source row is missing a name."""
    return checks.missing_names(StarModel.landed(spark, folder))


def invalid_dates(
    spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return schedule rows whose start time is unparseable, too early or too far in the future."""
    return checks.invalid_dates(_build_tables_without_arena_ids(spark, folder), as_of)


def wrong_team_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose box scores do not produce exactly two team rows."""
    return checks.wrong_team_count(StarModel.landed(spark, folder))


def score_differs_from_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return schedule scores that do not match a box score."""
    return checks.score_differs_from_team_stats(
        _build_tables_without_arena_ids(spark, folder)
    )


def score_differs_from_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return schedule scores that do not match the play-by-play."""
    return checks.score_differs_from_actions(
        _build_tables_without_arena_ids(spark, folder)
    )


def off_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return all appearances where the player has never been on the team's roster."""
    return checks.off_roster(_build_tables_with_player_details(spark, folder))


def foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan counts for all seventeen foreign keys."""
    return integrity.foreign_key_report(StarModel.landed(spark, folder))


def shared_tricodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return active teams that share a three-letter code."""
    return integrity.shared_tricodes(StarModel.landed(spark, folder)[TEAMS.name])


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count games by status and by whether they have a score, a box score and actions."""
    model = StarModel.landed(spark, folder)
    return integrity.feed_coverage(
        model.games, model[TEAM_STATS.name], model[ACTIONS.name]
    )


def team_totals_vs_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return team totals in each game's first box score that differ from the sum of the player stats."""
    model = StarModel.landed(spark, folder)
    # Key on home/away: an unvalidated box score may have a missing or identical team ID on both sides.
    side_keys = ["game_id", "is_home_team"]
    player_rows = model.first_player_lists(*reconcile.ADDITIVE_MEASURES)
    player_stats = deduplicate_by_source_order(
        player_rows.withColumn("is_home_team", F.col("side_no") == HOME),
        [*side_keys, "player_id"],
    )
    return reconcile.team_totals_vs_players(model.team_lines, player_stats, side_keys)


def derived_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentages and rebound totals that do not match the counts in each game's first box score."""
    return reconcile.derived_team_stats(StarModel.landed(spark, folder).team_lines)


def actions_vs_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return player stats that differ from the values recomputed from the play-by-play."""
    model = StarModel.landed(spark, folder)
    return reconcile.actions_vs_player_stats(
        model.actions, model.player_lines(*HEADLINE_STATS)
    )


def leaders_vs_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return points leaders in the schedule that do not match the box score."""
    model = StarModel.landed(spark, folder)
    leaders = deduplicate_by_source_order(model[LEADERS.name], LEADERS.key)
    return reconcile.leaders_vs_player_stats(leaders, model.player_lines("points"))


def row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each row-level rule, covering basketball logic and valid feed codes."""
    return rules.row_rule_report(_build_tables_without_arena_ids(spark, folder))


def action_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose play-by-play actions are out of order."""
    return reconcile.action_sequence_faults(StarModel.landed(spark, folder).actions)


def stat_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistical outliers in points, rebounds and assists."""
    return statistics.stat_outliers(
        StarModel.landed(spark, folder).player_lines(*HEADLINE_STATS)
    )


def stat_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the main player stats for starters and reserves."""
    player_stats = StarModel.landed(spark, folder).player_lines(
        "starter", "minutes", *HEADLINE_STATS
    )
    return statistics.stat_percentiles(player_stats)


def team_stat_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in team stats between the first delivery and the next."""
    baseline, current = (
        StarModel.landed(spark, folder, name)
        for name in (FIRST_DELIVERY, NEXT_DELIVERY)
    )
    return statistics.team_stat_drift(baseline.team_lines, current.team_lines)


def action_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw play-by-play feed."""
    return profile.profile_columns(
        ParquetSource(spark, landing_path(folder, "pbp")).read().drop(FEED_ROW)
    )


def distinct_across_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Store HLL sketches of each delivery's actions, then estimate distinct counts from the sketches alone."""
    sketch_table = Warehouse.temporary(spark).table(profile.ACTION_SKETCHES)
    for name in (FIRST_DELIVERY, NEXT_DELIVERY):
        profile.store_action_sketches(
            sketch_table, name, StarModel.landed(spark, folder, name)[ACTIONS.name]
        )
    return profile.estimate_distinct(sketch_table.read())


def _build_tables_without_arena_ids(spark: SparkSession, folder: str) -> checks.Tables:
    """Build the tables without assigning arena surrogate keys, saving work for checks that do not use them."""
    model = StarModel.landed(spark, folder)
    return ChainMap(
        {GAMES.name: build_games_with_arena_natural_key(model.feeds["schedule"])}, model
    )


def _build_tables_with_player_details(
    spark: SparkSession, folder: str, *detail_cols: str
) -> checks.Tables:
    """Build the tables, reading only the ID columns and `detail_cols` for player stats."""
    model = StarModel.landed(spark, folder)
    return ChainMap({PLAYER_STATS.name: model.player_rows(*detail_cols)}, model)
