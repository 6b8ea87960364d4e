"""Queries that build each warehouse table from the feeds in a landing folder, before validation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.model import tables
from starmart.model.facts import build_games, count_games_without_arena
from starmart.model.star import StarModel
from starmart.sources.delivery import JSON_EXPORT, Delivery

log = logging.getLogger(__name__)


def teams(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team dimension from the players feed and the schedule's home and away teams."""
    return StarModel.landed(spark, folder).table(tables.TEAMS.name)


def players(spark: SparkSession, folder: str) -> DataFrame:
    """Build the player dimension from each player's first row."""
    return StarModel.landed(spark, folder).table(tables.PLAYERS.name)


def arenas(spark: SparkSession, folder: str) -> DataFrame:
    """Build the arena dimension, with surrogate keys in order of first appearance in the schedule."""
    return StarModel.landed(spark, folder).table(tables.ARENAS.name)


def dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the scheduled game dates."""
    return StarModel.landed(spark, folder).table(tables.DATES.name)


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """Build the roster fact of players by team and season."""
    return StarModel.landed(spark, folder).table(tables.ROSTER.name)


def games(
    spark: SparkSession, folder: str, arenas: DataFrame | None = None
) -> DataFrame:
    """Build the game fact: one row per schedule row, with its arena and date keys.

    Arenas are derived from the schedule by default. If `arenas` is given, unmatched games are dropped
    and their count is logged.
    """
    model = StarModel.landed(spark, folder)
    if arenas is None:
        return model.table(tables.GAMES.name)
    if dropped_count := count_games_without_arena(model.feeds["schedule"], arenas):
        log.warning(
            "Dropped %d games whose arena is not in the dimension", dropped_count
        )
    return build_games(model.feeds["schedule"], arenas).select(*tables.GAMES.columns)


def team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team statistics fact: a home row and an away row of totals per box score."""
    return StarModel.landed(spark, folder).table(tables.TEAM_STATS.name)


def player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the player statistics fact: one row per player listed in a box score."""
    return StarModel.landed(spark, folder).table(tables.PLAYER_STATS.name)


def player_stats_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Build the player statistics fact from the legacy export, whose player lists are JSON strings."""
    return StarModel.landed(spark, folder, JSON_EXPORT).table(tables.PLAYER_STATS.name)


def actions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the play-by-play fact: one row per feed row."""
    return StarModel.landed(spark, folder).table(tables.ACTIONS.name)


def leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the game leaders fact from the points leaders reported in the schedule."""
    return StarModel.landed(spark, folder).table(tables.LEADERS.name)


def leaders_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Build the home and away leaders for every statistic from the legacy export's JSON strings."""
    return StarModel.landed(spark, folder, JSON_EXPORT).table(tables.LEADERS.name)
