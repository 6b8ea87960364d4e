"""The fifteen standard data quality checks. Each takes tables keyed by name and returns the violating rows.

The checks run on either a stored `Warehouse` or an unvalidated `StarModel`, so none assumes that keys are
unique or non-null. Large inputs are reduced before joining.
"""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    GAMES,
    HEADLINE_STATS,
    PLAYER_STATS,
    PLAYERS,
    ROSTER,
    TEAM_STATS,
    TEAMS,
)
from starmart.operators.keys import (
    count_by_key,
    join_lookup,
    find_orphan_keys,
    orphan_rows,
    repeated_keys,
    find_duplicate_integer_keys,
)

Tables = Mapping[str, DataFrame]

INFO, WARNING, ERROR = "INFO", "WARNING", "ERROR"

EARLIEST_GAME = dt.datetime(2000, 1, 1)


@dataclass(frozen=True)
class Check:
    """A data quality check and its reporting metadata.

    Attributes:
        subject: Plural description of the violations, shown after their count in the message.
        severity: Severity reported when there are violations. A check with warnings still passes.
        reported_at_most: Cap on the count shown in the message; the exact count is reported separately.
    """

    number: int
    name: str
    category: str
    violations: Callable[[Tables], DataFrame]
    subject: str
    severity: str = ERROR
    reported_at_most: int | None = None


def duplicate_actions(tables: Tables) -> DataFrame:
    """Return action numbers that occur more than once in a game."""
    return find_duplicate_integer_keys(tables[ACTIONS.name], *ACTIONS.key)


def duplicate_player_stats(tables: Tables) -> DataFrame:
    """Return players with more than one stats row in a game."""
    return repeated_keys(tables[PLAYER_STATS.name], PLAYER_STATS.key)


def duplicate_team_stats(tables: Tables) -> DataFrame:
    """Return teams with more than one stats row in a game."""
    return repeated_keys(tables[TEAM_STATS.name], TEAM_STATS.key)


def orphan_players(tables: Tables) -> DataFrame:
    """Return players who have game stats but are not in the player dimension."""
    return find_orphan_keys(
        tables[PLAYER_STATS.name], tables[PLAYERS.name], PLAYERS.key
    )


def orphan_game_teams(tables: Tables) -> DataFrame:
    """Return games whose home team, away team or both are not in the team dimension."""
    fk_cols = ["home_team_id", "away_team_id"]
    return orphan_rows(
        tables[GAMES.name].select("game_id", *fk_cols),
        fk_cols,
        tables[TEAMS.name],
        "team_id",
    )


def orphan_team_stats(tables: Tables) -> DataFrame:
    """Return games that have team stats but are not in the schedule."""
    return find_orphan_keys(tables[TEAM_STATS.name], tables[GAMES.name], GAMES.key)


def orphan_arenas(tables: Tables) -> DataFrame:
    """Return games whose arena is not in the arena dimension."""
    games = tables[GAMES.name].select("game_id", "arena_id")
    return orphan_rows(games, ["arena_id"], tables[ARENAS.name], "arena_id")


def missing_scores(tables: Tables) -> DataFrame:
    """Return games with a null home or away score. A score of 0 is not missing."""
    return _select_scores(tables).filter("home_score IS NULL OR away_score IS NULL")


def negative_stats(tables: Tables) -> DataFrame:
    """Return player stats rows with negative points, rebounds or assists."""
    player_stats = tables[PLAYER_STATS.name].select(*PLAYER_STATS.key, *HEADLINE_STATS)
    return player_stats.filter(" OR ".join(f"{name} < 0" for name in HEADLINE_STATS))


def missing_names(tables: Tables) -> DataFrame:
    """Return players whose first or last name is null or empty. Names are not trimmed."""
    name_cols = ["first_name", "last_name"]
    is_missing = " OR ".join(f"coalesce({column}, '') = ''" for column in name_cols)
    return tables[PLAYERS.name].select("player_id", *name_cols).filter(is_missing)


def invalid_dates(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Return games whose start time is null, before 2000, or over a year after `as_of` (default: now)."""
    as_of = (as_of or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)
    earliest = F.expr(f"TIMESTAMP_NTZ '{EARLIEST_GAME}'")
    latest = F.expr(f"TIMESTAMP_NTZ '{as_of}' + INTERVAL 1 YEAR")
    start_time = F.col("game_datetime_est")
    games = tables[GAMES.name].select("game_id", start_time)
    return games.filter(start_time.isNull() | ~start_time.between(earliest, latest))


def wrong_team_count(tables: Tables) -> DataFrame:
    """Return games that appear in the team stats with a row count other than two."""
    return count_by_key(tables[TEAM_STATS.name], ["game_id"], "team_count").filter(
        "team_count != 2"
    )


def score_differs_from_team_stats(tables: Tables) -> DataFrame:
    """Return games whose score differs between the schedule and the box score, matched by home and away.

    If a game was delivered in several versions, each distinct mismatching combination is reported.
    """
    team_points = (
        tables[TEAM_STATS.name].select("game_id", "is_home_team", "points").distinct()
    )
    home = team_points.filter("is_home_team").selectExpr(
        "game_id", "points AS home_team_points"
    )
    away = team_points.filter("NOT is_home_team").selectExpr(
        "game_id", "points AS away_team_points"
    )
    joined = (
        _select_scores(tables).distinct().join(home, "game_id").join(away, "game_id")
    )
    return joined.filter(
        "home_score != home_team_points OR away_score != away_team_points"
    )


def score_differs_from_actions(tables: Tables) -> DataFrame:
    """Return games where a team's maximum (not last) running score differs from its score in the schedule."""
    max_scores = (
        tables[ACTIONS.name]
        .groupBy("game_id")
        .agg(
            F.max("score_home").alias("pbp_home"), F.max("score_away").alias("pbp_away")
        )
    )
    joined = max_scores.join(_select_scores(tables).distinct(), "game_id")
    return joined.filter("pbp_home != home_score OR pbp_away != away_score")


def off_roster(tables: Tables) -> DataFrame:
    """Return appearances where the player is not on the team's roster for any season."""
    join_keys = ["player_id", "team_id"]
    rosters = tables[ROSTER.name].select(*join_keys).distinct()
    unmatched = join_lookup(tables[PLAYER_STATS.name], rosters, join_keys, "left_anti")
    return unmatched.select("game_id", *join_keys).distinct()


def _select_scores(tables: Tables) -> DataFrame:
    return tables[GAMES.name].select("game_id", "home_score", "away_score")


def standard_checks(as_of: dt.datetime | None = None) -> list[Check]:
    """Return the checks run after every load. Reports and alerts identify them by these numbers and names."""
    duplicates = "Duplicates"
    integrity = "Referential Integrity"
    missing = "Missing Data"
    malformed = "Malformed Data"
    consistency = "Consistency"
    check_dates = partial(invalid_dates, as_of=as_of)
    return [
        Check(
            1,
            "Play-by-Play Duplicates",
            duplicates,
            duplicate_actions,
            "actions stored more than once",
        ),
        Check(
            2,
            "Player Game Stats Duplicates",
            duplicates,
            duplicate_player_stats,
            "repeated player lines",
        ),
        Check(
            3,
            "Team Game Stats Duplicates",
            duplicates,
            duplicate_team_stats,
            "repeated team lines",
        ),
        Check(
            4,
            "Player Stats → Players FK",
            integrity,
            orphan_players,
            "unknown players with statistics",
        ),
        Check(
            5,
            "Games → Teams FK",
            integrity,
            orphan_game_teams,
            "games of an unknown team",
        ),
        Check(
            6,
            "Team Stats → Games FK",
            integrity,
            orphan_team_stats,
            "unscheduled games with statistics",
        ),
        Check(
            7,
            "Games → Arenas FK",
            integrity,
            orphan_arenas,
            "games at an unknown arena",
        ),
        Check(
            8,
            "Games with Missing Scores",
            missing,
            missing_scores,
            "games lacking a score",
            WARNING,
        ),
        Check(
            9,
            "Negative Player Stats",
            malformed,
            negative_stats,
            "player lines with a negative count",
        ),
        Check(
            10,
            "Players with Missing Names",
            missing,
            missing_names,
            "players lacking a name",
        ),
        Check(
            11,
            "Invalid Game Dates",
            malformed,
            check_dates,
            "games with an implausible start time",
        ),
        Check(
            12,
            "Team Stats Count per Game",
            consistency,
            wrong_team_count,
            "games without two team lines",
        ),
        Check(
            13,
            "Game Score vs Team Stats",
            consistency,
            score_differs_from_team_stats,
            "scores that the box score contradicts",
        ),
        Check(
            14,
            "Play-by-Play Final Score",
            consistency,
            score_differs_from_actions,
            "scores that the play-by-play contradicts",
            WARNING,
        ),
        Check(
            15,
            "Player Stats vs Roster",
            consistency,
            off_roster,
            "appearances without a place on the team's roster",
            WARNING,
            reported_at_most=100,
        ),
    ]
