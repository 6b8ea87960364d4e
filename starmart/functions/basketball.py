"""Basketball rules as expressions over the warehouse's columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of game_status.
SCHEDULED = 1
LIVE = 2
FINAL = 3

PLAYERS_ON_COURT = 5
REGULAR_PERIODS = 4
PERIOD_SECONDS = 12 * 60

CLOCK_PATTERN = r"^\d{2}:\d{2}\z"


def is_valid_id(id_column: str) -> Column:
    """Return whether a player or team ID is set. Both null and 0 indicate a missing ID."""
    return F.col(id_column).isNotNull() & (F.col(id_column) != 0)


def has_final_score() -> Column:
    """Return whether a game is final and both scores are non-null."""
    return F.expr(
        f"game_status = {FINAL} AND home_score IS NOT NULL AND away_score IS NOT NULL"
    )


def has_two_teams() -> Column:
    """Return whether the home and away team IDs are non-zero and distinct."""
    return F.expr(
        "home_team_id != 0 AND away_team_id != 0 AND home_team_id != away_team_id"
    )


def points_scored() -> Column:
    """Return the points scored by an action, or 0 if it is not a made shot."""
    shot_value = F.expr(
        "CASE action_type WHEN '2pt' THEN 2 WHEN '3pt' THEN 3 WHEN 'freethrow' THEN 1 ELSE 0 END"
    )
    return F.when(F.col("shot_result") == "Made", shot_value).otherwise(0)


def home_lead() -> Column:
    """Return the home team's lead after an action, negative when it trails."""
    return F.col("score_home").cast("bigint") - F.col("score_away")


def has_valid_clock() -> Column:
    """Return whether an action's clock is in MM:SS format."""
    return F.col("clock").rlike(CLOCK_PATTERN)


def seconds_left_in_game() -> Column:
    """Return the seconds remaining in regulation or the current overtime. Assumes a valid clock."""
    minutes, seconds = (
        F.substring("clock", start, 2).try_cast("int") for start in (1, 4)
    )
    remaining_periods = F.greatest(
        REGULAR_PERIODS - F.col("period").cast("bigint"), F.lit(0)
    )
    return remaining_periods * PERIOD_SECONDS + minutes * 60 + seconds
