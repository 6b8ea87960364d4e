"""Player reports. Inputs must be unique by key, as the warehouse tables are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_from_id, season_of
from starmart.model.tables import HEADLINE_STATS
from starmart.operators.keys import count_by_key, join_lookup
from starmart.operators.ordered import add_running_totals, add_rolling_aggregates
from starmart.operators.reshape import unpivot_measures


def top_scorers(
    player_stats: DataFrame, players: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top single-game stat lines by points. Rows are not aggregated, so a player can repeat."""
    sort_cols = [F.desc_nulls_last("points"), "game_id", "player_id"]
    player_names = players.selectExpr(
        "player_id", "first_name || ' ' || last_name AS player"
    )
    stats_with_names = join_lookup(player_stats, player_names, ["player_id"])
    top_stats = (
        stats_with_names.select("game_id", "player_id", "player", *HEADLINE_STATS)
        .orderBy(*sort_cols)
        .limit(places)
    )
    return top_stats.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def find_most_frequent_player(player_stats: DataFrame) -> int | None:
    """Return the id of the player with the most stat lines, breaking ties by lowest id."""
    top_row = (
        count_by_key(player_stats, ["player_id"], "lines")
        .orderBy(F.desc("lines"), "player_id")
        .first()
    )
    return top_row.player_id if top_row else None


def game_log(
    player_stats: DataFrame, games: DataFrame, dates: DataFrame, player_id: int | None
) -> DataFrame:
    """Return a player's per-game stats, ranked by `recency` (1 is the most recent game)."""
    game_stats = (
        player_stats.filter(F.col("player_id") == F.lit(player_id))
        .join(games.selectExpr("game_id", "game_date_id AS date_id"), "game_id")
        .join(dates.select("date_id", "full_date"), "date_id")
        .select("player_id", "game_id", "full_date", *HEADLINE_STATS)
    )
    recency = F.row_number().over(
        Window.partitionBy("player_id").orderBy(F.desc("full_date"), "game_id")
    )
    return game_stats.select(
        "player_id", "game_id", recency.alias("recency"), "full_date", *HEADLINE_STATS
    )


def rolling_form(
    player_stats: DataFrame, games: DataFrame, last_games: int = 5
) -> DataFrame:
    """Compute each player's rolling averages over `last_games` appearances, across teams and seasons."""
    appearances = _get_player_appearances(player_stats, games).select(
        "player_id", "game_id", "full_date", *HEADLINE_STATS
    )
    avg_exprs = {
        "avg_points": F.avg("points"),
        "avg_rebounds": F.avg("rebounds_total"),
        "avg_assists": F.avg("assists"),
    }
    rolling_stats = add_rolling_aggregates(
        appearances,
        ["player_id"],
        ["full_date", "game_id"],
        last_games,
        position="game_no",
        aggregates=avg_exprs,
        previous={"last_date": F.col("full_date")},
    )
    return rolling_stats.selectExpr(
        "player_id",
        "game_id",
        "full_date",
        "int(game_no) AS game_no",
        "points",
        *avg_exprs,
        "datediff(full_date, last_date) AS days_since_last",
    )


def season_totals(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate stats by player, season and team. `field_goal_pct` skips rows with null makes or attempts."""
    non_null_filter = "FILTER (WHERE field_goals_made IS NOT NULL AND field_goals_attempted IS NOT NULL)"
    made_sql = f"sum(field_goals_made) {non_null_filter}"
    attempted_sql = f"sum(field_goals_attempted) {non_null_filter}"
    return (
        _get_player_appearances(player_stats, games)
        .groupBy("player_id", season_of(F.col("full_date")).alias("season"), "team_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(starter) AS starts"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ["minutes", *HEADLINE_STATS]
            ),
            F.expr("sum(points) / count(*) AS points_per_game"),
            F.expr(
                f"IF({attempted_sql} > 0, {made_sql} / {attempted_sql}, NULL) AS field_goal_pct"
            ),
        )
    )


def game_leaders(player_stats: DataFrame, places: int = 3) -> DataFrame:
    """Rank team leaders in points, rebounds and assists per game. Ties share a rank; zeros are excluded."""
    stat_cols = {"points": "points", "rebounds": "rebounds_total", "assists": "assists"}
    unpivoted_stats = unpivot_measures(
        player_stats, ["game_id", "team_id", "player_id"], stat_cols, label="stat_type"
    )
    partition_cols = ["game_id", "team_id", "stat_type"]
    rank = (
        F.rank()
        .over(Window.partitionBy(*partition_cols).orderBy(F.desc("value")))
        .alias("place")
    )
    ranked = unpivoted_stats.filter("team_id IS NOT NULL AND value > 0").select(
        *partition_cols, "player_id", "value", rank
    )
    return ranked.filter(F.col("place") <= places)


def roster_spells(roster: DataFrame) -> DataFrame:
    """Collapse each player's consecutive seasons with a team into a history with validity ranges.

    Duplicate rows are ignored. Team 0 and seasons not formatted as a four-digit year are excluded.
    """
    seasons = (
        roster.filter(
            r"player_id IS NOT NULL AND team_id != 0 AND season RLIKE r'^[0-9]{4}\z'"
        )
        .selectExpr("player_id", "team_id", "try_cast(season AS INT) AS season")
        .distinct()
    )
    # Gaps and islands: season - rank is constant for consecutive seasons. Four-digit years bound the window size.
    rank = F.row_number().over(
        Window.partitionBy("player_id", "team_id").orderBy("season")
    )
    season_ranges = (
        seasons.withColumn("run", F.col("season") - rank)
        .groupBy("player_id", "team_id", "run")
        .agg(F.min("season").alias("from_season"), F.max("season").alias("to_season"))
    )
    numbered_ranges = add_running_totals(
        season_ranges,
        ["player_id"],
        ["from_season", "team_id"],
        totals={"spell_no": F.lit(1)},
    )
    return numbered_ranges.select(
        "player_id",
        "team_id",
        "from_season",
        "to_season",
        F.col("spell_no").cast("int"),
        (F.col("to_season") == seasons.agg(F.max("season")).scalar()).alias(
            "is_current"
        ),
    )


def _get_player_appearances(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Return the stat lines of players who played (non-null points) in games with a known `full_date`."""
    dated_games = games.filter("game_date_id IS NOT NULL")
    game_dates = dated_games.select(
        "game_id", date_from_id(F.col("game_date_id")).alias("full_date")
    )
    return join_lookup(
        player_stats.filter("points IS NOT NULL"), game_dates, ["game_id"]
    )
