"""Team and calendar reports. `games` must have one row per game, as in the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.basketball import has_final_score, has_two_teams
from starmart.functions.calendar import date_from_id, season_of
from starmart.operators.keys import join_lookup
from starmart.operators.reshape import unpivot_home_away
from starmart.storage.scratch import checkpoint

ITERATIONS_PER_CHECKPOINT = 5


def games_at_arena(
    games: DataFrame, arenas: DataFrame, teams: DataFrame, arena_name: str
) -> DataFrame:
    """Return all games, played or not, at arenas exactly matching `arena_name`, with both team names."""
    arena_games = games.join(
        arenas.filter(F.col("arena_name") == arena_name), "arena_id", "left_semi"
    )
    return get_results_with_team_names(arena_games, teams)


def get_results_with_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the score and team names for each game whose teams both have a match in `teams`."""
    team_names = teams.select("team_id", "team_name")
    for team_col in ("home_team", "away_team"):
        games = join_lookup(
            games, team_names.toDF(f"{team_col}_id", team_col), [f"{team_col}_id"]
        )
    return games.select("game_id", "home_team", "away_team", "home_score", "away_score")


def standings_by_date(games: DataFrame) -> DataFrame:
    """Compute each team's cumulative regular-season record and point margin by game date, from the scores.

    Games are pre-aggregated by day, so each window partition has at most 366 rows regardless of game count.
    """
    standings_filter = "season_type = 'Regular Season' AND home_score != away_score AND game_date_id IS NOT NULL"
    daily_totals = (
        _get_team_results(games.filter(standings_filter))
        .groupBy("team_id", date_from_id(F.col("game_date_id")).alias("full_date"))
        .agg(
            F.expr("count(*) AS games_that_day"),
            F.expr("count_if(margin > 0) AS wins"),
            F.expr("count_if(margin < 0) AS losses"),
            F.expr("sum(margin) AS point_margin"),
        )
        .withColumn("season", season_of(F.col("full_date")))
    )
    season_window = Window.partitionBy("team_id", "season").orderBy("full_date")
    cumulative_exprs = [
        F.sum(name).over(season_window).alias(name)
        for name in ("wins", "losses", "point_margin")
    ]
    standings = daily_totals.select(
        "team_id", "full_date", "season", "games_that_day", *cumulative_exprs
    )
    return standings.selectExpr("*", "wins / (wins + losses) AS win_pct")


def strength_ratings(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Rate teams by point margin, iteratively adjusted for opponent strength.

    A rating is the mean of margin plus opponent rating over a team's games and one synthetic tie against
    an average team, which ensures convergence. Games are pre-aggregated by team and opponent.
    """
    matchups = checkpoint(
        _get_team_results(games)
        .groupBy("team_id", "opponent_id")
        .agg(F.expr("count(*) AS games"), F.expr("sum(margin) AS margin"))
    )
    agg_exprs = [
        F.expr("sum(games) AS games"),
        F.expr("sum(margin) / sum(games) AS avg_margin"),
        F.expr("sum(margin + games * opponent_rating) / (sum(games) + 1) AS rating"),
    ]
    rated_matchups = matchups.withColumn("opponent_rating", F.lit(0.0))
    for iteration in range(1, iterations):
        ratings = rated_matchups.groupBy("team_id").agg(agg_exprs[-1])
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ratings = checkpoint(ratings)
        rated_matchups = join_lookup(
            matchups, ratings.toDF("opponent_id", "opponent_rating"), ["opponent_id"]
        )
    return rated_matchups.groupBy("team_id").agg(*agg_exprs)


def scoring_rollup(games: DataFrame) -> DataFrame:
    """Roll up scoring and home advantage in finished games by season type, year and month, with subtotals."""
    finished_games = games.filter(
        has_final_score() & F.isnotnull("game_date_id")
    ).selectExpr(
        "season_type",
        "int(game_date_id DIV 10000) AS year",
        "int(game_date_id DIV 100 % 100) AS month",
        "bigint(home_score) + away_score AS points",
        "bigint(home_score) - away_score AS margin",
    )
    group_cols = ["season_type", "year", "month"]
    # Pre-aggregate by month, because rollup duplicates its input for each grouping level.
    monthly_totals = finished_games.groupBy(*group_cols).agg(
        F.expr("count(*) AS games"),
        F.expr("count_if(margin > 0) AS home_wins"),
        F.expr("sum(points) AS points"),
        F.expr("sum(margin) AS margin"),
    )
    rollup_stats = monthly_totals.rollup(*group_cols).agg(
        F.expr(
            "array('month', 'year', 'type', 'all')[bit_count(grouping_id())] AS level"
        ),
        F.expr("sum(games) AS games"),
        F.expr("sum(home_wins) AS home_wins"),
        F.expr("sum(points) / sum(games) AS avg_points"),
        F.expr("sum(margin) / sum(games) AS avg_home_margin"),
    )
    metric_cols = ["games", "home_wins", "avg_points", "avg_home_margin"]
    return rollup_stats.filter("games > 0").select("level", *group_cols, *metric_cols)


def _get_team_results(games: DataFrame) -> DataFrame:
    """Unpivot each finished game into one row per team, with its opponent and point margin."""
    return unpivot_home_away(
        games.filter(has_final_score() & has_two_teams()),
        {
            "game_date_id": "game_date_id",
            "team_id": "{side}_team_id",
            "opponent_id": "{other}_team_id",
            "margin": "bigint({side}_score) - {other}_score",
        },
    )
