"""Play-by-play reports. `actions` must be unique by game and action number, as in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import home_lead, is_valid_id, points_scored
from starmart.model.tables import ACTIONS
from starmart.operators.ordered import add_running_totals
from starmart.operators.skew import has_skewed_group

PLAY_ORDER = ["order_number", "action_number"]

# Court coordinates range from 0 to 100 on both axes.
COURT_SIZE = 100


def running_totals(actions: DataFrame) -> DataFrame:
    """Reconcile each player's running assist, rebound, turnover and foul counts with the feed's totals."""
    reported_total_sql = """CASE action_type
        WHEN 'rebound' THEN rebound_total WHEN 'turnover' THEN turnover_total ELSE foul_personal_total END"""
    stat_events = actions.filter("order_number IS NOT NULL").selectExpr(
        "game_id",
        *PLAY_ORDER,
        f"""stack(2,
            action_type, IF(action_type IN ('rebound', 'turnover', 'foul'), player_id, NULL), {reported_total_sql},
            'assist', assist_person_id, assist_total
        ) AS (stat, player_id, reported_total)""",
    )
    running_counts = add_running_totals(
        stat_events.filter(is_valid_id("player_id")),
        ["game_id", "player_id", "stat"],
        PLAY_ORDER,
        totals={"so_far": F.lit(1)},
        split=has_skewed_game(actions),
    )
    return running_counts.selectExpr(
        "game_id",
        "action_number",
        "stat",
        "player_id",
        "int(so_far) AS running_total",
        "reported_total",
        "so_far = reported_total AS agrees",
    )


def shot_chart(actions: DataFrame, cells_per_side: int = 10) -> DataFrame:
    """Compute attempts and field goal percentage by team and court grid cell, with the all-team percentage."""

    def build_cell_sql(axis: str) -> str:
        return f"least(int({axis}_coord / {COURT_SIZE / cells_per_side}D), {cells_per_side - 1}) cell_{axis}"

    in_bounds = " AND ".join(
        f"{axis}_coord BETWEEN 0 AND {COURT_SIZE}" for axis in "xy"
    )
    shots = actions.filter(
        "is_field_goal AND team_id IS NOT NULL AND shot_result IN ('Made', 'Missed')"
    )
    per_team = (
        shots.filter(in_bounds)
        .selectExpr("team_id", build_cell_sql("x"), build_cell_sql("y"), "shot_result")
        .groupBy("team_id", "cell_x", "cell_y")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(shot_result = 'Made') AS made"),
        )
    )
    # One row per grid cell, so this is small enough to broadcast.
    overall = per_team.groupBy("cell_x", "cell_y").agg(
        F.expr("sum(made) / sum(attempts) AS overall_pct")
    )
    return per_team.join(F.broadcast(overall), ["cell_x", "cell_y"]).selectExpr(
        *per_team.columns, "made / attempts AS field_goal_pct", "overall_pct"
    )


def game_flow(actions: DataFrame) -> DataFrame:
    """Compute each period's closing score, points, lead changes and biggest leads from reported scores."""
    state_cols = ["period", "score_home", "score_away"]
    scores = (
        actions.select("game_id", *PLAY_ORDER, *state_cols)
        .dropna()
        .withColumn("lead", home_lead())
    )
    with_previous_scores = add_running_totals(
        scores,
        ["game_id"],
        ["period", *PLAY_ORDER],
        totals={"step_no": F.lit(1)},
        previous={
            "last_lead": F.expr("nullif(lead, 0)"),
            "last_home": F.col("score_home"),
            "last_away": F.col("score_away"),
        },
    )
    # Row-to-row score deltas sum to the difference between consecutive periods' closing scores.
    return with_previous_scores.groupBy("game_id", "period").agg(
        F.expr("max_by(score_home, step_no) AS score_home"),
        F.expr("max_by(score_away, step_no) AS score_away"),
        F.expr("sum(score_home - coalesce(last_home, 0L)) AS home_points"),
        F.expr("sum(score_away - coalesce(last_away, 0L)) AS away_points"),
        F.expr("count_if(sign(lead) * sign(last_lead) < 0) AS lead_changes"),
        F.expr("greatest(max(lead), 0) AS biggest_home_lead"),
        F.expr("greatest(-min(lead), 0) AS biggest_away_lead"),
    )


def possession_efficiency(actions: DataFrame) -> DataFrame:
    """Compute possession counts and points per 100 possessions by game and team.

    A new possession starts whenever the period or the team with the ball changes.
    """
    is_skewed = has_skewed_game(actions)
    plays = actions.filter(
        "order_number IS NOT NULL AND period IS NOT NULL AND possession != 0"
    ).select(
        "game_id",
        *PLAY_ORDER,
        "period",
        "possession",
        F.when(F.expr("team_id = possession"), points_scored())
        .otherwise(0)
        .alias("points"),
    )
    state = F.struct("period", "possession")
    with_previous_state = add_running_totals(
        plays, ["game_id"], PLAY_ORDER, previous={"before": state}, split=is_skewed
    )
    is_new_possession = (~state.eqNullSafe(F.col("before"))).cast("int")
    numbered_plays = add_running_totals(
        with_previous_state,
        ["game_id"],
        PLAY_ORDER,
        totals={"possession_no": is_new_possession},
        split=is_skewed,
    )
    possessions = numbered_plays.groupBy("game_id", "possession", "possession_no").agg(
        F.expr("sum(points) points")
    )
    return possessions.groupBy("game_id", F.expr("possession AS team_id")).agg(
        F.expr("count(*) AS possessions"),
        F.expr("count_if(points > 0) AS scoring_possessions"),
        F.expr("sum(points) AS points"),
        F.expr("100 * sum(points) / count(*) AS points_per_100"),
    )


def has_skewed_game(actions: DataFrame) -> bool:
    """Return whether any game has too many actions for one task. If not, finer partitions also fit."""
    return has_skewed_group(actions, ["game_id"], unique_by=ACTIONS.key)
