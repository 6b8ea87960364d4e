"""Home win-probability model based on the lead and the time remaining.

The lead approximates a random walk (Stern, JASA 1994), so it is scaled by the square root of the
time remaining, and home advantage decays as the game progresses.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import (
    PERIOD_SECONDS,
    REGULAR_PERIODS,
    has_final_score,
    has_valid_clock,
    home_lead,
    seconds_left_in_game,
)
from starmart.learning.logistic import fit_logistic, with_probability
from starmart.operators.keys import join_lookup

# Leads are clipped to this value: larger ones add no information and are usually outliers in the feed.
DECISIVE_LEAD = 40
# Time remaining is binned into steps of this many seconds, rounded up so that it is never zero.
TIME_STEP = 10
_STEPS_PER_GAME = REGULAR_PERIODS * PERIOD_SECONDS // TIME_STEP

# Feature expressions and their coefficient bounds. The bounds ensure that a larger lead never lowers the win
# probability, and prevent a few blowouts from pushing the home team's odds above 2:1 at tip-off.
_TERMS = {
    "margin / sqrt(share_left)": (0.0, 1.0),
    "margin": (0.0, 1.0),
    "sqrt(share_left)": (-0.69, 0.69),
}
_FEATURE_COLUMNS = ["margin", "share_left"]


def build_game_states(actions: DataFrame) -> DataFrame:
    """Build game-state features for each action with a valid score, period and clock."""
    states_df = (
        actions.filter(has_valid_clock())
        .select(
            "game_id",
            "action_number",
            "period",
            "clock",
            home_lead().alias("lead"),
            seconds_left_in_game().alias("seconds_left"),
        )
        .filter("period > 0 AND lead IS NOT NULL")
    )
    return states_df.selectExpr(
        "* EXCEPT (seconds_left)",
        f"greatest(-{DECISIVE_LEAD}, least(lead, {DECISIVE_LEAD})) AS margin",
        f"least((seconds_left DIV {TIME_STEP} + 1) / {_STEPS_PER_GAME}, 1) AS share_left",
    )


def train_win_model(actions: DataFrame, games: DataFrame, model_path: str) -> None:
    """Train the model on actions from finished games and save it to `model_path`, which must not exist yet."""
    finished_games_df = games.filter(
        has_final_score() & F.expr("home_score != away_score")
    )
    labels_df = finished_games_df.selectExpr(
        "game_id", "home_score > away_score AS home_won"
    )
    lower_bounds, upper_bounds = (
        Matrices.dense(1, len(_TERMS), bounds) for bounds in zip(*_TERMS.values())
    )
    model = fit_logistic(
        join_lookup(build_game_states(actions), labels_df, ["game_id"]),
        _FEATURE_COLUMNS,
        "home_won",
        list(_TERMS),
        fitIntercept=False,
        regParam=1e-4,
        tol=1e-5,
        lowerBoundsOnCoefficients=lower_bounds,
        upperBoundsOnCoefficients=upper_bounds,
    )
    model.save(model_path)


def trace_win_probability(actions: DataFrame, model_path: str) -> DataFrame:
    """Return the game states in `actions` with the `home_win_probability` predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = with_probability(
        build_game_states(actions), model, list(_TERMS), "home_win_probability"
    )
    return scored_df.drop(*_FEATURE_COLUMNS)
