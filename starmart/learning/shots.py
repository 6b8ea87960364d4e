"""Shot make-probability model, using only features known before the shot is released."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, Row

from starmart.learning.logistic import fit_logistic, with_probability

DISTANCE_BIN_FEET = 5
# Shots from 35 feet or more share the last bin, since they are all similarly unlikely to score.
MAX_DISTANCE_BIN = 7
MAX_SHOT_DISTANCE_FEET = 100

_FEATURE_EXPRESSIONS = {
    "band": f"least(int(shot_distance / {DISTANCE_BIN_FEET}), {MAX_DISTANCE_BIN})",
    "is_three": "action_type = '3pt'",
    "is_dunk": "sub_type <=> 'dunk'",
    "is_layup": "sub_type <=> 'layup'",
    "on_fast_break": "coalesce(contains(qualifiers, 'fastbreak'), false)",
}
_TERMS = [
    *(f"band = {bin_index}" for bin_index in range(MAX_DISTANCE_BIN + 1)),
    *list(_FEATURE_EXPRESSIONS)[1:],
]


def field_goal_attempts(actions: DataFrame) -> DataFrame:
    """Return shots with a known result and a valid distance, with their features and `made` label."""
    return actions.filter(
        "action_type IN ('2pt', '3pt') AND shot_result IN ('Made', 'Missed')"
        f" AND shot_distance BETWEEN 0 AND {MAX_SHOT_DISTANCE_FEET}"
    ).selectExpr(
        "game_id",
        "action_number",
        "shot_distance",
        "shot_result = 'Made' AS made",
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
    )


def train_shot_model(actions: DataFrame, model_path: str) -> None:
    """Train the model on the shots in `actions` and save it to `model_path`, which must not exist yet."""
    shots_df = field_goal_attempts(actions)
    fit_logistic(
        shots_df, list(_FEATURE_EXPRESSIONS), "made", _TERMS, regParam=1e-3, tol=1e-5
    ).save(model_path)


def score_shots(actions: DataFrame, model_path: str) -> DataFrame:
    """Return the shots in `actions` with the `make_probability` predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    return with_probability(
        field_goal_attempts(actions), model, _TERMS, "make_probability"
    ).drop(*_FEATURE_EXPRESSIONS)


def prediction_error(scored_shots: DataFrame) -> Row:
    """Return the number of `shots` and the `mean_squared_error` (Brier score) of their predictions."""
    return scored_shots.selectExpr(
        "count(*) AS shots",
        "avg(pow(make_probability - int(made), 2)) AS mean_squared_error",
    ).first()
