"""Train models on a landing folder's first delivery, and apply the predictive ones to the next delivery."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.queries import stints
from starmart.learning import plus_minus, shots, styles, win_probability
from starmart.model.star import StarModel
from starmart.model.tables import ACTIONS
from starmart.operators.keys import join_lookup
from starmart.sources.delivery import NEXT_DELIVERY
from starmart.storage.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)


def score_new_shots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Train and save a shot model, then predict the make probability of each shot in the new games."""
    history = StarModel.landed(spark, landing_dir)
    model_path = new_scratch_path(spark, "shots")
    shots.train_shot_model(history.actions, model_path)
    scored_df = checkpoint(
        shots.score_shots(
            _get_new_game_actions(spark, landing_dir, history), model_path
        )
    )
    log.info(
        "Scored %d shots with a mean squared error of %s",
        *shots.prediction_error(scored_df)
    )
    return scored_df


def trace_new_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Train and save a win-probability model, then predict the home win probability throughout the new games."""
    history = StarModel.landed(spark, landing_dir)
    model_path = new_scratch_path(spark, "win_probability")
    win_probability.train_win_model(history.actions, history.games, model_path)
    return win_probability.trace_win_probability(
        _get_new_game_actions(spark, landing_dir, history), model_path
    )


def player_styles(
    spark: SparkSession, landing_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Return each qualifying player's rates and style cluster. Write cluster sizes and means to `summary_path`."""
    player_stats = StarModel.landed(spark, landing_dir).player_lines(
        "minutes", *styles.RATES.values()
    )
    clustered_df = styles.assign_styles(styles.build_per36_profiles(player_stats))
    summary_path = summary_path or new_scratch_path(spark, "styles")
    styles.summarize_styles(clustered_df).write.parquet(summary_path)
    log.info("Wrote the styles' sizes and mean rates to %s", summary_path)
    return clustered_df


def adjusted_plus_minus(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate each player's effect on the margin per 100 possessions, controlling for teammates and opponents."""
    return plus_minus.adjusted_plus_minus(stints(spark, landing_dir))


def _get_new_game_actions(
    spark: SparkSession, landing_dir: str, history: StarModel
) -> DataFrame:
    existing_games_df = history[ACTIONS.name].select("game_id").distinct()
    return join_lookup(
        StarModel.landed(spark, landing_dir, NEXT_DELIVERY).actions,
        existing_games_df,
        ["game_id"],
        "left_anti",
    )
