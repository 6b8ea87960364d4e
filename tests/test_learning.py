from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.learning import plus_minus, queries, shots, styles, win_probability
from starmart.model.sql import TABLE_QUERIES_FROM_UPDATE, first_per_key, with_model_ctes
from starmart.model.star import StarModel
from starmart.operators.ridge import NotConvergedError
from tests.support import (
    assert_matches_sql,
    connect,
    data_folder,
    make_df,
    collect_sorted,
)

NEW_ACTIONS = f"""(
    SELECT * FROM ({first_per_key(TABLE_QUERIES_FROM_UPDATE["fact_play_by_play"], "game_id", "action_number")})
    ANTI JOIN pbp_feed ON gameId = game_id
)"""
IS_SHOT = """
action_type IN ('2pt', '3pt') AND shot_result IN ('Made', 'Missed') AND shot_distance BETWEEN 0 AND 100
"""


@pytest.fixture(scope="module")
def large_folder():
    return data_folder("sf0.1")


def test_shot_model_meets_distance_bucket_baseline_on_unseen_games(spark, large_folder):
    scored_df = queries.score_new_shots(spark, large_folder)
    columns = "game_id, action_number, shot_distance, shot_result = 'Made' AS made"
    new_shots_sql = f"SELECT {columns} FROM {NEW_ACTIONS} WHERE {IS_SHOT}"
    assert_matches_sql(scored_df.drop("make_probability"), new_shots_sql, large_folder)

    bucket_rates_sql = with_model_ctes(f"""
        SELECT floor(shot_distance / 5), avg((shot_result = 'Made')::INT)
        FROM unique_actions WHERE {IS_SHOT} GROUP BY 1
    """)
    make_rate_by_bucket = dict(
        connect(large_folder).execute(bucket_rates_sql).fetchall()
    )
    rows = scored_df.collect()
    baseline_mse = np.mean(
        [
            (make_rate_by_bucket.get(row.shot_distance // 5, 0.5) - row.made) ** 2
            for row in rows
        ]
    )
    model_mse = np.mean([(row.make_probability - row.made) ** 2 for row in rows])
    assert model_mse <= baseline_mse + 0.001
    assert shots.prediction_error(scored_df) == (len(rows), pytest.approx(model_mse))


def test_shot_model_has_no_target_leakage(spark, hostile_folder, tmp_path):
    actions_df = StarModel.landed(spark, hostile_folder).actions
    model_path = str(tmp_path / "model")
    shots.train_shot_model(actions_df, model_path)
    flipped_result = F.expr("decode(shot_result, 'Made', 'Missed', 'Missed', 'Made')")
    flipped_df = actions_df.withColumn("shot_result", flipped_result).drop(
        "score_home", "description", "assist_person_id"
    )
    original_scores_df, flipped_scores_df = (
        shots.score_shots(df, model_path).drop("made")
        for df in (actions_df, flipped_df)
    )
    assert collect_sorted(original_scores_df) == collect_sorted(flipped_scores_df)


def test_win_probability_is_plausible_on_unseen_games(spark, large_folder):
    predictions_df = queries.trace_new_games(spark, large_folder)
    game_states_sql = rf"""
        SELECT game_id, action_number, period, clock, score_home - score_away AS lead FROM {NEW_ACTIONS}
        WHERE lead IS NOT NULL AND period > 0 AND regexp_full_match(clock, '\d\d:\d\d')
    """
    assert_matches_sql(
        predictions_df.drop("home_win_probability"), game_states_sql, large_folder
    )

    predictions_pdf = (
        predictions_df.toPandas()
        .rename(columns={"home_win_probability": "chance"})
        .sort_values("lead")
    )
    assert predictions_pdf.chance.between(0, 1).all()
    assert predictions_pdf.groupby(
        ["period", "clock"]
    ).chance.is_monotonic_increasing.all()
    assert predictions_pdf.query("period == 4 and lead >= 10").chance.mean() > 0.8
    assert predictions_pdf.query("period == 4 and lead <= -10").chance.mean() < 0.2
    assert (
        0.25 < predictions_pdf.query("period == 1 and lead == 0").chance.mean() < 0.75
    )


def test_win_probability_is_near_half_without_training_games(
    spark, hostile_folder, tmp_path
):
    star_model = StarModel.landed(spark, hostile_folder)
    model_path = str(tmp_path / "model")
    win_probability.train_win_model(
        star_model.actions, star_model.games.limit(0), model_path
    )
    predictions_df = win_probability.trace_win_probability(
        star_model.actions, model_path
    )
    assert {
        round(probability, 2)
        for (probability,) in collect_sorted(predictions_df, "home_win_probability")
    } == {0.5}


def test_player_styles_have_correct_rates_and_compact_clusters(
    spark, sample_folder, tmp_path
):
    clustered_df = queries.player_styles(
        spark, sample_folder, str(tmp_path / "summary")
    )
    rate_exprs = ", ".join(
        f"36 * sum({measure}) / sum(minutes) {name}"
        for name, measure in styles.RATES.items()
    )
    profiles_sql = f"""
        SELECT player_id, sum(minutes) AS minutes, {rate_exprs} FROM player_lines
        WHERE minutes > 0 AND list_count([{", ".join(styles.RATES.values())}]) = 5
        GROUP BY 1 HAVING sum(minutes) >= 100
    """
    assert_matches_sql(
        clustered_df.drop("cluster"), with_model_ctes(profiles_sql), sample_folder
    )

    clustered_pdf = clustered_df.toPandas()
    features, labels = (
        clustered_pdf[list(styles.RATES)].to_numpy(),
        clustered_pdf.cluster.to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.7 * (features**2).sum()
    )
    summary_df = spark.read.parquet(str(tmp_path / "summary"))
    assert collect_sorted(summary_df, "cluster", "players") == list(
        enumerate(np.bincount(labels))
    )


@pytest.mark.parametrize("players", [0, 1, 3])
def test_assign_styles_handles_too_few_or_identical_players(spark, players):
    schema = ", ".join(f"{name} double" for name in styles.RATES)
    clustered_df = styles.assign_styles(make_df(spark, schema, *[(0.1,) * 5] * players))
    assert collect_sorted(clustered_df, "cluster") == [(0,)] * players


def test_adjusted_plus_minus_separates_star_from_correlated_teammate(spark):
    rng, star_id, teammate_id = Random(0), 1, 2
    rows = []
    for _ in range(600):
        has_star = rng.random() < 0.5
        has_teammate = rng.random() < (0.85 if has_star else 0.15)
        lineup = (
            [star_id] * has_star
            + [teammate_id] * has_teammate
            + rng.sample(range(3, 30), 5)
        )[:5]
        opponent_lineup = rng.sample(
            [player_id for player_id in range(3, 30) if player_id not in lineup], 5
        )
        sides = [(lineup, 10 + 2 * has_star), (opponent_lineup, 10)]
        home, away = rng.sample(sides, 2)
        rows.append((*home, *away, 20.0))
    columns = ", ".join(
        f"{side}_lineup array<bigint>, {side}_points bigint"
        for side in ("home", "away")
    )
    stints_df = make_df(
        spark,
        f"{columns}, possessions double",
        *rows,
        (None, 50, [3, 4, 5, 6, 7], 0, 2.0),
    )
    ratings_by_player = {
        row.player_id: row
        for row in plus_minus.adjusted_plus_minus(stints_df, 10.0).collect()
    }
    assert ratings_by_player[teammate_id].raw_per_100 > 15
    assert ratings_by_player[star_id].adjusted_per_100 == pytest.approx(20, abs=1.5)
    assert all(
        abs(row.adjusted_per_100) < 1.5
        for player_id, row in ratings_by_player.items()
        if player_id != star_id
    )


def test_plus_minus_uses_actual_possessions_for_short_stints(spark):
    columns = ", ".join(
        f"{side}_lineup array<bigint>, {side}_points bigint"
        for side in ("home", "away")
    )
    stints_df = make_df(
        spark,
        f"{columns}, possessions double",
        ([1], 2, [2], 0, 1.0),
        ([1], 1, [3], 0, 0.0),
    )
    ratings_df = plus_minus.adjusted_plus_minus(stints_df)
    assert collect_sorted(
        ratings_df, "player_id", "possessions", "plus_minus", "raw_per_100"
    ) == [
        (1, 0.5, 3, 600.0),
        (2, 0.5, -2, -400.0),
        (3, 0.0, -1, None),
    ]


def test_assign_styles_raises_when_not_converged(spark):
    rng = Random(0)
    schema = ", ".join(f"{name} double" for name in styles.RATES)
    profiles_df = make_df(
        spark, schema, *(tuple(rng.random() for _ in range(5)) for _ in range(200))
    )
    with pytest.raises(NotConvergedError):
        styles.assign_styles(profiles_df, max_iterations=1)
