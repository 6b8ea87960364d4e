from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import keys
from starmart.operators.diff import compare_as_multisets
from starmart.operators.graph import connected_components, page_rank
from starmart.operators.keys import KeySet, flag_first, keep_first
from starmart.operators.ordered import (
    add_row_numbers,
    add_running_totals,
    add_rolling_aggregates,
)
from starmart.operators.ridge import NotConvergedError, fit_ridge
from starmart.operators.skew import SPLIT_SETTING, has_skewed_group
from starmart.quality.checks import duplicate_actions
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    setting,
    measure_shuffle_bytes,
)


@pytest.fixture(scope="module")
def series():
    """Return sorted (group, time, value) rows with mostly null values, skewed towards one group."""
    rng = Random(0)
    group_sizes = {None: 7, "a": 1, "heavy": 150, "z": 20}
    return [
        (g, t, rng.choice([None] * 12 + [t]))
        for g, size in group_sizes.items()
        for t in range(size)
    ]


def make_shuffled_df(spark, series):
    return make_df(
        spark, "g string, t int, v int", *Random(1).sample(series, len(series))
    )


def test_running_totals_match_python_reference(spark, series, either_plan):
    expected = []
    for _, rows in groupby(series, key=lambda row: row[0]):
        total, last_non_null = 0, None
        for group, time, value in rows:
            total += value or 0
            expected.append((group, time, value, total, last_non_null))
            last_non_null = last_non_null if value is None else value
    value = F.col("v")
    result_df = add_running_totals(
        make_shuffled_df(spark, series),
        ["g"],
        ["t"],
        totals={"total": value},
        previous={"last": value},
    )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("block_rows", [2, 16])
def test_rolling_aggregates_match_python_reference(
    spark, series, either_plan, block_rows
):
    df = make_shuffled_df(spark, series)
    result_df = add_rolling_aggregates(
        df,
        ["g"],
        ["t"],
        5,
        position="n",
        aggregates={"s": F.sum("t")},
        block_rows=block_rows,
    )
    assert collect_sorted(result_df) == [
        (g, t, v, t + 1, sum(range(max(t - 4, 0), t + 1))) for g, t, v in series
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = add_row_numbers(
            spark.range(0, 3000, 3), [F.desc("id")], "n", start=10
        )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted(numbered_df, "n", "id") == [
        (10 + n, 2997 - 3 * n) for n in range(1000)
    ]
    assert add_row_numbers(spark.range(0), ["id"], "n").count() == 0


@pytest.mark.parametrize("unique_by", [(), ("id",)])
def test_detects_skew_when_one_group_holds_a_third_of_large_input(spark, unique_by):
    def is_skewed(row_count: int, group_expr: str) -> bool:
        df = spark.range(row_count).selectExpr("id", f"{group_expr} AS g")
        return has_skewed_group(df, ["g"], unique_by=unique_by)

    assert is_skewed(600_000, "IF(id % 3 = 0, -1, id)")
    assert not is_skewed(600_000, "id DIV 500")
    assert not is_skewed(1000, "0")
    assert not is_skewed(0, "0")


def test_unknown_split_mode_is_rejected(spark):
    with setting(spark, SPLIT_SETTING, "sometimes"), pytest.raises(
        ValueError, match="sometimes"
    ):
        has_skewed_group(spark.range(1), ["id"])


def test_deduplication_keeps_entire_first_row_per_non_null_key(spark):
    df = make_df(
        spark,
        "k int, at int, v string",
        (1, 5, "later"),
        (1, 2, None),
        (None, 1, "x"),
        (2, 9, "y"),
    )
    assert collect_sorted(keep_first(df, ["k"], ["at"])) == [(1, 2, None), (2, 9, "y")]
    flagged_df = flag_first(df, ["k"], "at", "first")
    assert collect_sorted(flagged_df, "at", "first") == [
        (1, False),
        (2, True),
        (5, False),
        (9, True),
    ]


@pytest.mark.parametrize("limit, broadcast", [(2, True), (1, False)])
def test_key_set_is_broadcast_only_within_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", limit)
    key_set = KeySet(make_df(spark, "id bigint", (1,), (3,)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            "Broadcast" in get_physical_plan(key_set.select_from(spark.range(5)))
        ) == broadcast
        assert collect_sorted(key_set.select_from(spark.range(5))) == [(1,), (3,)]
        assert collect_sorted(key_set.remove_from(spark.range(5))) == [(0,), (2,), (4,)]


def test_multiset_comparison_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df(
        spark, "a int, b string", (1, None), (1, None), (1, None), (2, "x")
    )
    right_df = make_df(spark, "a int, b string", (1, None), (2, "y"))
    assert collect_sorted(compare_as_multisets(left_df, right_df)) == [(4, 2, 3, 1)]


@pytest.mark.parametrize("changed", [0, 3])
def test_multiset_comparison_does_not_shuffle_unchanged_rows(spark, changed):
    left_df = spark.range(200_000, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS note"
    )
    right_df = left_df.selectExpr("id", f"IF(id < {changed}, NULL, note) AS note")
    actual = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                collect_sorted(compare_as_multisets(left_df, right_df))
            ),
        )
        < 2_000_000
    )
    assert actual == [(200_000, 200_000, changed, changed)]


def test_multiset_comparison_distinguishes_null_positions(spark):
    schema = "a int, b int, c array<int>"
    left_df = make_df(spark, schema, (1, None, []), (2, 2, [None, 3]))
    right_df = make_df(spark, schema, (None, 1, []), (2, 2, [3, None]))
    assert collect_sorted(compare_as_multisets(left_df, right_df)) == [(2, 2, 2, 2)]


def test_duplicate_actions_are_detected_without_shuffling_every_key(spark):
    unique_df = spark.range(500_000, numPartitions=4).selectExpr(
        "string(id DIV 500)", "int(id % 500)"
    )
    duplicate_keys = [
        (None, None),
        (None, 1),
        ("a", None),
        ("a", -(2**31)),
        ("a", -1),
        ("a", 63),
    ]
    extra_df = make_df(
        spark,
        "game_id string, action_number int",
        *duplicate_keys,
        *duplicate_keys,
        ("7", 64),
        ("b", None),
        ("a", -65),
    )
    tables = {"fact_play_by_play": extra_df.union(unique_df)}
    actual = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(collect_sorted(duplicate_actions(tables)))
        )
        < 500_000
    )
    assert len(actual) == 7 and set(actual) == {
        (*key, 2) for key in [*duplicate_keys, ("7", 64)]
    }


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 1), (4, 0, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[3] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        make_df(spark, "source bigint, target bigint, weight bigint", *edges),
        iterations=7,
    )
    assert [
        score for _, score in collect_sorted(ranks_df, "node", "score")
    ] == pytest.approx(scores.tolist())


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((n, 1050) for n in range(1000, 1050)),
        (-5, -5),
    ]
    actual = collect_sorted(
        connected_components(make_df(spark, "a bigint, b bigint", *edges)),
        "component",
        "size",
    )
    assert Counter(actual) == {(0, 301): 301, (1000, 51): 51, (-5, 1): 1}


def test_ridge_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    x = rng.choice([-1.0, 0.0, 0.0, 1.0], size=(60, 8))
    y = rng.normal(size=60)
    weights = rng.uniform(1, 5, size=60)
    entries = [
        (int(s), int(f), x[s, f], y[s], weights[s]) for s, f in zip(*x.nonzero())
    ]
    design_df = make_df(
        spark, "sample int, feature int, x double, y double, weight double", *entries
    )
    expected = np.linalg.solve((x.T * weights) @ x + 3 * np.eye(8), (x.T * weights) @ y)
    actual = [
        coefficient
        for _, coefficient in collect_sorted(fit_ridge(design_df, 3.0, tolerance=1e-8))
    ]
    assert actual == pytest.approx(expected.tolist(), abs=1e-7)
    with pytest.raises(NotConvergedError):
        fit_ridge(design_df, 3.0, tolerance=1e-8, max_iterations=2)
