import datetime as dt
from bisect import bisect_left, bisect_right

from starmart.model.sql import with_model_ctes
from starmart.model.tables import (
    ACTIONS,
    GAMES,
    PLAYER_STATS,
    PLAYERS,
    TABLES,
    TEAM_STATS,
    TEAMS,
)
from starmart.operators.conform import conform
from starmart.quality import checks, profile, queries, sql
from starmart.quality.statistics import stat_outliers
from starmart.schema import create_local_df
from tests.support import connect, make_df, collect_sorted


def make_tables(spark, *table_data):
    """Build all ten tables, empty unless given as `(spec, schema, rows)`. Omitted columns are null."""
    tables = {
        name: create_local_df(spark, [], spec.schema) for name, spec in TABLES.items()
    }
    for spec, schema, rows in table_data:
        tables[spec.name] = conform(make_df(spark, schema, *rows), spec.schema)
    return tables


def close_enough(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_date_bounds_are_inclusive_and_handle_leap_day(spark):
    one_second = dt.timedelta(seconds=1)
    earliest = dt.datetime(2000, 1, 1)
    latest = dt.datetime(2025, 2, 28)
    start_times = [None, earliest - one_second, earliest, latest, latest + one_second]
    tables = make_tables(
        spark,
        (GAMES, "game_id int, game_datetime_est timestamp_ntz", enumerate(start_times)),
    )
    leap_day = dt.datetime(2024, 2, 29)
    assert collect_sorted(checks.invalid_dates(tables, leap_day), "game_id") == [
        ("0",),
        ("1",),
        ("4",),
    ]
    assert collect_sorted(checks.invalid_dates(tables), "game_id") == [("0",), ("1",)]


def test_game_with_unknown_teams_is_reported_once(spark):
    games = [("known", 1, 1), ("one", 1, 9), ("both", 8, 9), ("null", None, 1)]
    tables = make_tables(
        spark,
        (GAMES, "game_id string, home_team_id int, away_team_id int", games),
        (TEAMS, "team_id int", [(1,), (1,), (None,)]),
    )
    assert collect_sorted(checks.orphan_game_teams(tables), "game_id") == [
        ("both",),
        ("null",),
        ("one",),
    ]


def test_score_reconciliation_uses_max_score_and_ignores_nulls(spark):
    tables = make_tables(
        spark,
        (
            GAMES,
            "game_id string, home_score int, away_score int",
            [("spike", 100, 9), ("null", None, 9)],
        ),
        (
            ACTIONS,
            "game_id string, score_home int, score_away int",
            [("spike", 99, 9), ("spike", 102, 9), ("spike", 100, 9), ("null", 5, 9)],
        ),
        (
            TEAM_STATS,
            "game_id string, is_home_team boolean, points int",
            [("null", True, 5), ("null", False, 9), ("spike", True, 1)],
        ),
    )
    assert collect_sorted(checks.score_differs_from_actions(tables)) == [
        ("spike", 102, 9, 100, 9)
    ]
    assert checks.score_differs_from_team_stats(tables).isEmpty()
    assert collect_sorted(checks.wrong_team_count(tables)) == [("spike", 1)]


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    points = [3, 4, 10, 11, 11, 11, 12, 18, 19, None]
    stats_df = make_df(
        spark,
        "game_id string, player_id int, points int",
        *(("g", *p) for p in enumerate(points))
    )
    assert collect_sorted(
        stat_outliers(stats_df, ["points"]), "value", "low_fence", "high_fence"
    ) == [
        (3, 4, 18),
        (19, 4, 18),
    ]


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = with_model_ctes("""
        SELECT starter, measure, list(value ORDER BY value)
        FROM (
            SELECT starter, unnest(['minutes', 'points', 'reboundsTotal', 'assists']) AS measure,
                   unnest([minutes, points, rebounds_total, assists]) AS value
            FROM player_lines
        )
        WHERE value IS NOT NULL GROUP BY ALL
    """)
    groups = {
        (starter, name): values
        for starter, name, values in connect(folder).execute(exact_sql).fetchall()
    }
    actual = queries.stat_percentiles(spark, folder).collect()
    assert len(actual) == 6 * len(groups)
    for row in actual:
        values, quantile = groups[row.starter, row.measure], row.percentile / 100
        assert row.n == len(values) and row.estimate in values
        assert bisect_left(values, row.estimate) <= (quantile + 0.005) * row.n + 1
        assert bisect_right(values, row.estimate) >= (quantile - 0.005) * row.n - 1


def test_column_profile_matches_exact_statistics(spark, folder):
    columns = (
        connect(folder)
        .sql("SELECT * EXCLUDE (feedRow) FROM pbp_feed")
        .to_arrow_table()
        .to_pydict()
    )
    profiles = {
        row.column_name: row
        for row in queries.action_feed_profile(spark, folder).collect()
    }
    assert profiles.keys() == columns.keys()
    for name, values in columns.items():
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        sizes = [
            len(value) if isinstance(value, str) else value for value in non_missing
        ]
        assert profiles[name][1:5] == (
            len(values),
            len(values) - len(non_missing),
            min(sizes),
            max(sizes),
        )
        assert close_enough(profiles[name].approx_distinct, len(set(non_missing)))


def test_distinct_estimates_are_close_to_exact_counts(spark, folder):
    exact_sql = """
        SELECT teamId, count(*), count(DISTINCT gameId), count(DISTINCT nullif(personId, 0)),
               count(DISTINCT gameId || '/' || actionNumber)
        FROM (SELECT * FROM pbp_feed UNION ALL SELECT * FROM pbp_update)
        WHERE teamId IS NOT NULL GROUP BY ROLLUP (teamId) ORDER BY 1 NULLS FIRST
    """
    actual = collect_sorted(queries.distinct_across_deliveries(spark, folder))
    for row, expected in zip(
        actual, connect(folder).execute(exact_sql).fetchall(), strict=True
    ):
        assert row[:2] == expected[:2] and all(map(close_enough, row[2:], expected[2:]))


def test_reprocessing_delivery_replaces_its_sketches(spark, warehouse):
    sketches = warehouse.table(profile.ACTION_SKETCHES)
    assert collect_sorted(profile.estimate_distinct(sketches.read())) == [
        (None, 0, 0, 0, 0)
    ]
    schema = "team_id bigint, game_id string, action_number int, player_id bigint"
    for team_id in (1, 2):
        profile.store_action_sketches(
            sketches, "monday", make_df(spark, schema, (team_id, "", None, 0))
        )
    assert collect_sorted(profile.estimate_distinct(sketches.read())) == [
        (None, 1, 1, 0, 0),
        (2, 1, 1, 0, 0),
    ]
