"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from starmart.analytics import players, plays
from starmart.analytics import queries as analytics
from starmart.model import queries as model
from starmart.model.star import StarModel
from starmart.model.tables import ACTIONS, PLAYER_STATS
from starmart.operators.keys import KeySet, join_lookup
from starmart.quality import queries as quality
from starmart.storage.scratch import checkpoint
from starmart.warehouse.export import player_games
from starmart.warehouse.screening import validate_rows
from tests.support import make_df, get_physical_plan, setting


@pytest.fixture(autouse=True)
def as_for_large_tables(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
            yield


@pytest.fixture(scope="module")
def stored_actions(spark, sample_folder):
    return checkpoint(StarModel.landed(spark, sample_folder).actions)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_scanned_fields(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        model.roster,
        model.team_stats,
        model.player_stats,
        model.player_stats_from_json,
        model.actions,
        model.leaders,
        model.leaders_from_json,
    ],
)
def test_facts_use_single_scan_without_shuffle_or_python_udfs(
    spark, sample_folder, query
):
    plan = get_physical_plan(query(spark, sample_folder))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_nested_schema_pruning_reads_only_required_fields(spark, sample_folder):
    base_fields = {"gameId", "homeTeam_players", "awayTeam_players", "personId"}
    assert (
        get_scanned_fields(quality.duplicate_player_stats(spark, sample_folder))
        == base_fields
    )
    stat_fields = {"statistics", "points", "reboundsTotal", "assists"}
    assert (
        get_scanned_fields(quality.negative_stats(spark, sample_folder))
        == base_fields | stat_fields
    )
    player_fields = {"feedRow", "playerId", "firstName", "lastName"}
    assert (
        get_scanned_fields(analytics.top_scorers(spark, sample_folder))
        == base_fields | stat_fields | player_fields
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(StarModel.landed(spark, sample_folder).actions)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_rankings_avoid_full_table_sort(spark, sample_folder):
    assert "TakeOrderedAndProject" in get_physical_plan(
        analytics.top_scorers(spark, sample_folder)
    )
    player_stats_df = StarModel.landed(spark, sample_folder)[PLAYER_STATS.name]
    assert re.search(
        r"WindowGroupLimit .*rank.*Partial",
        get_physical_plan(players.game_leaders(player_stats_df)),
    )


def test_arena_name_filter_is_pushed_down_to_schedule_scan(spark, sample_folder):
    assert "EqualTo(arenaName,Old Granary Hall)" in get_physical_plan(
        analytics.games_at_arena(spark, sample_folder)
    )


def test_validation_and_clustering_share_one_shuffle(spark, sample_folder):
    assert (
        count_shuffles(
            validate_rows(StarModel.landed(spark, sample_folder)[ACTIONS.name], ACTIONS)
        )
        == 1
    )


@pytest.mark.parametrize(
    "report", [plays.game_flow, plays.possession_efficiency, plays.running_totals]
)
def test_reports_on_stored_actions_use_one_shuffle(stored_actions, report):
    assert count_shuffles(report(stored_actions)) == 1


def test_key_lookup_pushes_down_range_filter_without_shuffle(spark, stored_actions):
    matched_df = KeySet(
        make_df(spark, "game_id string", ("002",), ("004",))
    ).select_from(stored_actions)
    assert (
        "GreaterThanOrEqual(game_id,002), LessThanOrEqual(game_id,004)"
        in get_physical_plan(matched_df)
    )
    assert count_shuffles(matched_df) == 0


@pytest.mark.parametrize(
    "query",
    [
        model.games,
        quality.foreign_keys,
        quality.orphan_game_teams,
        analytics.games_at_arena,
    ],
)
def test_dimension_joins_avoid_broadcast_cartesian_and_single_partition(
    spark, sample_folder, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        get_physical_plan(query(spark, sample_folder)),
    )


def test_export_does_not_shuffle_by_team(spark, sample_folder):
    star_model = StarModel.landed(spark, sample_folder)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search(
            r"Exchange hashpartitioning\(greatest\(\w*team_id",
            get_physical_plan(player_games(star_model)),
        )


def test_join_lookup_splits_skewed_partition_when_plain_join_does_not(spark):
    fact_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    dimension_df = spark.range(300_000).selectExpr("id DIV 2 AS key").distinct()

    def uses_skew_join(joined_df) -> bool:
        count_df = joined_df.distinct().selectExpr("count(*)")
        assert count_df.collect()[0][0] == 225_000
        return "skew=true" in get_physical_plan(count_df)

    with (
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1m"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"),
    ):
        assert not uses_skew_join(fact_df.join(dimension_df, "key"))
        assert uses_skew_join(join_lookup(fact_df, dimension_df, ["key"]))
