"""Tests that write cost scales with the size of the change rather than the size of the table."""

import pytest
from py4j.java_gateway import GatewayClient
from pyspark.sql import functions as F

from starmart.model.star import StarModel
from starmart.model.tables import ACTIONS, DIMENSIONS, TABLES
from starmart.operators.keys import KeySet
from starmart.operators.skew import has_skewed_group, is_small_input
from starmart.schema import INT, STRING, TableSpec, record
from starmart.sources.parquet import ParquetSource
from starmart.storage.layout import KeyRanges, with_range_partition_id
from starmart.storage.scratch import checkpoint
from starmart.warehouse.screening import validate_rows, stage_rows
from starmart.warehouse.single_table import replace_games
from tests.support import (
    data_folder,
    make_df,
    get_physical_plan,
    collect_sorted,
    setting,
    measure_shuffle_bytes,
    collect_stage_metrics,
)

PLAYS = TableSpec(
    "plays", record(game_id=STRING, number=INT, note=STRING), key=("game_id", "number")
)


@pytest.fixture
def sixteen_files(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield


@pytest.fixture(scope="module")
def skewed_plays(spark):
    """Return checkpointed plays where one game has a third of the rows, half of which share one key."""
    return checkpoint(
        spark.range(300_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 'heavy', lpad(string(id DIV 300), 5, '0')) AS game_id",
            "int(IF(id % 6 = 0, 0, id)) AS number",
            "md5(string(id)) AS note",
            "id AS feed_row",
        )
    )


@pytest.fixture
def stored_plays(spark, warehouse, sixteen_files):
    """Return a table of 1,000 games with 100 plays each and over 3 MB in the `note` column."""
    table = warehouse.table(PLAYS)
    game_id_expr = "lpad(string(id DIV 100), 3, '0') AS game_id"
    table.append(
        spark.range(100_000).selectExpr(
            game_id_expr, "int(id % 100) AS number", "md5(string(id)) AS note"
        )
    )
    return table


def test_upsert_across_all_files_does_not_shuffle_unchanged_rows(spark, stored_plays):
    table = stored_plays
    original_df = stored_plays.read()
    scope = KeySet(
        make_df(spark, "game_id string", *((f"{n:03d}",) for n in range(0, 1000, 10)))
    )
    with setting(spark, "spark.sql.files.minPartitionNum", "2"):
        assert (
            measure_shuffle_bytes(
                spark, lambda: table.upsert(original_df.limit(0), scope)
            )
            < 500_000
        )
    assert collect_sorted(table.read()) == collect_sorted(
        original_df.filter("int(game_id) % 10 != 0")
    )
    assert len(table.version().files) == 16
    assert (
        len(
            table.files_with(
                KeySet(make_df(spark, "game_id string", ("031",))), table.version()
            )
        )
        == 1
    )


def test_upsert_above_broadcast_key_limit_does_not_shuffle_full_rows(
    spark, stored_plays, monkeypatch
):
    monkeypatch.setattr("starmart.operators.keys.MAX_BROADCAST_KEYS", 400)
    table = stored_plays
    original_df = stored_plays.read()
    corrected_df = original_df.withColumn(
        "note", F.expr("IF(number = 7, 'corrected', note)")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            measure_shuffle_bytes(
                spark, lambda: table.upsert(corrected_df.filter("number = 7"))
            )
            < 3_000_000
        )
    assert collect_sorted(table.read()) == collect_sorted(corrected_df)


def test_upsert_scans_for_out_of_scope_keys_once(spark, warehouse):
    table = warehouse.table(PLAYS)
    table.append(
        make_df(spark, "game_id string, number int", ("a", 0), ("b", 0), ("b", 1))
    )
    batch = table.write(
        spark.range(50_000).selectExpr(
            "IF(id = 0, 'b', 'a') AS game_id", "int(id) AS number"
        )
    )
    scope = KeySet(make_df(spark, "game_id string", ("a",)))
    stages = collect_stage_metrics(
        spark, lambda: table.publish(table.plan_upsert(batch, scope))
    )
    assert sum(stage.inputRecords() for stage in stages) < 3 * batch.rows
    assert table.read().count() == 50_001


def test_replacing_latest_games_and_one_old_game_rewrites_few_files(
    spark, warehouse, sixteen_files
):
    table = warehouse.table(ACTIONS)
    actions_df = StarModel.landed(spark, data_folder("sf0.1"))[ACTIONS.name]
    original_files = table.publish(
        table.plan_append(stage_rows(actions_df, table).accepted)
    ).files
    original_df = table.read()
    game_ids = [
        game_id
        for (game_id,) in collect_sorted(original_df.select("game_id").distinct())
    ]
    replacement_df = actions_df.filter(
        F.col("game_id").isin([game_ids[0], *game_ids[-len(game_ids) // 20 :]])
    )

    assert (
        len(table.files_with(KeySet(replacement_df.select("game_id")), table.version()))
        <= 3
    )
    change = replace_games(table, replacement_df, replacement_df)
    assert (
        len(original_files) >= 16 and len(set(original_files) - set(change.files)) <= 3
    )
    assert change.removed_rows == change.inserted.rows > 0
    assert (
        table.read().count() == original_df.count()
        and original_df.exceptAll(table.read()).isEmpty()
    )


def test_key_range_size_stays_bounded_as_input_grows(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        for row_count in 2_000_000, 8_000_000:
            boundaries = [
                0,
                *KeyRanges.sample(spark.range(row_count)).boundaries,
                row_count,
            ]
            assert (
                max(high - low for low, high in zip(boundaries, boundaries[1:]))
                < 800_000
            )


def test_range_partition_id_counts_boundaries_at_or_below_value(spark):
    df = make_df(spark, "id string", *zip([None, "a", "b", "c", 'é"', "z", "😀"]))
    result_df = with_range_partition_id(df, "id", ["b", "c", "d", 'é"', "😀"], "range")
    assert [partition_id for _, partition_id in collect_sorted(result_df)] == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_detects_skewed_group_in_large_input(skewed_plays):
    assert not is_small_input(skewed_plays)
    assert has_skewed_group(skewed_plays, ["game_id"])
    assert not has_skewed_group(skewed_plays.filter("game_id != 'heavy'"), ["game_id"])
    assert KeyRanges.sample(skewed_plays.select("game_id")).heavy == ["heavy"]


def test_skew_handling_applies_only_to_skewed_game(
    spark, warehouse, skewed_plays, sixteen_files
):
    with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        assert "EqualTo(game_id,heavy)" in get_physical_plan(
            validate_rows(skewed_plays, PLAYS)
        )
    table = warehouse.table(PLAYS)
    staged = stage_rows(skewed_plays, table)
    assert (staged.accepted.rows, staged.repeated_key.rows) == (250_001, 49_999)
    rows_per_file_df = (
        table.scan(staged.accepted.files).groupBy("_metadata.file_name").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 25_000


def test_dimensions_are_not_sampled_for_skew(spark, sample_folder, monkeypatch):
    monkeypatch.delattr(KeyRanges, "sample")
    model = StarModel.landed(spark, sample_folder)
    for name in DIMENSIONS:
        assert "rangepartitioning" in get_physical_plan(
            validate_rows(model[name], TABLES[name])
        )


def test_parquet_source_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    spark.range(400).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "feed")
    )
    calls = []
    original_send_command = GatewayClient.send_command

    def spy_send_command(client, command, *args, **kwargs):
        calls.append(command)
        return original_send_command(client, command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(GatewayClient, "send_command", spy_send_command)
        df = ParquetSource(spark, str(tmp_path / "feed")).read()
    assert 0 < sum(command.startswith("c\n") for command in calls) < 100
    assert df.count() == 400
