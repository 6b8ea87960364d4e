import shutil
import tempfile
from types import SimpleNamespace

import pytest

from starmart.operators import keys
from starmart.operators.keys import KeySet
from starmart.schema import INT, STRING, TableSpec, record
from starmart.storage.scratch import CHECKPOINT_SETTING, checkpoint, get_checkpoint_dir
from starmart.storage.table import ConcurrentChangeError, StoredTable
from starmart.warehouse.single_table import append_coerced, replace_games
from tests.support import make_df, collect_sorted

SPEC = TableSpec(
    "plays", record(game_id=STRING, number=INT, note=STRING), key=("game_id", "number")
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [new] root"), SPEC)


def plays(spark, *rows):
    return make_df(spark, "game_id string, number int, note string", *rows)


def games(spark, *game_ids):
    return make_df(spark, "game_id string", *zip(game_ids))


def test_create_makes_empty_table_and_is_idempotent(spark, table):
    table.create()
    assert table.read().schema == SPEC.schema and table.read().isEmpty()
    table.append(plays(spark, ("001", 1, "x")))
    table.create()
    assert table.version().number == 2
    assert collect_sorted(table.read()) == [("001", 1, "x")]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_upsert_replaces_all_rows_in_scope_and_others_by_key(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    table.append(
        plays(
            spark,
            *((game_id, number, "old") for game_id in "abcd" for number in (1, 2)),
        )
    )
    change = table.upsert(
        plays(spark, ("a", 1, "new"), ("c", 2, "new")), KeySet(games(spark, "a", "b"))
    )
    assert (change.removed_rows, change.inserted.rows) == (5, 2)
    assert collect_sorted(table.read()) == [
        ("a", 1, "new"),
        ("c", 1, "old"),
        ("c", 2, "new"),
        ("d", 1, "old"),
        ("d", 2, "old"),
    ]


def test_upsert_rewrites_only_files_containing_replaced_rows(spark, table):
    unaffected_files = table.append(
        plays(spark, ("a", 1, "old"), ("z", 1, "old"))
    ).inserted.files
    affected_files = table.append(
        plays(spark, ("m", 1, "old"), ("m", 2, "old"))
    ).inserted.files
    current_files = set(
        table.upsert(plays(spark, ("m", 1, "new"), ("n", 1, "new"))).files
    )
    assert current_files.issuperset(unaffected_files) and current_files.isdisjoint(
        affected_files
    )
    assert table.read().count() == 5


def test_insert_new_preserves_existing_rows(spark, table):
    table.append(plays(spark, ("a", 1, "old")))
    table.insert_new(plays(spark, ("a", 1, "new"), ("a", 2, "new")))
    assert collect_sorted(table.read()) == [("a", 1, "old"), ("a", 2, "new")]


def test_earlier_versions_stay_readable_after_listing_unused_files(spark, table):
    old_files = table.append(plays(spark, ("a", 1, "old"))).files
    snapshot_df = table.read()
    table.overwrite(plays(spark, ("b", 1, "new")))
    assert table.unused_files(keep_versions=2) == []
    assert table.unused_files() == [f"{table.path}/{file}" for file in old_files]
    assert (
        collect_sorted(snapshot_df)
        == collect_sorted(table.read(table.version(1)))
        == [("a", 1, "old")]
    )
    assert collect_sorted(table.read()) == [("b", 1, "new")]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    table.append(plays(spark, ("a", 1, "old")))
    failing_df = spark.range(9).selectExpr(
        "'a' AS game_id", "int(id) AS number", "raise_error('lost') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        replace_games(table, failing_df, games(spark, "a"))
    table.plan_upsert(table.write(plays(spark, ("a", 1, "never published"))))
    assert collect_sorted(table.read()) == [("a", 1, "old")]


def test_commit_based_on_stale_version_is_rejected(spark, table):
    stale_change = table.plan_append(table.write(plays(spark, ("a", 1, "slow"))))
    table.append(plays(spark, ("b", 1, "fast")))
    with pytest.raises(ConcurrentChangeError):
        table.publish(stale_change)
    assert collect_sorted(table.read()) == [("b", 1, "fast")]


def test_replayed_micro_batch_is_appended_exactly_once(spark, table):
    for progress in [("stream", 0), ("stream", 1), ("stream", 1), ("other", 0)]:
        table.publish(
            table.plan_append(table.write(plays(spark, (*progress, None)))), progress
        )
    assert collect_sorted(table.read(), "game_id", "number") == [
        ("other", 0),
        ("stream", 0),
        ("stream", 1),
    ]


def test_compaction_preserves_rows_and_copied_table_is_readable(spark, table, tmp_path):
    rows = [("a", number, "x") for number in range(3)]
    for row in rows:
        table.append(plays(spark, row))
    assert len(table.compact().files) == 1
    copied_root = shutil.copytree(tmp_path / "a [new] root", tmp_path / "copy")
    assert collect_sorted(StoredTable(spark, str(copied_root), SPEC).read()) == rows


def test_replace_games_with_only_null_ids_is_noop(spark, table):
    table.append(plays(spark, ("a", 1, "old")))
    replace_games(table, plays(spark, ("a", 1, "new")), games(spark, None))
    assert collect_sorted(table.read()) == [("a", 1, "old")]


def test_append_coerced_reports_cast_failures_and_preserves_existing_files(
    spark, table
):
    existing_files = table.append(plays(spark, ("a", 1, "old"))).files
    raw_df = make_df(
        spark, "number string, game_id string", ("2.0", "b"), ("n/a", "c"), (None, "d")
    )
    assert append_coerced(table, raw_df) == {"number": 1}
    assert set(existing_files) < set(table.version().files)
    assert collect_sorted(table.read()) == [
        ("a", 1, "old"),
        ("b", 2, None),
        ("c", None, None),
        ("d", None, None),
    ]


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or tempfile.gettempdir()
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(f"{checkpoint_dir}/starmart-" in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
