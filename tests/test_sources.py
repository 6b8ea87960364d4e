import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.schema import DOUBLE, STRING
from starmart.sources.delivery import Delivery, count_feed_rows
from starmart.sources.feeds import BOXSCORE, PBP, PLAYERS, SCHEDULE, MissingColumnsError
from starmart.sources.parquet import ParquetSource
from tests.feeds import (
    make_action,
    boxscore,
    write_delivery,
    make_feed_table,
    game,
    line,
    player,
    write_table,
)
from tests.support import collect_sorted, setting


def test_missing_path_and_empty_folder_raise_different_errors(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no data")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ParquetSource(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="holds no"):
        ParquetSource(spark, str(tmp_path))


@pytest.mark.parametrize("narrow, wide", [("a", "b"), ("b", "a")])
def test_folder_read_merges_schemas_of_top_level_parquet_files_only(
    spark, tmp_path, narrow, wide
):
    write_table(
        tmp_path / f"{wide}.parquet",
        pa.table({"id": [1], "kind": ["x"], "extra": [0.5]}),
    )
    write_table(tmp_path / f"{narrow}.parquet", pa.table({"kind": ["y"], "id": [2]}))
    for ignored_path in (
        "old/c.parquet",
        "day=1/d.parquet",
        "e.parquet/f.parquet",
        "g.parquet.bak",
    ):
        write_table(tmp_path / ignored_path, pa.table({"id": [9]}))
    df = ParquetSource(spark, str(tmp_path)).read()
    assert collect_sorted(df, "id", "kind", "extra") == [(1, "x", 0.5), (2, "y", None)]


def test_source_positions_follow_lexicographic_file_order_regardless_of_splits(
    spark, tmp_path
):
    ids_by_file = {
        "f 1+%20[x].parquet": [7],
        "f10.parquet": list(range(3000, 0, -1)),
        "f2.parquet": [5, 6],
    }
    for name, ids in (ids_by_file | {"f11.parquet": []}).items():
        pq.write_table(
            pa.table({"id": pa.array(ids, pa.int64())}),
            tmp_path / name,
            row_group_size=500,
        )
    expected = [
        (name, row_index, value)
        for name, ids in ids_by_file.items()
        for row_index, value in enumerate(ids)
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = ParquetSource(spark, str(tmp_path)).read_numbered()
        actual = collect_sorted(df, "source_position", "file_name", "row_in_file", "id")
    assert actual == [(position, *row) for position, row in enumerate(expected)]


def test_feed_without_row_numbers_is_ordered_by_file_and_row_index(spark, tmp_path):
    for name, ids in {"b": [4, 3], "a": [2, 1]}.items():
        table = make_feed_table("players", [player(player_id) for player_id in ids])
        write_table(tmp_path / f"{name}.parquet", table.drop_columns("feedRow"))
    for path, expected_ids in [
        (tmp_path, [2, 1, 4, 3]),
        (tmp_path / "b.parquet", [4, 3]),
    ]:
        assert [
            row[1]
            for row in collect_sorted(
                PLAYERS.read(spark, str(path)), "feedRow", "playerId"
            )
        ] == expected_ids


def test_type_drift_across_files_is_coerced_unless_strict(spark, tmp_path):
    folder = tmp_path / "with space"
    write_table(
        folder / "a.parquet",
        make_feed_table("pbp", [make_action("007", 1, teamId=2**53 + 1)]),
    )
    drifted_rows = [
        make_action("007", 2, teamId=7.1e9, scoreHome="12.0"),
        make_action("007", 3, teamId=math.nan, scoreHome="x"),
    ]
    write_table(
        folder / "b.parquet",
        make_feed_table("pbp", drifted_rows, teamId=DOUBLE, scoreHome=STRING),
    )
    assert collect_sorted(
        PBP.read(spark, str(folder)), "actionNumber", "gameId", "teamId", "scoreHome"
    ) == [
        (1, "007", 2**53 + 1, 101),
        (2, "007", 7_100_000_000, 12),
        (3, "007", None, None),
    ]
    with pytest.raises(Exception, match="scoreHome"):
        PBP.read(spark, str(folder), strict_types=True).collect()


def test_folder_can_mix_native_arrays_and_json_strings(spark, tmp_path):
    write_table(
        tmp_path / "new.parquet",
        make_feed_table("boxscore", [boxscore("1", [line(5, points=3)])]),
    )
    json_boxscore = boxscore("2", '[{"personId": 6, "statistics": {"points": 4}}]')
    write_table(
        tmp_path / "old.parquet",
        make_feed_table("boxscore", [json_boxscore], homeTeam_players=STRING),
    )
    df = BOXSCORE.read(spark, str(tmp_path))
    assert collect_sorted(df, "gameId", "homeTeam_players.statistics.points") == [
        ("1", [3]),
        ("2", [4]),
    ]


def test_schedule_accepts_dotted_team_column_names(spark, tmp_path):
    table = make_feed_table("schedule", [game("1", homeTeam_score=88)])
    dotted_table = table.rename_columns(
        [name.replace("Team_", "Team.") for name in table.column_names]
    )
    path = write_table(
        tmp_path / "a.parquet",
        dotted_table.append_column("homeTeam.mascot", pa.array(["otter"])),
    )
    assert collect_sorted(SCHEDULE.read(spark, path), "homeTeam_score") == [(88,)]
    write_table(
        tmp_path / "b.parquet",
        make_feed_table("schedule", [game("2", homeTeam_score=77)]),
    )
    assert collect_sorted(SCHEDULE.read(spark, str(tmp_path)), "homeTeam_score") == [
        (77,),
        (88,),
    ]


def test_reads_pandas_nanosecond_timestamps_and_null_typed_columns(spark, tmp_path):
    tip_off = dt.datetime(2024, 3, 10, 2, 30)
    table = make_feed_table("schedule", [game("1")])
    for name, values in {
        "gameDateEst": pa.array([tip_off], pa.timestamp("ns")),
        "gameDateTimeUTC": pa.array([tip_off], pa.timestamp("ns", "UTC")),
        "arenaState": pa.nulls(1),
        "pointsLeaders": pa.array([[]]),
    }.items():
        table = table.drop_columns(name).append_column(name, values)
    df = SCHEDULE.read(spark, write_table(tmp_path / "schedule.parquet", table))
    assert collect_sorted(
        df, "gameDateEst", "gameDateTimeUTC", "arenaState", "pointsLeaders"
    ) == [(tip_off.date(), tip_off, None, None)]


def test_missing_column_error_names_feed_and_column(spark, tmp_path):
    path = write_table(
        tmp_path / "p.parquet",
        make_feed_table("players", [player(1)]).drop_columns("country"),
    )
    with pytest.raises(MissingColumnsError, match="players.*country"):
        PLAYERS.read(spark, path)


def test_unknown_feed_is_rejected(spark):
    with pytest.raises(ValueError, match="referees"):
        Delivery(spark, {"referees": "anywhere"})


def test_feed_counts_include_empty_feeds_and_empty_string_ids(spark, tmp_path):
    delivery = write_delivery(
        spark, tmp_path, players=[], pbp=[make_action("", 1), make_action(None, 2)]
    )
    assert collect_sorted(count_feed_rows(delivery)) == [
        ("pbp", 2, 1),
        ("players", 0, 0),
    ]
