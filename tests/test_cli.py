import pytest

from starmart.cli import CHECK_FAILED, OK, REFUSED, main
from starmart.plans.reports import REPORTS
from starmart.quality.history import QualityHistory
from starmart.sources.delivery import landing_path
from starmart.sources.feeds import FEEDS
from starmart.streaming.scoreboard import SCOREBOARD
from starmart.warehouse.store import Warehouse
from tests.feeds import (
    make_action,
    boxscore,
    write_delivery,
    make_feed_table,
    game,
    player,
    write_table,
)
from tests.support import data_folder, collect_sorted


def feed_options(paths: dict[str, str]) -> list[str]:
    return [f"--{name}={path}" for name, path in paths.items()]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a warehouse loaded from the smallest sample, which fails the data quality checks."""
    path = str(tmp_path_factory.mktemp("loaded"))
    feed_args = feed_options(
        {name: landing_path(data_folder("sf0.001"), name) for name in FEEDS}
    )
    assert (
        main(
            [
                "load",
                "--warehouse",
                path,
                *feed_args,
                "--as-of=2025-01-01",
                "--load-no=1",
            ]
        )
        == OK
    )
    return Warehouse(spark, path)


def test_validate_fails_on_errors_without_modifying_tables(loaded, capsys):
    assert main(["validate", "--warehouse", loaded.path]) == CHECK_FAILED
    assert "critical" in capsys.readouterr().out
    assert {table.version().number for table in loaded.tables.values()} == {1}
    assert QualityHistory(loaded).trend().count() == 15


def test_inspect_rerun_validate_and_compact_succeed_on_clean_delivery(
    spark, warehouse, tmp_path, capsys
):
    unplayed_games = [game("a", homeTeam_score=None)]
    feed_args = feed_options(
        write_delivery(
            spark, tmp_path, players=[player(1)], schedule=unplayed_games, boxscore=[]
        ).paths
    )
    assert main(["inspect", *feed_args]) == OK
    assert main(["rerun", "--warehouse", warehouse.path, *feed_args]) == OK
    assert main(["validate", "--warehouse", warehouse.path]) == OK
    assert "acceptable" in capsys.readouterr().out
    assert main(["compact", "--warehouse", warehouse.path, "--keep-versions=1"]) == OK
    assert "dim_players/data" in capsys.readouterr().out


def test_invalid_input_is_rejected_without_creating_warehouse(
    warehouse, tmp_path, caplog
):
    warehouse_args = ["--warehouse", warehouse.path]
    assert main(["load", *warehouse_args]) == REFUSED
    assert main(["load", *warehouse_args, f"--pbp={tmp_path}/absent"]) == REFUSED
    assert "absent" in caplog.text
    assert main(["validate", *warehouse_args]) == REFUSED
    with pytest.raises(SystemExit):
        main(["load", *warehouse_args, "--mode=APPEND"])
    assert not warehouse.exists()


def test_report_output_matches_equivalent_sql(spark, loaded, tmp_path):
    top_scorers_sql = "SELECT points FROM fact_player_game_stats JOIN dim_players USING (player_id) ORDER BY 1 DESC"
    warehouse_args = ["--warehouse", loaded.path]
    assert (
        main(
            [
                "sql",
                f"{top_scorers_sql} LIMIT 10",
                *warehouse_args,
                f"--output={tmp_path}/sql",
            ]
        )
        == OK
    )
    assert (
        main(["report", "top-scorers", *warehouse_args, f"--output={tmp_path}/report"])
        == OK
    )
    sql_df, report_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("sql", "report")
    )
    assert collect_sorted(sql_df) == collect_sorted(report_df, "points")
    assert main(["report", "game-log", *warehouse_args]) == REFUSED


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_loaded_warehouse(loaded, name):
    may_be_empty = {
        "game-log",
        "shared-tricodes",
        "derived-stats",
        "action-sequence",
        "team-vs-players",
    }
    rows = (
        REPORTS[name].run(loaded, player_id=1, arena_name="Old Granary Hall").collect()
    )
    assert rows or name in may_be_empty


@pytest.mark.parametrize(
    "model, column", [("shots", "make_probability"), ("wins", "home_win_probability")]
)
def test_score_command_uses_model_saved_by_train(
    loaded, tmp_path, capsys, model, column
):
    model_args = [model, "--warehouse", loaded.path, f"--model-path={tmp_path}/model"]
    assert main(["train", *model_args]) == main(["score", *model_args]) == OK
    stdout = capsys.readouterr().out
    assert column in stdout and ("mean squared error of 0." in stdout) == (
        model == "shots"
    )


def test_load_prints_audit_and_warns_with_validation_disabled(
    spark, warehouse, tmp_path, capsys, caplog
):
    feed_args = feed_options(
        write_delivery(
            spark, tmp_path, schedule=[game("a")], boxscore=[boxscore("a")] * 2
        ).paths
    )
    assert (
        main(["load", "--warehouse", warehouse.path, *feed_args, "--no-validate"]) == OK
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|boxscore_rows|2|false|" in stdout
        and "|games_without_players|2|true|" in stdout
    )
    assert "player_stats_empty is 1" in caplog.text


def test_player_styles_report_persists_summary_table(loaded, capsys):
    assert main(["report", "player-styles", "--warehouse", loaded.path]) == OK
    assert (
        main(
            [
                "sql",
                "--warehouse",
                loaded.path,
                "SELECT count(*) || ' styles' FROM style_summary",
            ]
        )
        == OK
    )
    assert "5 styles" in capsys.readouterr().out


def test_export_writes_plain_parquet_to_printed_path(spark, loaded, tmp_path, capsys):
    assert main(["export", "--warehouse", loaded.path, str(tmp_path)]) == OK
    assert (
        spark.read.parquet(capsys.readouterr().out.strip()).count()
        == loaded["fact_player_game_stats"].count()
    )


def test_stream_resumes_from_warehouse_checkpoint(warehouse, tmp_path, capsys):
    command = [
        "stream",
        "scoreboard",
        "--warehouse",
        warehouse.path,
        f"--inbox={tmp_path}/inbox",
    ]
    for game_id in "ab":
        write_table(
            tmp_path / "inbox" / f"{game_id}.parquet",
            make_feed_table("pbp", [make_action(game_id, 1)]),
        )
        assert main(command) == OK
    assert collect_sorted(warehouse.table(SCOREBOARD).read(), "game_id") == [
        ("a",),
        ("b",),
    ]
    assert (
        main(
            [
                "sql",
                "--warehouse",
                warehouse.path,
                "SELECT sum(score_home) FROM scoreboard",
            ]
        )
        == OK
    )
    assert "202" in capsys.readouterr().out
