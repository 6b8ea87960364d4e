"""Streaming tests. Jobs restart between deliveries and process each micro-batch twice to simulate a replay."""

import datetime as dt
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.model.facts import build_actions, build_games_with_arena_natural_key
from starmart.operators import keys
from starmart.plans.streams import STREAMS, build_stream_job
from starmart.sources.feeds import PBP
from starmart.storage.scratch import checkpoint
from starmart.storage.table import StoredTable
from starmart.streaming import runner
from starmart.streaming.actions import LIVE_ACTIONS, LIVE_QUARANTINE
from starmart.streaming.alerts import ACTION_ALERTS, find_rule_violations, raise_alerts
from starmart.streaming.boxscores import BOXSCORE_VERSIONS, LIVE_PLAYER_STATS
from starmart.streaming.health import ARRIVALS, FEED_HEALTH
from starmart.streaming.scoreboard import SCOREBOARD, scoreboard
from tests.feeds import (
    AWAY,
    HOME,
    make_action,
    boxscore,
    write_delivery,
    make_feed_table,
    game,
    line,
    player,
    make_feed_df,
    write_table,
)
from tests.support import make_df, collect_sorted, setting, collect_stage_metrics


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Return a helper that writes one input file per micro-batch and processes them with a new job instance."""
    file_numbers = count()

    def run_job(
        job_name: str, *batches: list[dict], load_no: int = 1, **feed_paths: str
    ) -> None:
        feed, _ = STREAMS[job_name]
        input_dirs = [
            tmp_path / f"inbox{index}"
            for index in range(2 if job_name == "boxscores" else 1)
        ]
        for input_dir in input_dirs:
            input_dir.mkdir(exist_ok=True)
        for rows in batches:
            write_table(
                input_dirs[load_no - 1] / f"{next(file_numbers)}.parquet",
                make_feed_table(feed.name, rows),
            )
        job = build_stream_job(
            job_name,
            warehouse,
            list(map(str, input_dirs)),
            max_files_per_batch=1,
            **feed_paths,
        )

        def apply_twice(batch_df, batch_id):
            batch_df = checkpoint(batch_df)
            job.apply(batch_df, batch_id)
            job.apply(batch_df, batch_id)

        replace(job, apply=apply_twice).catch_up(str(tmp_path / "progress"))

    return run_job


def test_action_deduplication_keeps_lowest_feed_row_regardless_of_arrival_order(
    warehouse, arrive
):
    early_rows = [
        make_action("g", 1, feedRow=5),
        make_action("g", 2, feedRow=6),
        make_action("g", None, feedRow=7),
    ]
    late_rows = [
        make_action("g", 1, feedRow=2, clock=None),
        make_action("g", 2, feedRow=9),
        make_action("g", 3, feedRow=8),
    ]
    arrive("actions", early_rows)
    arrive("actions", late_rows + late_rows)
    assert collect_sorted(
        warehouse.table(LIVE_ACTIONS).read(), "action_number", "feed_row", "clock"
    ) == [
        (1, 2, None),
        (2, 6, "10:00"),
        (3, 8, "10:00"),
    ]
    quarantine_table = warehouse.table(LIVE_QUARANTINE)
    assert collect_sorted(quarantine_table.read(), "feed_row", "missing_columns") == [
        (7, ["action_number"])
    ]
    assert "manual" not in quarantine_table.version().progress


def test_late_action_does_not_revert_scoreboard(warehouse, arrive):
    scoreboard_table = warehouse.table(SCOREBOARD)
    columns = ["game_id", "order_number", "score_home", "max_home", "is_final"]
    arrive(
        "scoreboard",
        [
            make_action("g", 50, feedRow=8, scoreHome=20),
            make_action("h", 1, feedRow=1, scoreHome=2),
        ],
    )
    assert collect_sorted(scoreboard_table.read(), *columns) == [
        ("g", 50, 20, 20, False),
        ("h", 1, 2, 2, False),
    ]
    same_order_action = make_action("g", 50, feedRow=3, scoreHome=21)
    high_score_action = make_action(
        "g", 7, "game", feedRow=9, subType="end", scoreHome=90
    )
    arrive(
        "scoreboard",
        [
            same_order_action,
            high_score_action,
            make_action("g", 60, feedRow=10, scoreHome=None),
        ],
    )
    assert collect_sorted(scoreboard_table.read(), *columns) == [
        ("g", 50, 21, 90, True),
        ("h", 1, 2, 2, False),
    ]


def test_scoreboard_peak_memory_is_independent_of_action_subtype_length(
    spark, tmp_path
):
    def measure_peak_memory(subtype_length: int) -> int:
        path = str(tmp_path / str(subtype_length))
        ids_df = spark.range(20_000, numPartitions=1)
        feed_df = ids_df.crossJoin(
            F.broadcast(
                make_feed_df(
                    spark, "pbp", make_action("g", 1, subType="x" * subtype_length)
                )
            )
        )
        feed_df.withColumns(
            {"feedRow": F.col("id"), "orderNumber": F.col("id").cast("int")}
        ).write.parquet(path)
        scoreboard_df = scoreboard(build_actions(spark.read.parquet(path)))
        stages = collect_stage_metrics(spark, scoreboard_df.collect)
        assert collect_sorted(scoreboard_df, "game_id", "order_number", "is_final") == [
            ("g", 19_999, False)
        ]
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(subtype_length=500) == measure_peak_memory(
        subtype_length=1
    )


def test_late_rows_update_published_window(warehouse, arrive):
    health_table = warehouse.table(FEED_HEALTH)
    first_action = make_action("g", 1)
    first_window = dt.datetime(2024, 11, 5, 23)
    later_window = dt.datetime(2030, 1, 1, 0, 15)
    arrive(
        "health", [first_action, make_action("g", 2, timeActual="2030-01-01T00:15:00Z")]
    )
    assert collect_sorted(health_table.read(), "window_start", "delivered_rows") == [
        (first_window, 1),
        (later_window, 1),
    ]
    arrive(
        "health",
        [
            first_action,
            make_action(None, 1, scoreAway=None),
            make_action("g", 1, timeActual="pending"),
        ],
    )
    assert collect_sorted(health_table.read().drop("window_id")) == [
        (None, 1, 0, 1, 0, 0),
        (first_window, 3, 1, 1, 1, 1),
        (later_window, 1, 0, 1, 0, 0),
    ]


def test_each_alert_is_raised_once(spark, warehouse, arrive, tmp_path):
    schedule = [game("g"), game("live", gameStatus=2, awayTeam_teamId=None)]
    feed_paths = write_delivery(
        spark, tmp_path, schedule=schedule, players=[player(1)]
    ).paths
    rows = [
        make_action("g", 1, personId=1),
        make_action("g", 2, personId=0, teamId=0),
        make_action(None, 3, teamId=77),
        make_action("g", 4, personId=2, scoreAway=100),
        make_action("live", 5, teamId=AWAY, scoreAway=100),
    ]
    arrive("alerts", rows[:4], **feed_paths)
    arrive("alerts", rows, **feed_paths)
    assert collect_sorted(
        warehouse.table(ACTION_ALERTS).read(), "feed_row", "rule"
    ) == [
        (3, "unknown_game"),
        (4, "score_above_final"),
        (4, "unknown_player"),
        (5, "foreign_team"),
    ]


def test_alerts_job_does_not_shuffle_valid_actions(spark, warehouse, tmp_path):
    feed_paths = write_delivery(
        spark, tmp_path, schedule=[game("g")], players=[player(1)]
    ).paths
    base_df = spark.range(20_000).crossJoin(
        F.broadcast(make_feed_df(spark, "pbp", make_action("g", 1)))
    )
    column_exprs = {
        "feedRow": "id",
        "personId": "IF(id = 5, 2, id % 2)",
        "gameId": "IF(id = 6, 'h', 'g')",
    }
    pbp_df = base_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    job = raise_alerts(
        pbp_df,
        feed_paths["schedule"],
        feed_paths["players"],
        warehouse.table(ACTION_ALERTS),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        stages = collect_stage_metrics(spark, lambda: job.process(job.stream, 0))
    assert collect_sorted(job.tables[0].read(), "feed_row", "rule") == [
        (5, "unknown_player"),
        (6, "unknown_game"),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2_000


def test_alerts_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, warehouse, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 1)
    feed_paths = write_delivery(
        spark,
        tmp_path,
        schedule=[game("g")],
        players=[player(1), player(1), player(None)],
    ).paths
    rows = [
        make_action("g", number, personId=player_id)
        for number, player_id in enumerate([1, 0, None, 2])
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        arrive("alerts", [*rows, make_action("h", 1, personId=3)], **feed_paths)
    assert collect_sorted(
        warehouse.table(ACTION_ALERTS).read(), "feed_row", "rule"
    ) == [
        (4, "unknown_player"),
        (5, "unknown_game"),
        (5, "unknown_player"),
    ]


def test_find_rule_violations_accepts_streaming_dataframe(spark, tmp_path):
    rows = [
        make_action("g", 1, personId=1),
        make_action("g", 2, personId=0),
        make_action("h", 3, personId=2),
    ]
    write_table(tmp_path / "inbox" / "0.parquet", make_feed_table("pbp", rows))
    actions_df = build_actions(
        runner.read_feed_stream(spark, PBP, str(tmp_path / "inbox"))
    )
    games_df = build_games_with_arena_natural_key(
        make_feed_df(spark, "schedule", game("g"))
    )
    actual = []
    violations_df = find_rule_violations(
        actions_df, games_df, make_df(spark, "player_id bigint", (1,))
    )
    job = runner.StreamJob(
        violations_df,
        lambda batch_df, _: actual.extend(collect_sorted(batch_df, "feed_row", "rule")),
        [],
    )
    job.catch_up(str(tmp_path / "progress"))
    assert actual == [(3, "unknown_game"), (3, "unknown_player")]


def test_running_alerts_job_picks_up_schedule_updates(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    feed_paths = write_delivery(spark, tmp_path, players=[]).paths | {
        "schedule": str(tmp_path / "schedule")
    }
    query = build_stream_job(
        "alerts", warehouse, [str(tmp_path / "inbox")], **feed_paths
    ).start(str(tmp_path / "progress"))
    try:
        for batch_id, game_id in enumerate("ab"):
            write_table(
                tmp_path / "schedule" / f"{game_id}.parquet",
                make_feed_table("schedule", [game(game_id)]),
            )
            write_table(
                tmp_path / "sent.parquet",
                make_feed_table("pbp", [make_action("b", batch_id, feedRow=batch_id)]),
            )
            (tmp_path / "sent.parquet").rename(
                tmp_path / "inbox" / f"{game_id}.parquet"
            )
            while (query.lastProgress or {"batchId": -1})["batchId"] < batch_id:
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        warehouse.table(ACTION_ALERTS).read(), "feed_row", "rule"
    ) == [(0, "unknown_game")]


@pytest.mark.parametrize(
    "name, spec", [("actions", LIVE_ACTIONS), ("health", ARRIVALS)]
)
@pytest.mark.parametrize(
    "late_game, compaction, most_files", [("1-20{day}", 100, 1), ("1-200", 2, 2)]
)
def test_files_scanned_per_batch_stay_bounded_as_table_grows(
    spark, warehouse, monkeypatch, name, spec, late_game, compaction, most_files
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", compaction)
    table = warehouse.table(spec)
    scanned_files = set()
    original_scan = StoredTable.scan

    def record_scan(self, files, *args):
        scanned_files.update(files)
        return original_scan(self, files, *args)

    monkeypatch.setattr(StoredTable, "scan", record_scan)
    for day in range(1, 7):
        rows = [
            make_action(f"{day}-{number:03}", 1, timeActual=f"2024-11-0{day}T20:00:00Z")
            for number in range(300)
        ]
        rows.append(
            make_action(
                late_game.format(day=day), 100 + day, timeActual="2024-11-01T20:00:00Z"
            )
        )
        rows.append(make_action(f"{day}-000", 9, timeActual="unreadable"))
        job = STREAMS[name][1](make_feed_df(spark, "pbp", *rows), warehouse)
        existing_files = set(table.version().files)
        scanned_files.clear()
        job.process(job.stream, day)
        assert len(scanned_files & existing_files) <= most_files
    assert table.read().count() == 6 * 302


def test_highest_precedence_boxscore_is_kept_even_without_players(warehouse, arrive):
    duplicate_player_boxscore = boxscore(
        "kept", [line(1, points=5)], [line(1, points=6)], feedRow=3
    )
    arrive(
        "boxscores",
        [boxscore("emptied", [line(1)], feedRow=5), duplicate_player_boxscore],
    )
    arrive("boxscores", [boxscore("emptied", feedRow=9)], load_no=2)
    arrive(
        "boxscores",
        [
            boxscore("emptied", [line(2)], feedRow=1),
            boxscore("kept", [line(3)], feedRow=4),
        ],
    )
    stats_df = warehouse.table(LIVE_PLAYER_STATS).read()
    assert collect_sorted(
        stats_df, "game_id", "player_id", "team_id", "points", "load_no"
    ) == [("kept", 1, HOME, 5, 1)]


def test_replay_recovers_from_failure_between_table_commits(
    warehouse, arrive, monkeypatch
):
    original_publish = StoredTable.publish

    def fail_on_versions_table(table, *args, **kwargs):
        if table.spec is BOXSCORE_VERSIONS:
            raise OSError("storage is unavailable")
        return original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unavailable"
    ):
        patch.setattr(StoredTable, "publish", fail_on_versions_table)
        arrive("boxscores", [boxscore("g", [line(1)])], load_no=2)
    arrive("boxscores")
    assert collect_sorted(warehouse.table(BOXSCORE_VERSIONS).read()) == [("g", 2, 1)]
    assert collect_sorted(
        warehouse.table(LIVE_PLAYER_STATS).read(), "game_id", "player_id"
    ) == [("g", 1)]
