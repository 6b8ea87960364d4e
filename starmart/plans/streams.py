"""Registry of named streaming jobs that read from input directories and write to warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import union_by_name
from starmart.sources.feeds import BOXSCORE, PBP
from starmart.streaming.actions import LIVE_ACTIONS, LIVE_QUARANTINE, ingest_actions
from starmart.streaming.alerts import ACTION_ALERTS, raise_alerts
from starmart.streaming.boxscores import (
    BOXSCORE_VERSIONS,
    LIVE_PLAYER_STATS,
    apply_boxscores,
)
from starmart.streaming.health import ARRIVALS, FEED_HEALTH, monitor_feed_health
from starmart.streaming.runner import StreamJob, read_feed_stream
from starmart.streaming.scoreboard import SCOREBOARD, maintain_scoreboard
from starmart.warehouse.store import Warehouse

# Tables maintained by the streaming jobs, including internal state tables.
LIVE_TABLES = (
    LIVE_ACTIONS,
    LIVE_QUARANTINE,
    SCOREBOARD,
    ARRIVALS,
    FEED_HEALTH,
    ACTION_ALERTS,
    LIVE_PLAYER_STATS,
    BOXSCORE_VERSIONS,
)


def _build_actions_job(pbp: DataFrame, warehouse: Warehouse) -> StreamJob:
    return ingest_actions(
        pbp, warehouse.table(LIVE_ACTIONS), warehouse.table(LIVE_QUARANTINE)
    )


def _build_scoreboard_job(pbp: DataFrame, warehouse: Warehouse) -> StreamJob:
    return maintain_scoreboard(pbp, warehouse.table(SCOREBOARD))


def _build_health_job(pbp: DataFrame, warehouse: Warehouse) -> StreamJob:
    return monitor_feed_health(
        pbp, warehouse.table(ARRIVALS), warehouse.table(FEED_HEALTH)
    )


def _build_alerts_job(
    pbp: DataFrame, warehouse: Warehouse, schedule: str, players: str
) -> StreamJob:
    return raise_alerts(pbp, schedule, players, warehouse.table(ACTION_ALERTS))


def _build_boxscores_job(boxscores: DataFrame, warehouse: Warehouse) -> StreamJob:
    return apply_boxscores(
        boxscores,
        warehouse.table(LIVE_PLAYER_STATS),
        warehouse.table(BOXSCORE_VERSIONS),
    )


STREAMS = {
    "actions": (PBP, _build_actions_job),
    "scoreboard": (PBP, _build_scoreboard_job),
    "health": (PBP, _build_health_job),
    "alerts": (PBP, _build_alerts_job),
    "boxscores": (BOXSCORE, _build_boxscores_job),
}


def build_stream_job(
    name: str,
    warehouse: Warehouse,
    input_dirs: Sequence[str],
    max_files_per_batch: int | None = None,
    **feed_paths: str,
) -> StreamJob:
    """Build the streaming job registered as `name` in `STREAMS`.

    Args:
        input_dirs: Directories to read from. Only box scores accept several: one per delivery, oldest first.
        feed_paths: For `alerts`, the file or directory paths of the `schedule` and `players` feeds.
    """
    feed, build_job = STREAMS[name]
    if set(feed_paths) != (
        {"schedule", "players"} if build_job is _build_alerts_job else set()
    ):
        raise ValueError(
            "The alerts stream needs the schedule and the players feed, and no other takes any"
        )
    if feed is not BOXSCORE and len(input_dirs) != 1:
        raise ValueError(
            "Actions must come from a single inbox, as feed rows do not compare across feeds"
        )
    delivery_streams = (
        read_feed_stream(
            warehouse.spark, feed, input_dir, max_files_per_batch
        ).withColumn("load_no", F.lit(load_no))
        for load_no, input_dir in enumerate(input_dirs, start=1)
    )
    return build_job(union_by_name(delivery_streams), warehouse, **feed_paths)
