"""Action feed health metrics per 15-minute event-time window: volume, duplicates, and missing keys or scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import floor_to_minutes
from starmart.model.facts import build_actions
from starmart.operators.keys import KeySet, any_null
from starmart.operators.reshape import union_by_name
from starmart.schema import BIGINT, INT, STRING, TIMESTAMP, TableSpec, record
from starmart.storage.scratch import checkpoint
from starmart.storage.table import StoredTable
from starmart.streaming.runner import StreamJob, get_stream_id

WINDOW_MINUTES = 15

# Rows without a parseable timestamp share a window with a null start. Keys cannot be null, so the window id is
# the start cast to a string, or this sentinel, which sorts after every timestamp.
NO_TIME = "unknown"

# The windows in which each action has been seen. Exact distinct counts without a watermark require
# unbounded state, which is far cheaper to keep in a Parquet table than in a state store.
ARRIVALS = TableSpec(
    "action_arrivals",
    record(game_id=STRING, action_number=INT, window_id=STRING),
    key=("game_id", "action_number", "window_id"),
)

FEED_HEALTH = TableSpec(
    "feed_health",
    record(
        window_id=STRING,
        window_start=TIMESTAMP,
        delivered_rows=BIGINT,
        keyless_rows=BIGINT,
        actions=BIGINT,
        resent_rows=BIGINT,
        scoreless_rows=BIGINT,
    ),
    key=("window_id",),
)


def count_arrivals(actions: DataFrame) -> DataFrame:
    """Count action rows by window and key."""
    return (
        actions.withColumn(
            "window_start", floor_to_minutes(F.col("time_actual"), WINDOW_MINUTES)
        )
        .groupBy("window_start", "game_id", "action_number")
        .agg(
            F.expr("count(*) AS delivered_rows"),
            F.expr(
                "count_if(score_home IS NULL OR score_away IS NULL) AS scoreless_rows"
            ),
        )
        .selectExpr(f"coalesce(string(window_start), '{NO_TIME}') AS window_id", "*")
    )


def update_window_health(counts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add arrival counts to existing `FEED_HEALTH` rows. The `is_new` column flags actions new to their window."""
    null_key_count = F.expr(
        "IF(game_id IS NULL OR action_number IS NULL, delivered_rows, 0)"
    )
    increments_df = counts_df.withColumns(
        {"keyless_rows": null_key_count, "actions": F.expr("bigint(is_new)")}
    )
    counters = [
        F.sum(name).alias(name)
        for name in ("delivered_rows", "keyless_rows", "actions", "scoreless_rows")
    ]
    totals_df = (
        union_by_name([increments_df, existing_df])
        .groupBy("window_id", "window_start")
        .agg(*counters)
    )
    duplicate_count = F.expr("delivered_rows - keyless_rows - actions")
    return totals_df.withColumn("resent_rows", duplicate_count).select(
        *FEED_HEALTH.columns
    )


def monitor_feed_health(
    pbp_df: DataFrame, arrivals: StoredTable, health: StoredTable
) -> StreamJob:
    """Build a job that upserts into `health` the metrics of every window present in a micro-batch.

    Counters are updated incrementally, never recomputed. A batch reads past arrivals only for its own games.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint(count_arrivals(batch_df))
        join_keys = list(ARRIVALS.key)
        seen_df = (
            arrivals.find(KeySet(counts_df.select(*join_keys).dropna()))
            .distinct()
            .withColumn("seen", F.lit(True))
        )
        is_new = F.isnull("seen") & ~any_null(join_keys)
        counts_df = checkpoint(
            counts_df.join(seen_df, join_keys, "left").withColumn("is_new", is_new)
        )

        window_ids = KeySet(counts_df.select("window_id").distinct())
        update_batch = health.write(
            update_window_health(counts_df, health.find(window_ids))
        )
        health.publish(
            health.plan_replace(update_batch, window_ids),
            progress=(get_stream_id(batch_df), batch_id),
        )
        # Commit arrivals last, so a batch replayed after an earlier failure flags the same actions as new.
        arrivals.append(counts_df.filter("is_new"))

    required_cols = [
        "game_id",
        "action_number",
        "time_actual",
        "score_home",
        "score_away",
    ]
    return StreamJob(
        build_actions(pbp_df).select(*required_cols), process_batch, [arrivals, health]
    )
