"""Stream actions into a deduplicated table that stores each action exactly once."""

from pyspark.sql import DataFrame

from starmart.model.facts import build_actions
from starmart.model.tables import ACTIONS
from starmart.operators.keys import KeySet
from starmart.schema import BIGINT
from starmart.storage.scratch import checkpoint
from starmart.storage.table import StoredTable
from starmart.streaming.runner import StreamJob, get_stream_id
from starmart.warehouse.screening import MISSING_VALUE, stage_rows
from starmart.warehouse.store import QUARANTINE

# Store each action's `feed_row`, so an earlier version that arrives late can still replace it.
LIVE_ACTIONS = ACTIONS.extended("live_actions", feed_row=BIGINT)

# Tables are single-writer, so the stream cannot share the quarantine table used by batch loads.
LIVE_QUARANTINE = QUARANTINE.extended("live_quarantine")


def ingest_actions(
    pbp_df: DataFrame, actions: StoredTable, quarantine: StoredTable
) -> StreamJob:
    """Build a job that stores each action's earliest version by `feed_row` and quarantines rows with null keys.

    The stored table is the job's only state, so nothing accumulates in Spark's state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage_rows(batch_df, actions)
        if staged.missing_value.rows:
            null_key_batch = quarantine.write(
                staged.quarantine_records(f"batch-{batch_id}", [MISSING_VALUE])
            )
            quarantine.publish(
                quarantine.plan_append(null_key_batch),
                progress=(get_stream_id(batch_df), batch_id),
            )

        incoming_df = actions.scan(staged.accepted.files).select(
            *ACTIONS.key, "feed_row"
        )
        existing_df = actions.find(
            KeySet(incoming_df.drop("feed_row"))
        ).withColumnRenamed("feed_row", "stored")
        matched_df = checkpoint(
            incoming_df.join(
                existing_df.select(*ACTIONS.key, "stored"), list(ACTIONS.key)
            )
        )
        duplicate_keys = KeySet(
            matched_df.filter("stored <= feed_row").select(*ACTIONS.key)
        )
        superseded_keys = KeySet(
            matched_df.filter("stored > feed_row").select(*ACTIONS.key)
        )
        actions.publish(
            actions.plan_replace(
                actions.without(staged.accepted, duplicate_keys), superseded_keys
            )
        )

    return StreamJob(build_actions(pbp_df), process_batch, [actions, quarantine])
