"""Upsert box scores as they arrive. A corrected box score replaces all player stats for its game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.facts import build_player_stats
from starmart.model.lineage import deduplicate_by_source_order
from starmart.model.tables import PLAYER_STATS
from starmart.operators.keys import KeySet, keep_first
from starmart.schema import BIGINT, INT, STRING, TableSpec, record
from starmart.storage.table import StoredTable
from starmart.streaming.runner import StreamJob

LIVE_PLAYER_STATS = PLAYER_STATS.extended("live_player_stats", load_no=INT)

# The box score version applied to each game. Tracked separately because a box score may contain no players.
BOXSCORE_VERSIONS = TableSpec(
    "boxscore_versions",
    record(game_id=STRING, load_no=INT, feed_row=BIGINT),
    key=("game_id",),
)


def apply_boxscores(
    boxscores: DataFrame, stats: StoredTable, versions: StoredTable
) -> StreamJob:
    """Build a job that upserts `stats` from each game's box score with the highest `load_no`, then lowest `feed_row`.

    Args:
        boxscores: The streaming feed, with a `load_no` column holding the delivery sequence number.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.selectExpr(
            "gameId AS game_id", "load_no", "feedRow AS feed_row"
        )
        candidate_batch = versions.write(
            keep_first(incoming_df, ["game_id"], [F.desc("load_no"), "feed_row"])
        )
        candidates_df = versions.scan(candidate_batch.files)
        existing_df = versions.find(KeySet(candidates_df.select("game_id")))
        stale_df = candidates_df.join(
            existing_df.toDF("game_id", "stored_load", "stored_row"), "game_id"
        ).filter(
            "stored_load > load_no OR (stored_load = load_no AND stored_row <= feed_row)"
        )
        update_batch = versions.without(
            candidate_batch, KeySet(stale_df.select("game_id"))
        )
        if not update_batch.rows:
            return
        updates_df = versions.scan(update_batch.files)
        stats_df = build_player_stats(batch_df, carry=("load_no",)).join(
            updates_df, updates_df.columns, "left_semi"
        )
        stats.upsert(
            deduplicate_by_source_order(stats_df, PLAYER_STATS.key),
            scope=KeySet(updates_df.select("game_id")),
        )
        # Commit versions last, so a batch replayed after an earlier failure is not treated as stale.
        versions.publish(versions.plan_upsert(update_batch))

    team_cols = [
        "homeTeam_teamId",
        "homeTeam_players",
        "awayTeam_teamId",
        "awayTeam_players",
    ]
    return StreamJob(
        boxscores.select("gameId", "load_no", "feedRow", *team_cols),
        process_batch,
        [stats, versions],
    )
