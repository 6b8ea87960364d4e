"""A live scoreboard that never regresses on late or out-of-order actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.facts import build_actions
from starmart.schema import BOOLEAN, INT, STRING, TableSpec, record
from starmart.storage.table import StoredTable
from starmart.streaming.runner import StreamJob

SCOREBOARD = TableSpec(
    "scoreboard",
    record(
        game_id=STRING,
        order_number=INT,
        period=INT,
        clock=STRING,
        score_home=INT,
        score_away=INT,
        max_home=INT,
        max_away=INT,
        is_final=BOOLEAN,
    ),
    key=("game_id",),
)


def scoreboard(actions: DataFrame) -> DataFrame:
    """Return each game's state at its highest `order_number` and each team's max score, for batch or streaming input.

    Every aggregate is a maximum, so row order and duplicates do not affect the result, and the state
    is one small row per game. Each task sorts its file split by game, so columns are pruned first.
    """
    game_state = "struct(order_number, period, clock, score_home, score_away)"
    return (
        actions.dropna(subset=["game_id", "order_number", "score_home", "score_away"])
        .withColumn(
            "ends_game", F.expr("action_type <=> 'game' AND sub_type <=> 'end'")
        )
        .groupBy("game_id")
        .agg(
            F.expr(
                f"max_by({game_state}, struct(order_number, ~feed_row)) AS furthest"
            ),
            F.expr("max(score_home) AS max_home"),
            F.expr("max(score_away) AS max_away"),
            F.expr("bool_or(ends_game) AS is_final"),
        )
        .select("game_id", "furthest.*", "max_home", "max_away", "is_final")
    )


def maintain_scoreboard(pbp_df: DataFrame, target_table: StoredTable) -> StreamJob:
    """Build a job that upserts the games updated by each micro-batch into `target_table`."""

    def process_batch(updated_games_df: DataFrame, batch_id: int) -> None:
        # Stage the batch first: range partitioning reads its input twice, and the stateful aggregation should run once.
        target_table.upsert(
            target_table.scan(target_table.write(updated_games_df, arrange=False).files)
        )

    return StreamJob(
        scoreboard(build_actions(pbp_df)),
        process_batch,
        [target_table],
        output_mode="update",
    )
