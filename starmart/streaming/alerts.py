"""Validate incoming actions against the schedule and player feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import FINAL, is_valid_id
from starmart.model.facts import build_actions, build_games_with_arena_natural_key
from starmart.model.lineage import deduplicate_by_source_order
from starmart.operators.keys import KeySet, join_lookup
from starmart.schema import BIGINT, INT, STRING, TableSpec, record
from starmart.sources.delivery import Delivery
from starmart.storage.scratch import checkpoint
from starmart.storage.table import StoredTable
from starmart.streaming.runner import StreamJob

ACTION_ALERTS = TableSpec(
    "action_alerts",
    record(feed_row=BIGINT, rule=STRING, game_id=STRING, action_number=INT),
    key=("feed_row", "rule"),
)

# The violation predicate for each game rule, evaluated on an action joined to its game.
GAME_RULES = {
    "unknown_game": "game_known IS NULL",
    "foreign_team": (
        "game_known AND team_id != 0 AND NOT (team_id <=> home_team_id OR team_id <=> away_team_id)"
    ),
    "score_above_final": f"game_status = {FINAL} AND (score_home > home_score OR score_away > away_score)",
}


def find_rule_violations(
    actions: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one row per action row and violated rule, for batch or streaming input. `games` must be unique by id."""
    game_cols = [
        "game_status",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
    ]
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in GAME_RULES.items()
    )
    joined_df = join_lookup(
        actions,
        games.selectExpr("game_id", "true game_known", *game_cols),
        ["game_id"],
        "left",
    )
    unknown_player_df = _find_unknown_player_actions(
        actions, players.select("player_id")
    )
    return (
        joined_df.selectExpr(
            "feed_row",
            f"explode(array({rule_exprs})) AS rule",
            "game_id",
            "action_number",
        )
        .filter("rule IS NOT NULL")
        .union(
            unknown_player_df.selectExpr(
                "feed_row", "'unknown_player' AS rule", "game_id", "action_number"
            )
        )
    )


def _find_unknown_player_actions(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Return actions whose player is not in `players`. Batch input joins distinct ids to avoid shuffling actions."""
    player_actions_df = actions.filter(is_valid_id("player_id"))
    if player_actions_df.isStreaming:
        return player_actions_df.join(players, "player_id", "left_anti")
    player_ids = KeySet(checkpoint(player_actions_df.select("player_id").distinct()))
    unknown_ids_df = player_ids.keys.join(
        player_ids.select_from(players).distinct(), "player_id", "left_anti"
    )
    return KeySet(checkpoint(unknown_ids_df)).select_from(player_actions_df)


def raise_alerts(
    pbp_df: DataFrame, schedule_path: str, players_path: str, alerts: StoredTable
) -> StreamJob:
    """Build a job that inserts each micro-batch's new rule violations into `alerts`.

    Actions are validated against the source feeds, so a game quarantined by a load still counts as known.
    The feeds are reloaded for each batch, so a running job picks up newly added files.
    """

    # Joining per batch filters the schedule to the batch's games, which are usually few enough to broadcast.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds = Delivery(
            batch_df.sparkSession, {"schedule": schedule_path, "players": players_path}
        )
        game_ids = KeySet(batch_df.select("game_id").distinct())
        games = deduplicate_by_source_order(
            game_ids.select_from(build_games_with_arena_natural_key(feeds["schedule"])),
            ["game_id"],
        )
        players = feeds["players"].selectExpr("playerId AS player_id")
        violations_df = find_rule_violations(
            batch_df, F.broadcast(games) if game_ids.is_broadcast else games, players
        )
        alerts.insert_new(violations_df.distinct())

    required_cols = [
        "feed_row",
        "game_id",
        "action_number",
        "team_id",
        "player_id",
        "score_home",
        "score_away",
    ]
    return StreamJob(
        build_actions(pbp_df).select(*required_cols), process_batch, [alerts]
    )
