"""Queries that run individual load steps on the two deliveries in a landing folder.

Steps that write data use a temporary warehouse and return the rows read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model.lineage import map_to_feed_columns, deduplicate_by_source_order
from starmart.model.star import StarModel
from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    GAMES,
    PLAYER_STATS,
    PLAYERS,
    ROSTER,
    TEAM_STATS,
)
from starmart.operators.keys import count_by_key, join_lookup
from starmart.operators.reshape import project, union_by_name
from starmart.schema import BIGINT, INT, STRING, TIMESTAMP, TableSpec, record
from starmart.sources.delivery import JSON_EXPORT, NEXT_DELIVERY, Delivery, landing_path
from starmart.sources.parquet import ParquetSource
from starmart.warehouse.gates import find_key_conflicts, missing_value_counts
from starmart.warehouse.screening import stage_rows
from starmart.warehouse.single_table import (
    append_coerced,
    preview_replace_games,
    replace_games,
    upsert_and_label,
)
from starmart.warehouse.store import Warehouse

GAME_RESULTS = TableSpec(
    "game_results",
    record(
        feed_row=BIGINT,
        game_id=STRING,
        game_datetime_est=TIMESTAMP,
        home_score=INT,
        away_score=INT,
        home_wins=INT,
        away_wins=INT,
        home_seed=INT,
        game_label=STRING,
        failed_values=INT,
    ),
    key=("feed_row",),
)


def append_loose_results(spark: SparkSession, folder: str) -> DataFrame:
    """Append the legacy export's results to a typed table, casting its string scores and double counts."""
    export_df = ParquetSource(
        spark, landing_path(folder, "schedule", JSON_EXPORT)
    ).read()
    export_columns = [
        name
        for name in GAME_RESULTS.columns
        if name not in ("game_label", "failed_values")
    ]
    table = Warehouse.temporary(spark).table(GAME_RESULTS)
    append_coerced(table, project(export_df, map_to_feed_columns(export_columns)))
    return table.read()


def primary_key_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming keys in the three large fact tables that are duplicated or conflict with retained rows."""
    stored, incoming = _build_delivery_models(spark, folder)

    def find_table_conflicts(spec: TableSpec) -> DataFrame:
        retained_df = join_lookup(
            stored[spec.name],
            _scheduled_game_ids(incoming).distinct(),
            ["game_id"],
            "left_anti",
        )
        return find_key_conflicts(
            incoming[spec.name], retained_df, spec.key
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "game_id",
            f"bigint({spec.key[1]}) AS key_id",
            "batch_rows",
            "clashes_with_stored",
        )

    return union_by_name(map(find_table_conflicts, (TEAM_STATS, PLAYER_STATS, ACTIONS)))


def missing_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every required column of the ten tables before loading."""
    return missing_value_counts(StarModel.landed(spark, folder))


def upsert_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player dimension after both deliveries, with each row's change type from the second."""
    initial_df, incoming_df = (
        model[PLAYERS.name] for model in _build_delivery_models(spark, folder)
    )
    table = Warehouse.temporary(spark).table(PLAYERS)
    table.append(initial_df)
    return upsert_and_label(table, incoming_df)


def upsert_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster after both deliveries. The team is part of the key, so a trade adds a row."""
    initial_df, incoming_df = (
        deduplicate_by_source_order(m[ROSTER.name], ROSTER.key)
        for m in _build_delivery_models(spark, folder)
    )
    table = Warehouse.temporary(spark).table(ROSTER)
    table.append(initial_df)
    return upsert_and_label(table, incoming_df)


def upsert_arenas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arenas after both deliveries, with stable ids and the incoming game count for each."""
    table = Warehouse.temporary(spark).table(ARENAS)
    table.append(StarModel.landed(spark, folder)[ARENAS.name])
    incoming = StarModel(
        Delivery.landed(spark, folder, NEXT_DELIVERY), known_arenas=table.read()
    )
    game_counts_df = count_by_key(incoming[GAMES.name], ARENAS.key, "incoming_games")
    arenas_df = upsert_and_label(table, incoming[ARENAS.name])
    return arenas_df.join(game_counts_df, "arena_id", "left").fillna(
        0, "incoming_games"
    )


def replace_game_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actions after the second delivery replaces its games, with each row's load number."""
    initial, incoming = _build_delivery_models(spark, folder)
    table = Warehouse.temporary(spark).table(
        ACTIONS.extended("numbered_actions", load_no=INT)
    )
    staged = stage_rows(initial[ACTIONS.name].withColumn("load_no", F.lit(1)), table)
    table.publish(table.plan_append(staged.accepted))
    replace_games(
        table,
        incoming[ACTIONS.name].withColumn("load_no", F.lit(2)),
        _scheduled_game_ids(incoming),
    )
    output_columns = [
        "order_number",
        "action_type",
        "score_home",
        "score_away",
        "description",
        "load_no",
    ]
    return table.read().select(*ACTIONS.key, *output_columns)


def player_stat_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player stat lines that the next delivery would insert, delete or update."""
    initial, incoming = _build_delivery_models(spark, folder)
    measures = ["assists", "minutes", "points", "rebounds_total"]
    initial_df = initial.player_lines(*measures)
    incoming_df = incoming.player_lines(*measures)
    compare_columns = [*measures, "team_id"]
    diff_df = preview_replace_games(
        initial_df,
        incoming_df,
        _scheduled_game_ids(incoming),
        PLAYER_STATS.key,
        compare_columns,
    )
    return diff_df.selectExpr(
        *PLAYER_STATS.key,
        "change",
        "changed_columns",
        "before.points AS points_before",
        "after.points AS points_after",
    )


def _build_delivery_models(
    spark: SparkSession, folder: str
) -> tuple[StarModel, StarModel]:
    return StarModel.landed(spark, folder), StarModel.landed(
        spark, folder, NEXT_DELIVERY
    )


def _scheduled_game_ids(model: StarModel) -> DataFrame:
    return model.feeds["schedule"].selectExpr("gameId AS game_id")
