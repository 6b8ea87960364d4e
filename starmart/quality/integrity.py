"""Integrity and feed coverage checks that supplement the fifteen standard checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.basketball import FINAL, LIVE, SCHEDULED
from starmart.model.tables import TABLES
from starmart.operators.keys import count_by_key, join_null_safe, join_lookup
from starmart.operators.reshape import union_by_name
from starmart.quality.checks import Tables
from starmart.schema import INT, STRING, TableSpec, create_local_df, record

_RELATIONS = record(
    relation=INT, child_table=STRING, child_column=STRING, parent_table=STRING
)


def foreign_key_report(tables: Tables) -> DataFrame:
    """Count non-null rows, orphan rows and distinct orphan values for each declared foreign key.

    Each child table is scanned once and reduced to distinct values, then a single join checks all keys.
    """
    relations = [
        (spec.name, *fk) for spec in TABLES.values() for fk in spec.parents.items()
    ]
    relation_ids = {
        (child, column): i for i, (child, column, _) in enumerate(relations)
    }
    table_ids = {name: i for i, name in enumerate(TABLES)}

    def select_foreign_keys(spec: TableSpec) -> DataFrame:
        fk_structs = ", ".join(
            f"struct({relation_ids[spec.name, column]} AS relation, {_generic_key_sql(table_ids[parent], spec, column)})"
            for column, parent in spec.parents.items()
        )
        return tables[spec.name].selectExpr(f"inline(array({fk_structs}))")

    def select_primary_keys(spec: TableSpec) -> DataFrame:
        return tables[spec.name].selectExpr(
            f"struct({_generic_key_sql(table_ids[spec.name], spec, spec.key[0])}) AS key"
        )

    join_keys = ["parent", "number", "text"]
    children = union_by_name(
        select_foreign_keys(spec) for spec in TABLES.values() if spec.parents
    )
    fk_counts = count_by_key(
        children.filter("number IS NOT NULL OR text IS NOT NULL"),
        ["relation", *join_keys],
        "uses",
    )
    parents = union_by_name(
        select_primary_keys(TABLES[name])
        for name in sorted({parent for _, _, parent in relations})
    )
    parent_keys = parents.selectExpr("key.*", "true AS known").distinct()
    totals = (
        join_null_safe(fk_counts, parent_keys, join_keys, "left")
        .groupBy("relation")
        .agg(
            F.expr("sum(uses) AS checked_rows"),
            F.expr("sum(IF(known, 0, uses)) AS orphan_rows"),
            F.expr("count_if(known IS NULL) AS orphan_values"),
        )
    )
    declared_fks = create_local_df(
        totals.sparkSession, ((i, *fk) for i, fk in enumerate(relations)), _RELATIONS
    )
    return declared_fks.join(totals, "relation", "left").drop("relation").fillna(0)


def _generic_key_sql(parent_table_id: int, spec: TableSpec, column: str) -> str:
    """Build SQL fields for a key in a common schema, so numeric and string keys can share one shuffle."""
    numeric_key, string_key = (
        ("NULL", column) if spec.schema[column].dataType == STRING else (column, "NULL")
    )
    return f"{parent_table_id} AS parent, bigint({numeric_key}) AS number, string({string_key}) AS text"


def shared_tricodes(teams: DataFrame) -> DataFrame:
    """Return active teams that share a three-letter code. Team 0 is a placeholder for no team."""
    active_teams = teams.filter(
        "NOT is_defunct AND team_id != 0 AND team_tricode != ''"
    )
    duplicates = count_by_key(active_teams, ["team_tricode"], "teams_sharing").filter(
        "teams_sharing > 1"
    )
    return join_lookup(active_teams, duplicates, ["team_tricode"]).select(
        "team_id", "team_tricode", "teams_sharing"
    )


def feed_coverage(
    games: DataFrame, team_stats: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count the games found in any feed, grouped by status and by which data is available.

    This distinguishes unplayed games, where missing scores are expected, from gaps in a feed. `games` must
    have one row per game.
    """
    status = f"""CASE game_status
        WHEN {SCHEDULED} THEN 'scheduled' WHEN {LIVE} THEN 'live' WHEN {FINAL} THEN 'final'
        ELSE IF(listed, 'unknown', 'unlisted') END AS status"""
    has_score = "home_score IS NOT NULL AND away_score IS NOT NULL"
    feed_rows = union_by_name(
        [
            games.selectExpr(
                "game_id", "game_status", "true AS listed", f"{has_score} AS has_score"
            ),
            team_stats.selectExpr("game_id", "true AS has_boxscore"),
            actions.selectExpr("game_id", "true AS has_actions"),
        ]
    )
    flags = ["has_score", "has_boxscore", "has_actions"]
    flag_aggs = [
        F.expr(f"count_if({flag}) > 0 AS {flag}") for flag in ["listed", *flags]
    ]
    per_game = (
        feed_rows.filter("game_id IS NOT NULL")
        .groupBy("game_id")
        .agg(F.max("game_status").alias("game_status"), *flag_aggs)
    )
    return count_by_key(
        per_game.selectExpr(status, *flags), ["status", *flags], "games"
    )
