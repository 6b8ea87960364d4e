"""Data profiling for large feeds, using HyperLogLog sketches where exact counts would need a wide shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starmart.functions.convert import convert, quote
from starmart.operators.keys import KeySet
from starmart.schema import (
    BIGINT,
    BINARY,
    STRING,
    TableSpec,
    create_local_df,
    record,
    get_field_types,
)
from starmart.storage.table import StoredTable

# 2**14 registers give a standard error of about 0.8%, in at most 16 KB.
SKETCH_BITS = 14

ACTION_SKETCHES = TableSpec(
    "action_sketches",
    record(
        delivery=STRING,
        team_id=BIGINT,
        delivered_rows=BIGINT,
        games=BINARY,
        players=BINARY,
        actions=BINARY,
    ),
    key=("delivery", "team_id"),
)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's missing count, min, max and approximate distinct count in a single pass.

    NaN counts as missing. For non-numeric columns, min and max refer to string length.
    """
    map_entries = []
    for name, data_type in get_field_types(rows.schema).items():
        value = convert(quote(name), data_type, data_type)
        value_or_length = (
            value if isinstance(data_type, NumericType) else f"length(string({value}))"
        )
        metrics_sql = f"""struct(
            count(*) AS row_count,
            count(*) - count({value}) AS missing_count,
            double(min({value_or_length})) AS min_value,
            double(max({value_or_length})) AS max_value,
            hll_sketch_estimate({_sketch_sql(value)}) AS approx_distinct)"""
        map_entries += [F.lit(name), F.expr(metrics_sql)]
    profiles = rows.agg(F.create_map(*map_entries).alias("profiles"))
    return profiles.selectExpr("explode(profiles) AS (column_name, found)").select(
        "column_name", "found.*"
    )


def store_action_sketches(
    sketch_table: StoredTable, delivery: str, actions: DataFrame
) -> None:
    """Upsert per-team sketches of a delivery's actions, replacing any stored under the same delivery name."""
    per_team = (
        actions.filter("team_id IS NOT NULL")
        .groupBy(F.lit(delivery).alias("delivery"), "team_id")
        .agg(
            F.expr("count(*) AS delivered_rows"),
            F.expr(f"{_sketch_sql('game_id')} AS games"),
            F.expr(f"{_sketch_sql('nullif(player_id, 0)')} AS players"),
            F.expr(f"{_sketch_sql('game_id', 'action_number')} AS actions"),
        )
    )
    delivery_key = create_local_df(
        actions.sparkSession, [[delivery]], record(delivery=STRING)
    )
    sketch_table.upsert(per_team, scope=KeySet(delivery_key))


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games, players and actions across deliveries, per team and overall (null `team_id`)."""
    agg_exprs = [
        F.expr("coalesce(sum(delivered_rows), 0) AS delivered_rows"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
            for name in ("games", "players", "actions")
        ),
    ]
    per_team = sketches.groupBy("team_id").agg(*agg_exprs)
    return per_team.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def _sketch_sql(*exprs: str) -> str:
    """Build the SQL aggregate for an HLL sketch over `exprs`.

    Values are hashed first because the sketch rejects doubles and composite keys, and ignores empty strings.
    """
    all_non_null = " AND ".join(f"{expr} IS NOT NULL" for expr in exprs)
    return f"hll_sketch_agg(IF({all_non_null}, xxhash64({', '.join(exprs)}), NULL), {SKETCH_BITS})"
