"""Primary key and NOT NULL constraint checks that run before any data is written."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.model.tables import TABLES
from starmart.operators.conform import conform
from starmart.operators.keys import any_null, count_by_key
from starmart.operators.reshape import union_by_name
from starmart.schema import TableSpec
from starmart.session import run_concurrently


class DeliveryRejected(ValueError):
    """A strict load failed validation and made no changes. `findings` has one row of counts per table."""

    def __init__(self, findings: Mapping[str, Row]):
        violations = []
        for name, counts in findings.items():
            if counts.missing_value_rows:
                violations.append(
                    f"{name}: {counts.missing_value_rows} rows lack {', '.join(counts.null_columns)}"
                )
            if counts.repeated_keys:
                violations.append(
                    f"{name}: {counts.repeated_keys} keys ({', '.join(TABLES[name].key)}) repeat"
                )
        super().__init__("\n  ".join(["The delivery was rejected:", *violations]))
        self.findings = findings


def inspect_tables(tables: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Return `offered_rows`, `missing_value_rows`, `repeated_keys` and `null_columns` for each table."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: _count_violations(tables[name], TABLES[name]).first(),
        tables,
    )


def enforce_constraints(tables: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Raise `DeliveryRejected` if any table has a duplicate key or a null in a required column."""
    findings = inspect_tables(tables)
    if any(
        counts.missing_value_rows or counts.repeated_keys
        for counts in findings.values()
    ):
        raise DeliveryRejected(findings)
    return findings


def missing_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count per table and required column, scanning each table once."""

    def count_nulls(name: str) -> DataFrame:
        required = TABLES[name].required
        null_counts_sql = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in required
        )
        totals_df = tables[name].selectExpr(
            "count(*) AS checked_rows", f"map({null_counts_sql}) AS nulls"
        )
        return totals_df.selectExpr(
            f"'{name}' table_name", "*", "explode(nulls) AS (column_name, null_rows)"
        )

    return union_by_name(map(count_nulls, tables)).selectExpr(
        "table_name",
        "column_name",
        "checked_rows",
        "null_rows",
        "null_rows = 0 AS passed",
    )


def find_key_conflicts(
    batch_df: DataFrame, retained_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys in `batch_df` that are duplicated within it or already exist in `retained_df`.

    Keys containing a null are skipped because the missing value check reports them.
    """
    batch_counts_df = count_by_key(batch_df.filter(~any_null(key)), key, "batch_rows")
    stored_keys_df = (
        retained_df.select(*key).distinct().withColumn("_stored", F.lit(True))
    )
    return (
        batch_counts_df.join(stored_keys_df, list(key), "left")
        .selectExpr(*key, "batch_rows", "_stored IS NOT NULL AS clashes_with_stored")
        .filter("batch_rows > 1 OR clashes_with_stored")
    )


def _count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count constraint violations, tracking null columns in a bitmask to keep shuffled rows small."""
    column_bits = {name: 1 << position for position, name in enumerate(spec.required)}
    null_mask_sql = " + ".join(
        f"IF({name} IS NULL, {bit}L, 0L)" for name, bit in column_bits.items()
    )
    per_key_df = (
        conform(df, spec.schema)
        .selectExpr(*spec.key, f"{null_mask_sql} AS null_bits")
        .groupBy(*spec.key)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(null_bits != 0) AS incomplete"),
            F.expr("bit_or(null_bits) AS null_bits"),
        )
    )
    names_sql = ", ".join(
        f"IF((bit_or(null_bits) & {bit}) != 0, '{name}', NULL)"
        for name, bit in column_bits.items()
    )
    return per_key_df.agg(
        F.expr("coalesce(sum(copies), 0) AS offered_rows"),
        F.expr("coalesce(sum(incomplete), 0) AS missing_value_rows"),
        F.count_if((F.col("copies") > 1) & ~any_null(spec.key)).alias("repeated_keys"),
        F.expr(f"array_compact(array({names_sql})) AS null_columns"),
    )
