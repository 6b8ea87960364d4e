"""Compare two snapshots of a table by value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import quote
from starmart.operators.keys import KeySet
from starmart.storage.scratch import checkpoint

# Each task shuffles at most this many digests, regardless of how many rows it reads.
DIGEST_BUCKETS = 2**12


def compare_as_multisets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with each snapshot's row count and its number of rows unmatched in the other.

    The comparison covers all columns, is null-safe and counts duplicates. An eager first pass hashes the rows into
    buckets and computes a digest per bucket and snapshot: the row count and the sums of two 64-bit row hashes.
    Buckets with matching digests are treated as equal. Only the remaining rows are shuffled for an exact comparison.
    """
    columns = [quote(name) for name in first.columns]
    hash_args = _hash_inputs(first)
    tagged = (
        first.withColumn("_sign", F.lit(1))
        .unionByName(second.withColumn("_sign", F.lit(-1)))
        .selectExpr(
            "*",
            f"xxhash64(1, {hash_args}) AS _hash1",
            f"xxhash64(2, {hash_args}) AS _hash2",
        )
        .withColumn("_bucket", F.pmod("_hash1", F.lit(DIGEST_BUCKETS)))
    )
    # Sum the high and low 32 bits of each hash separately to avoid overflow.
    halves = [
        half
        for name in ("_hash1", "_hash2")
        for half in (f"shiftright({name}, 32)", f"({name} & {2**32 - 1})")
    ]
    mismatch_condition = " OR ".join(
        f"sum(_sign * {term}) != 0" for term in ["1", *halves]
    )
    buckets = checkpoint(
        tagged.groupBy("_bucket").agg(
            F.expr("count_if(_sign > 0) AS _first"),
            F.expr("count_if(_sign < 0) AS _second"),
            F.expr(f"{mismatch_condition} AS _differs"),
        )
    )
    candidates = KeySet(buckets.filter("_differs").select("_bucket")).select_from(
        tagged
    )
    count_diffs = (
        candidates.groupBy(*columns)
        .agg(F.expr("sum(_sign) AS _surplus"))
        .select("_surplus")
    )
    return buckets.unionByName(count_diffs, allowMissingColumns=True).selectExpr(
        "coalesce(sum(_first), 0) AS rows_in_first",
        "coalesce(sum(_second), 0) AS rows_in_second",
        "coalesce(sum(greatest(_surplus, 0)), 0) AS only_in_first",
        "coalesce(sum(greatest(-_surplus, 0)), 0) AS only_in_second",
    )


def _hash_inputs(df: DataFrame) -> str:
    """Return the SQL arguments for a row hash: each column's value and null flag.

    Spark's hash functions skip nulls, even inside nested values, so those are serialised to JSON.
    """
    inputs = []
    for name, dtype in df.dtypes:
        column = quote(name)
        is_nested = dtype.startswith(("array", "struct", "map"))
        inputs += [f"to_json({column})" if is_nested else column, f"isnull({column})"]
    return ", ".join(inputs)


def compare_by_key(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key that was `added`, `removed` or `changed` between two snapshots with unique keys.

    The result contains the key, `change`, the differing column names in `changed_columns` (null unless changed),
    and the compared values in the structs `before` and `after`.
    """
    joined = before.select(*key, F.struct(*value_columns).alias("before")).join(
        after.select(*key, F.struct(*value_columns).alias("after")), list(key), "full"
    )
    diff_exprs = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')" for name in value_columns
    )
    return joined.filter("NOT (before <=> after)").selectExpr(
        *key,
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END change",
        f"IF(before IS NULL OR after IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "before",
        "after",
    )


def label_upserted(
    after: DataFrame, before: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a `change` column (`updated`, `new` or `kept`) to the result of upserting `batch`."""
    return (
        after.join(before.selectExpr(*key, "true AS _stored"), list(key), "left")
        .join(batch.selectExpr(*key, "true AS _incoming"), list(key), "left")
        .selectExpr(
            *after.columns,
            "CASE WHEN _incoming IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'new' END AS change",
        )
    )
