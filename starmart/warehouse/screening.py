"""Row-level validation that splits a table's incoming rows into accepted and quarantined rows.

Rows with a null in a required column are quarantined. The rest are deduplicated by key: the first row in
feed order is accepted and the others, including exact duplicates, are quarantined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starmart.model.lineage import get_source_order_columns
from starmart.model.tables import ARENAS, DIMENSIONS
from starmart.operators.conform import conform
from starmart.operators.keys import any_null, count_by_key
from starmart.operators.skew import split_mode
from starmart.schema import BIGINT, TableSpec, record, get_field_types
from starmart.storage.layout import KeyRanges, with_range_partition_id
from starmart.storage.table import Batch, StoredTable

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
DUPLICATE_KEY = "repeated_key"
QUARANTINE_REASONS = (MISSING_VALUE, DUPLICATE_KEY)
VERDICTS = (ACCEPTED, *QUARANTINE_REASONS)

_DEFAULT_BUCKET = -1


@dataclass(frozen=True)
class StagedRows:
    """A table's incoming rows, written to its folder and partitioned by verdict, but not yet published.

    `checksum` is independent of row order and file layout.
    """

    table: StoredTable
    accepted: Batch = Batch()
    missing_value: Batch = Batch()
    repeated_key: Batch = Batch()
    checksum: int | None = None

    @property
    def rejected_rows(self) -> int:
        return self.missing_value.rows + self.repeated_key.rows

    def quarantine_records(
        self, load_id: str, reasons: Sequence[str] = QUARANTINE_REASONS
    ) -> DataFrame:
        """Return the rows rejected for `reasons` in the quarantine schema. Such rows must exist."""
        spec = self.table.spec
        files = [file for reason in reasons for file in getattr(self, reason).files]
        missing_columns_sql = ", ".join(
            f"IF({name} IS NULL, '{name}', NULL)" for name in spec.required
        )
        return self.table.scan(
            files, record(**get_field_types(spec.schema) | {"feed_row": BIGINT})
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(load_id).alias("load_id"),
            F.when(any_null(spec.required), MISSING_VALUE)
            .otherwise(DUPLICATE_KEY)
            .alias("reason"),
            F.expr(f"array_compact(array({missing_columns_sql})) AS missing_columns"),
            "feed_row",
            F.expr(f"to_json(struct({', '.join(spec.columns)})) AS row"),
        )


def validate_rows(
    df: DataFrame, spec: TableSpec, keys_df: DataFrame | None = None
) -> DataFrame:
    """Conform rows to `spec` and add a `verdict` column. The result is clustered like the stored table.

    Without source order columns, rows are ranked by their values to keep the result deterministic.

    Args:
        keys_df: A single column distributed like the cluster column, but cheaper to read.
    """
    order_by = get_source_order_columns(df) or spec.columns
    lineage_columns = [name for name in order_by if name not in spec.columns]
    df = conform(df, spec.schema, keep=lineage_columns).withColumn(
        "_incomplete", any_null(spec.required)
    )
    ranked_df = _rank(
        df,
        spec,
        order_by,
        df.select(spec.cluster_column) if keys_df is None else keys_df,
    )
    verdict_sql = f"IF(_incomplete, '{MISSING_VALUE}', IF(_first, '{ACCEPTED}', '{DUPLICATE_KEY}')) AS verdict"
    return ranked_df.selectExpr(*spec.columns, *lineage_columns, verdict_sql)


def stage_rows(
    df: DataFrame, table: StoredTable, keys_df: DataFrame | None = None
) -> StagedRows:
    """Validate and write rows in one pass. The accepted files can be published without a rewrite."""
    folder = table.new_folder()
    observation = Observation()
    # Exclude arena ids from the checksum: they are surrogate keys that depend on earlier loads.
    checksum_columns = [name for name in table.spec.columns if name not in ARENAS.key]
    count_exprs = [
        F.expr(f"count_if(verdict = '{verdict}') AS {verdict}") for verdict in VERDICTS
    ]
    (
        validate_rows(df, table.spec, keys_df)
        .observe(
            observation,
            *count_exprs,
            F.try_sum(F.hash(*checksum_columns)).alias("checksum"),
        )
        .sortWithinPartitions("verdict", *table.spec.file_order)
        .write.partitionBy("verdict")
        .parquet(f"{table.path}/{folder}")
    )
    metrics = observation.get
    verdicts = [verdict for verdict in VERDICTS if metrics[verdict]]
    batches = {
        name: Batch(table.files_in(f"{folder}/verdict={name}"), metrics[name])
        for name in verdicts
    }
    return StagedRows(table, **batches, checksum=metrics["checksum"])


def summarise_quarantine(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows by table, reason and missing column.

    A row with several missing values is counted once for each of those columns.
    """
    exploded_df = quarantine_df.withColumn(
        "column_name", F.explode_outer("missing_columns")
    )
    return count_by_key(
        exploded_df, ["table_name", "reason", "column_name"], "quarantined_rows"
    )


def _rank(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Flag each key's `_first` row. Only skewed keys need multiple shuffles, unless splitting is forced."""
    mode = split_mode(df.sparkSession)
    if mode == "always":
        return _rank_two_phase(df, spec, order_by)
    if spec.name in DIMENSIONS:
        partitioned_df = df.repartitionByRange(spec.cluster_column).withColumn(
            "_lane", F.lit(_DEFAULT_BUCKET)
        )
        return partitioned_df.withColumn("_first", _is_first_in_bucket(spec, order_by))
    ranges = KeyRanges.sample(keys_df)
    if mode == "never" or not ranges.heavy:
        return _rank_single_shuffle(df, spec, order_by, ranges.boundaries)
    is_skewed = F.col(spec.cluster_column).isin(ranges.heavy)
    non_skewed_df = _rank_single_shuffle(
        df.filter(~is_skewed.eqNullSafe(True)), spec, order_by, ranges.boundaries
    )
    return non_skewed_df.unionByName(
        _rank_two_phase(df.filter(is_skewed), spec, order_by)
    )


def _rank_single_shuffle(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str], boundaries: Sequence
) -> DataFrame:
    """Rank rows with one shuffle that both co-locates equal keys and range-partitions them for writing.

    Rows with a null in their key need no deduplication, so they stay distributed to avoid skew.
    """
    bucket_id = F.when(any_null(spec.key), F.spark_partition_id()).otherwise(
        F.col("_lane")
    )
    bucketed_df = with_range_partition_id(
        df, spec.cluster_column, boundaries, "_lane"
    ).withColumn("_lane", bucket_id)
    return bucketed_df.repartitionById(len(boundaries) + 1, "_lane").withColumn(
        "_first", _is_first_in_bucket(spec, order_by)
    )


def _rank_two_phase(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Find the first row per key in each input partition, then rank only those candidates globally.

    A skewed key stays split by input partition, including for the write.
    """
    local_df = df.selectExpr("*", "spark_partition_id() AS _origin").selectExpr(
        "*", "_origin AS _lane"
    )
    local_df = local_df.withColumn("_won_heat", _is_first_in_bucket(spec, order_by))
    global_df = local_df.withColumn(
        "_lane", F.expr(f"IF(_won_heat, {_DEFAULT_BUCKET}, _origin)")
    )
    ranked_df = global_df.withColumn(
        "_first", F.col("_won_heat") & _is_first_in_bucket(spec, order_by)
    )
    return ranked_df.repartitionByRange(spec.cluster_column, "_origin").drop(
        "_origin", "_won_heat"
    )


def _is_first_in_bucket(spec: TableSpec, order_by: Sequence[str]) -> Column:
    """Return whether a row ranks first for its key within its bucket (`_lane`)."""
    window = Window.partitionBy(*spec.key, "_lane").orderBy("_incomplete", *order_by)
    return F.row_number().over(window) == 1
