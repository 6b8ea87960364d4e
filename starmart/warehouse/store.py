"""Warehouse storage: the ten star schema tables and the quarantine table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from starmart.model.tables import TABLES
from starmart.schema import BIGINT, STRING, TableSpec, record
from starmart.storage.scratch import new_scratch_path
from starmart.storage.table import StoredTable

# Rejected rows. `row` is the transformed row as JSON, and `feed_row` is its position in the feed.
QUARANTINE = TableSpec(
    "quarantine",
    record(
        table_name=STRING,
        load_id=STRING,
        reason=STRING,
        missing_columns=ArrayType(STRING),
        feed_row=BIGINT,
        row=STRING,
    ),
    cluster_by="load_id",
    sort_by=("table_name", "feed_row"),
)


class Warehouse(Mapping[str, DataFrame]):
    """A warehouse stored under `path`. `warehouse[name]` returns a table's current rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {name: self.table(spec) for name, spec in TABLES.items()}
        self.quarantine = self.table(QUARANTINE)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space, deleted on application exit."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for `spec` in the warehouse folder. It need not be part of the star schema."""
        return StoredTable(self.spark, self.path, spec)

    def exists(self, *extra_specs: TableSpec) -> bool:
        """Return whether any star schema table, or any table in `extra_specs`, has been created."""
        return any(
            self.table(spec).version().number
            for spec in [*TABLES.values(), *extra_specs]
        )

    def create_tables(self) -> None:
        """Create any missing star schema tables, leaving existing ones unchanged."""
        for table in self.tables.values():
            table.create()

    def snapshot(self) -> dict[str, DataFrame]:
        """Return a snapshot of all star schema tables. Later loads do not affect these DataFrames."""
        return dict(self)

    def register_views(self, *extra_specs: TableSpec) -> None:
        """Register the star schema tables and any `extra_specs` as temp views under their table names."""
        for spec in [*TABLES.values(), *extra_specs]:
            self.table(spec).read().createOrReplaceTempView(spec.name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)
