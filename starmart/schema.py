"""Type aliases and helpers for declaring feed and table schemas."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field name to data type."""
    return {column.name: column.dataType for column in schema}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimiser knows its size and no task is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A stored table's schema, constraints and file layout.

    Attributes:
        key: The primary key, if there is one.
        cluster_by: The column used to range-partition rows into files. Defaults to the first key column.
        optional: The nullable columns; all others are required.
        parents: Maps each foreign key column to the table it references.
        sort_by: The sort order within each file, which lets scans skip row groups. Defaults to the key.
        indexes: Secondary indexes, used when the table is published to a database.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    indexes: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def cluster_column(self) -> str:
        return self.cluster_by or self.key[0]

    @property
    def file_order(self) -> tuple[str, ...]:
        return self.sort_by or self.key

    def extended(self, name: str, **columns: DataType) -> "TableSpec":
        """Return a copy of this spec with a new name, extra columns, and all non-key columns nullable."""
        schema = record(**get_field_types(self.schema), **columns)
        return replace(
            self,
            name=name,
            schema=schema,
            optional=tuple(set(schema.names) - set(self.key)),
        )
