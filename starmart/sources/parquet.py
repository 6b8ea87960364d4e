"""Reader for a Parquet file, or a folder of Parquet files whose schemas may differ."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reshape import union_by_name
from starmart.schema import BIGINT, STRING, create_local_df, record
from starmart.storage.files import PARQUET_SUFFIX, FileSystem, read_parquet_files

# `_metadata.file_name` is URL-encoded except for plus signs, so escape those before decoding.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Size of the range reserved for each file when assigning non-contiguous row positions.
POSITIONS_PER_FILE = 2**36


class ParquetSource:
    """A Parquet file, or the `*.parquet` files directly inside a folder, sorted by name.

    Raises:
        FileNotFoundError: The path does not exist.
        ValueError: The path is a folder without Parquet files.
    """

    def __init__(self, spark: SparkSession, path: str):
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(f"There is no file or folder at {path}")
        self.spark = spark
        if fs.is_folder(path):
            self.folder = fs.qualify(path)
            self.names = fs.file_names(path, PARQUET_SUFFIX)
            self._is_flat_folder = not fs.folder_names(path)
        else:
            self.folder, _, file_name = fs.qualify(path).rpartition("/")
            self.names = [file_name]
            self._is_flat_folder = False
        if not self.names:
            raise ValueError(f"The folder {path} holds no *{PARQUET_SUFFIX} files")

    def read(
        self, prepare_scan: Callable[[DataFrame], DataFrame] = lambda scan: scan
    ) -> DataFrame:
        """Read all files, matching columns by name and filling missing columns with null.

        Files with conflicting column types cannot share a scan. They are grouped by schema, and
        `prepare_scan` is applied to each group's scan before the results are unioned.
        """
        return union_by_name(prepare_scan(scan) for scan in self._scans())

    def with_position(self, scan: DataFrame, column: str) -> DataFrame:
        """Add a position column to a scan of this source, ordered by file name and then row index.

        Positions are not contiguous across files, which avoids an extra pass over the data.
        """
        offsets = {
            file: index * POSITIONS_PER_FILE for index, file in enumerate(self.names)
        }
        return self._position(_with_file_position(scan), offsets, column).drop(
            "file_name", "row_in_file"
        )

    def read_numbered(self) -> DataFrame:
        """Read all rows, adding `file_name`, `row_in_file` and a contiguous `source_position`.

        Both `row_in_file` and `source_position` are zero-based.
        """
        df = self.read(_with_file_position)
        row_counts = dict(df.groupBy("file_name").count().collect())
        offsets = accumulate(
            (row_counts.get(file, 0) for file in self.names), initial=0
        )
        return self._position(df, dict(zip(self.names, offsets)), "source_position")

    def _position(
        self, df: DataFrame, offsets: dict[str, int], column: str
    ) -> DataFrame:
        if len(offsets) == 1:
            return df.withColumn(column, F.col("row_in_file"))
        offsets_df = create_local_df(
            self.spark, offsets.items(), record(file_name=STRING, _file_start=BIGINT)
        )
        return (
            df.join(offsets_df, "file_name", "left")
            .withColumn(column, F.expr("_file_start + row_in_file"))
            .drop("_file_start")
        )

    def _scans(self) -> list[DataFrame]:
        paths = [f"{self.folder}/{name}" for name in self.names]
        try:
            # Listing a folder is much faster than looking up each file, but Spark would also read subfolders.
            return [
                self._scan(
                    [self.folder] if self._is_flat_folder else paths, merge_schemas=True
                )
            ]
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        return [
            self._scan(group, merge_schemas=False)
            for group in _group_by_schema(self.spark, paths)
        ]

    def _scan(self, paths: list[str], *, merge_schemas: bool) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", merge_schemas)
        if self._is_flat_folder:
            reader = reader.option("pathGlobFilter", f"*{PARQUET_SUFFIX}")
        return read_parquet_files(reader, paths)


def _with_file_position(scan: DataFrame) -> DataFrame:
    return scan.selectExpr(
        "*", f"{FILE_NAME} AS file_name", "_metadata.row_index AS row_in_file"
    )


def _group_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group file paths by schema, reading only the Parquet footers on the executors."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        import re
        from urllib.parse import quote

        import pyarrow.parquet as pq

        def hash_schema(path: str) -> str:
            schema = pq.read_schema(re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@")))
            columns = sorted(f"{column.name}: {column.type}" for column in schema)
            return hashlib.sha256("\n".join(columns).encode()).hexdigest()

        for batch in batches:
            fingerprints = [hash_schema(path) for path in batch["path"].to_pylist()]
            yield batch.append_column(
                "fingerprint", pa.array(fingerprints, pa.string())
            )

    paths_df = create_local_df(spark, ([path] for path in paths), record(path=STRING))
    groups: dict[str, list[str]] = {}
    for path, fingerprint in sorted(
        paths_df.mapInArrow(
            add_fingerprints, "path string, fingerprint string"
        ).collect()
    ):
        groups.setdefault(fingerprint, []).append(path)
    return list(groups.values())
