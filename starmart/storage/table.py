"""A versioned Parquet table with atomic append, overwrite and upsert.

Plain Parquet has no DELETE, and overwriting a directory in place loses the table if the job fails. Data
files are therefore immutable, and a small JSON manifest lists the files in each version:

    <table>/data/<write id>/*.parquet
    <table>/versions/0000000007.json

Rows are range-partitioned by a cluster column, and the manifest records each file's value ranges.
Key lookups and replacements use these ranges to skip unrelated files, however much history the table holds.

A change writes its data files first and its manifest last. Until then readers see the previous version,
and files orphaned by a failed run are never referenced. Nothing is deleted, so a DataFrame stays
valid after later changes. A table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.conform import conform
from starmart.operators.keys import KeySet, plan_broadcast_groups
from starmart.operators.reshape import union_by_name
from starmart.schema import TableSpec, create_local_df
from starmart.storage.files import (
    PARQUET_SUFFIX,
    FileSystem,
    create_per_file_reader,
    read_parquet_files,
)
from starmart.storage.layout import with_range_partition_id
from starmart.storage.scratch import checkpoint

SMALL_FILE_BYTES = 16 * 2**20
MIN_FILES_PER_GROUP = 4
# The lowest values in new files are recorded individually, up to this many per change. Late-arriving rows have
# low ids and would otherwise widen their file's min/max range to cover all later history.
LISTED_VALUES = 128

# Maps each file to the (min, max) pairs that cover its cluster column values.
ColumnRanges = Mapping[str, Sequence[Sequence]]


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer modifies a table between planning a change and committing it."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. `progress` holds the id of the last micro-batch committed by each streaming writer."""

    number: int = 0
    files: Sequence[str] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    spans: ColumnRanges = field(default_factory=dict)


@dataclass(frozen=True)
class Batch:
    """Data files staged in a table's directory but not yet committed to a version."""

    files: Sequence[str] = ()
    rows: int = 0


@dataclass(frozen=True)
class Change:
    """A planned commit: the files of the version after `base`, all of which are already written."""

    base: Version
    files: Sequence[str]
    inserted: Batch = Batch()
    removed_rows: int = 0
    spans: ColumnRanges = field(default_factory=dict)


class StoredTable:
    """A versioned table defined by `spec` and stored in its own directory under `root`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._fs = FileSystem(spark, root)
        self.path = self._fs.qualify(f"{root}/{spec.name}")
        self._last_seen: int | None = None

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default. A table that was never created is at version 0."""
        if number is None:
            number = self._latest_number()
        return (
            Version(**json.loads(self._fs.read_text(self._version_path(number))))
            if number
            else Version()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read `version`, or the latest by default, with the declared schema."""
        return self.scan((version or self.version()).files)

    def scan(self, files: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the given data files. Paths are relative to the table, so it can be relocated."""
        schema = schema or self.spec.schema
        if not files:
            return create_local_df(self.spark, [], schema)
        return read_parquet_files(
            self.spark.read.schema(schema), (f"{self.path}/{file}" for file in files)
        )

    def find(self, key_set: KeySet) -> DataFrame:
        """Return the stored rows that match `key_set`."""
        return key_set.select_from(self.scan(self.files_with(key_set, self.version())))

    def files_with(self, key_set: KeySet, snapshot: Version | Change) -> list[str]:
        """Prune the files of `snapshot` to those that may match `key_set`, without opening any of them."""
        column = self.spec.cluster_column
        if key_set.keys.columns[0] != column or not snapshot.spans:
            return list(snapshot.files)
        min_key, max_key = key_set.span
        spans = chain.from_iterable(snapshot.spans.values())
        lower_bounds = sorted(
            {
                low
                for low, high in spans
                if min_key is not None and low <= max_key and min_key <= high
            }
        )
        if not lower_bounds:
            return []
        # The smallest lookup key at or above a range's lower bound is enough to tell whether the range contains any.
        bucketed_df = with_range_partition_id(
            key_set.keys.select(column).dropna(), column, lower_bounds, "_cell"
        )
        probe_keys = sorted(
            bucket_min
            for _, bucket_min in bucketed_df.groupBy("_cell")
            .agg(F.min(column))
            .collect()
        )

        def contains_key(low, high) -> bool:
            index = bisect_left(probe_keys, low)
            return index < len(probe_keys) and probe_keys[index] <= high

        return [
            file
            for file in snapshot.files
            if any(contains_key(*span) for span in snapshot.spans[file])
        ]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.publish(self.plan_append(Batch()))

    def append(self, df: DataFrame, *, arrange: bool = True) -> Change:
        """Append rows without checking for duplicate keys."""
        return self.publish(self.plan_append(self.write(df, arrange=arrange)))

    def insert_new(self, df: DataFrame) -> Change:
        """Insert the rows whose key is not already in the table. `df` must be unique by key."""
        batch = self.write(df)
        incoming_keys_df = self.scan(batch.files).select(*self.spec.key)
        existing_keys_df = self.find(KeySet(incoming_keys_df)).select(*self.spec.key)
        return self.publish(
            self.plan_append(self.without(batch, KeySet(existing_keys_df)))
        )

    def upsert(self, df: DataFrame, scope: KeySet | None = None) -> Change:
        """Upsert rows, replacing existing rows that match their keys or `scope`. `df` must be unique by key."""
        return self.publish(self.plan_upsert(self.write(df), scope))

    def overwrite(self, df: DataFrame) -> Change:
        """Replace all stored rows."""
        return self.publish(self.plan_overwrite(self.write(df)))

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> Change:
        """Compact the small files produced by frequent commits, without changing the data."""
        base = self.version()
        small_files = {
            file
            for file in base.files
            if self._fs.size(f"{self.path}/{file}") < small_file_bytes
        }
        if len(small_files) < 2:
            return Change(base, base.files)
        compacted_batch = self.write(self.scan(sorted(small_files)))
        large_files = [file for file in base.files if file not in small_files]
        return self.publish(self._change(base, [*large_files, *compacted_batch.files]))

    def unused_files(self, keep_versions: int = 1) -> list[str]:
        """List the data files not referenced by the latest `keep_versions` versions, for a retention job to delete.

        The result includes uncommitted files, so call this only while no writer is active.
        """
        latest = self.version().number
        retained_versions = range(latest, max(latest - max(keep_versions, 1), 0), -1)
        referenced_files = {
            file for number in retained_versions for file in self.version(number).files
        }
        # The same directory can have several URI forms, so compare table-relative paths only.
        paths = self._fs.walk(f"{self.path}/data", PARQUET_SUFFIX)
        return [
            path
            for path in paths
            if path[path.rindex("/data/") + 1 :] not in referenced_files
        ]

    def new_folder(self) -> str:
        """Return a unique directory path for new data files, relative to the table."""
        return f"data/{uuid.uuid4().hex}"

    def files_in(self, directory: str) -> list[str]:
        """List the data files in one of the table's directories."""
        return [
            f"{directory}/{name}"
            for name in self._fs.file_names(f"{self.path}/{directory}", PARQUET_SUFFIX)
        ]

    def write(self, df: DataFrame, *, arrange: bool = True) -> Batch:
        """Write `df` to new data files without committing them. Columns are resolved by name.

        Args:
            arrange: Range-partition and sort the rows into evenly sized files in the table's layout. Disable
                this for data that already has that layout, or that is only ever read by full scans.
        """
        df = conform(df, self.spec.schema, strict=True)
        if arrange:
            partition_cols = dict.fromkeys(
                [self.spec.cluster_column, *self.spec.file_order]
            )
            df = df.repartitionByRange(*partition_cols).sortWithinPartitions(
                *self.spec.file_order
            )
        directory = self.new_folder()
        observation = Observation()
        df.observe(observation, F.expr("count(*) AS rows")).write.parquet(
            f"{self.path}/{directory}"
        )
        row_count = observation.get["rows"]
        return Batch(self.files_in(directory), row_count) if row_count else Batch()

    def without(self, batch: Batch, *delete_keys: KeySet) -> Batch:
        """Return `batch` without the rows matching `delete_keys`. Skips the rewrite if all key sets are empty."""
        delete_keys = tuple(keys for keys in delete_keys if keys.size)
        if not delete_keys or not batch.files:
            return batch
        if all(keys.is_broadcast for keys in delete_keys):
            return self._rewrite(batch.files, delete_keys)
        return self._rewrite_in_groups(batch.files, delete_keys)

    def plan_append(self, batch: Batch) -> Change:
        """Plan a change that appends `batch` to the table."""
        base = self.version()
        return self._change(base, [*base.files, *batch.files], batch)

    def plan_overwrite(self, batch: Batch) -> Change:
        """Plan a change that overwrites the table with `batch`."""
        base = self.version()
        return self._change(
            base, batch.files, batch, self.read(base).count() if base.files else 0
        )

    def plan_upsert(self, batch: Batch, scope: KeySet | None = None) -> Change:
        """Plan a change that inserts `batch` and deletes the existing rows it replaces.

        Args:
            scope: Values of the first key column whose existing rows are all deleted, even without a replacement.
        """
        return self.plan_replace(
            batch, *(self._claims(batch, scope) if self.version().files else ())
        )

    def plan_replace(self, batch: Batch, *delete_keys: KeySet) -> Change:
        """Plan a change that inserts `batch` and deletes rows matching `delete_keys`; no row may match two key sets.

        Scans the key columns of the candidate files and rewrites only the files with matches,
        so a batch of new keys rewrites nothing.
        """
        base = self.version()
        candidate_files = {
            keys: self.files_with(keys, base)
            for keys in delete_keys
            if base.files and keys.size
        }
        matched_dfs = [
            keys.select_from(
                self.scan(files).select(*keys.keys.columns, "_metadata.file_name")
            )
            for keys, files in candidate_files.items()
            if files
        ]
        match_counts = (
            dict(union_by_name(matched_dfs).groupBy("file_name").count().collect())
            if matched_dfs
            else {}
        )
        touched_files = [file for file in base.files if basename(file) in match_counts]
        untouched_files = [
            file for file in base.files if basename(file) not in match_counts
        ]
        rewritten_batch = self.without(Batch(touched_files), *candidate_files)
        files = [*untouched_files, *rewritten_batch.files, *batch.files]
        return self._change(base, files, batch, sum(match_counts.values()))

    def publish(
        self, change: Change, progress: tuple[str, int] | None = None
    ) -> Change:
        """Commit a change atomically. A no-op change to an existing table creates no new version.

        Args:
            progress: A streaming writer's name and batch id, used to commit a replayed batch only once.
        """
        base = change.base
        if progress and base.progress.get(progress[0], -1) >= progress[1]:
            return Change(base, base.files)
        if base.number and list(change.files) == list(base.files):
            return change
        new_progress = dict([progress]) if progress else {}
        version = Version(
            base.number + 1,
            change.files,
            {**base.progress, **new_progress},
            change.spans,
        )
        try:
            self._fs.create_text(
                self._version_path(version.number), json.dumps(vars(version))
            )
        except FileExistsError as error:
            message = f"{self.spec.name} has changed since version {base.number}; plan the change again"
            raise ConcurrentChangeError(message) from error
        return change

    def _rewrite(self, files: Sequence[str], delete_keys: Sequence[KeySet]) -> Batch:
        """Rewrite files without `delete_keys`. Broadcast keys preserve each file's range and order with no shuffle."""
        reader = create_per_file_reader(self.spark).schema(self.spec.schema)
        # Start from an empty scan so the job runs in the table's session rather than the reader's clone.
        df = self.scan([]).union(
            read_parquet_files(reader, (f"{self.path}/{file}" for file in files))
        )
        for keys in delete_keys:
            df = keys.remove_from(df)
        return self.write(
            df, arrange=not all(keys.is_broadcast for keys in delete_keys)
        )

    def _rewrite_in_groups(
        self, files: Sequence[str], delete_keys: Sequence[KeySet]
    ) -> Batch:
        """Handle key sets too large to broadcast: join only the key columns, then rewrite each file group with its keys.

        Falls back to a regular join if a few files fill a broadcast, as the keys then match a large share of the rows.
        """
        matched_dfs = [
            checkpoint(
                keys.select_from(
                    self.scan(files).select(*keys.keys.columns, "_metadata.file_name")
                ).distinct()
            )
            for keys in delete_keys
        ]
        match_counts = dict(
            union_by_name(matched_dfs).groupBy("file_name").count().collect()
        )
        groups = plan_broadcast_groups(
            {file: match_counts.get(basename(file), 0) for file in files}
        )
        if len(groups) > max(1, len(files) // MIN_FILES_PER_GROUP):
            return self._rewrite(files, delete_keys)
        batches = []
        for group in groups:
            in_group = F.col("file_name").isin([basename(file) for file in group])
            batches.append(
                self._rewrite(
                    group,
                    [
                        KeySet(df.filter(in_group).drop("file_name"))
                        for df in matched_dfs
                    ],
                )
            )
        return Batch(
            [file for batch in batches for file in batch.files],
            sum(batch.rows for batch in batches),
        )

    def _claims(self, batch: Batch, scope: KeySet | None) -> list[KeySet]:
        """Return the disjoint key sets that an upsert deletes: `scope`, and the batch's keys outside it."""
        keys_df = self.scan(batch.files).select(*self.spec.key)
        # Checkpoint because each key set is read several times, and finding the few out-of-scope keys is a full scan.
        return (
            [scope, KeySet(checkpoint(scope.remove_from(keys_df)))]
            if scope
            else [KeySet(keys_df)]
        )

    def _change(
        self,
        base: Version,
        files: Sequence[str],
        inserted: Batch = Batch(),
        removed_rows: int = 0,
    ) -> Change:
        """Build a change with value ranges for every file. A single file needs none, as there is nothing to prune."""
        if len(files) < 2:
            return Change(base, files, inserted, removed_rows)
        new_spans = self._measure([file for file in files if file not in base.spans])
        spans = {
            file: base.spans.get(file) or new_spans.get(basename(file), [])
            for file in files
        }
        return Change(base, files, inserted, removed_rows, spans)

    def _measure(self, files: Sequence[str]) -> ColumnRanges:
        """Scan the cluster column and return its value ranges by file name."""
        if not files:
            return {}
        df = self.scan(files).selectExpr(
            "_metadata.file_name", f"{self.spec.cluster_column} AS value"
        )
        per_file_df = (
            df.dropna()
            .distinct()
            .groupBy("file_name")
            .agg(F.expr("sort_array(collect_list(value)) held"))
        )
        point_count = f"least({LISTED_VALUES // len(files)}, size(held) - 1)"
        point_ranges = (
            f"transform(slice(held, 1, {point_count}), value -> array(value, value))"
        )
        remaining_range = f"array(held[{point_count}], element_at(held, -1))"
        return dict(
            per_file_df.selectExpr(
                "file_name", f"array_append({point_ranges}, {remaining_range})"
            ).collect()
        )

    def _latest_number(self) -> int:
        """Return the latest version number. Numbers are consecutive, so the fast-growing directory is listed once."""
        if self._last_seen is None:
            names = self._fs.file_names(f"{self.path}/versions", ".json")
            self._last_seen = int(names[-1].removesuffix(".json")) if names else 0
        number = self._last_seen
        while self._fs.exists(self._version_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"
