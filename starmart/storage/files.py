"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

PARQUET_SUFFIX = ".parquet"

# Path lists are passed between Python and the JVM as one delimited string, to avoid a Py4J call per path.
_SEPARATOR = "\0"


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would expand as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet_files(reader: DataFrameReader, paths: Iterable[str]) -> DataFrame:
    """Read any number of Parquet files, without glob expansion of their paths."""
    spark = reader._spark
    string_utils = getattr(
        spark.sparkContext._jvm, "org.apache.commons.lang3.StringUtils"
    )
    java_paths = string_utils.split(
        _SEPARATOR.join(map(literal_path, paths)), _SEPARATOR
    )
    return DataFrame(reader._jreader.parquet(java_paths), spark)


def create_per_file_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader that never packs two files into one partition. The config is set on a cloned session."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return cloned_session.read


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def qualify(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def file_names(self, directory: str, suffix: str) -> list[str]:
        """Return the sorted names of the files directly in `directory`, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        entries = self._paths_of(self._fs.listStatus(self._path(directory)))
        names = set(map(basename, entries)) - self.folder_names(directory, suffix)
        return sorted(
            name
            for name in names
            if name.endswith(suffix) and not name.startswith(("_", "."))
        )

    def folder_names(self, directory: str, suffix: str = "") -> set[str]:
        """Return the names of the non-empty immediate subdirectories of `directory`."""
        statuses = self._fs.globStatus(
            self._path(f"{literal_path(directory)}/*{suffix}/*")
        )
        return {basename(dirname(path)) for path in self._paths_of(statuses)}

    def _paths_of(self, statuses) -> list[str]:
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        return joined_paths.split(_SEPARATOR) if joined_paths else []

    def walk(self, directory: str, suffix: str) -> list[str]:
        """List the files under `directory` recursively and return their sorted full paths."""
        if not self.exists(directory):
            return []
        entries = self._fs.listFiles(self._path(directory), True)
        paths = []
        while entries.hasNext():
            paths.append(entries.next().getPath().toString())
        return sorted(path for path in paths if path.endswith(suffix))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in `parent` that is deleted when the application exits."""
        temp_dir = self._fs.makeQualified(
            self._path(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        )
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
