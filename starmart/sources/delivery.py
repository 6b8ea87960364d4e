"""Access to deliveries: batches of feeds that arrive and are loaded together."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.reshape import union_by_name
from starmart.sources.feeds import FEEDS

# Each feed is stored in the landing folder as `<feed>_<delivery>.parquet`, either a file or a folder.
FIRST_DELIVERY = "feed"
NEXT_DELIVERY = "update"
JSON_EXPORT = "json"


def landing_path(folder: str, feed: str, delivery: str = FIRST_DELIVERY) -> str:
    """Return the path of a feed in the landing folder for the given delivery."""
    return f"{folder}/{feed}_{delivery}.parquet"


class Delivery(Mapping[str, DataFrame]):
    """Maps feed names (`players`, `schedule`, `boxscore`, `pbp`) to lazily loaded, typed DataFrames.

    Args:
        paths: The file or folder path of each feed. Any subset of the four feeds is allowed.
        strict_types: Fail on a value that cannot be cast, instead of reading it as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        *,
        strict_types: bool = False,
    ):
        if unknown := sorted(set(paths) - set(FEEDS)):
            raise ValueError(
                f"Unknown feeds: {', '.join(unknown)}. The feeds are: {', '.join(FEEDS)}"
            )
        self.spark = spark
        self.paths = dict(paths)
        self.strict_types = strict_types
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def landed(
        cls,
        spark: SparkSession,
        folder: str,
        delivery: str = FIRST_DELIVERY,
        feeds: Iterable[str] = FEEDS,
    ) -> "Delivery":
        """Create an instance for the named delivery in a landing folder."""
        return cls(
            spark, {feed: landing_path(folder, feed, delivery) for feed in feeds}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self.paths[name]
            self._opened[name] = FEEDS[name].read(
                self.spark, path, strict_types=self.strict_types
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.paths

    def __iter__(self) -> Iterator[str]:
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)


def count_feed_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per feed with its total row count and the number of rows with a null ID."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS feed",
            "count(*) AS row_count",
            f"count_if({FEEDS[name].id_column} IS NULL) AS rows_without_id",
        )
        for name, df in feeds.items()
    )
