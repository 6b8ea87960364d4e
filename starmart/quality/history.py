"""Per-load history of data quality results, and alerts for failed checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.quality.checks import ERROR
from starmart.quality.report import REPORT
from starmart.schema import INT, STRING, TableSpec, record, get_field_types
from starmart.warehouse.store import Warehouse

HISTORY = TableSpec(
    "quality_history",
    record(load_no=INT, **get_field_types(REPORT)),
    key=("load_no", "check_no"),
)
ALERTS = TableSpec(
    "quality_alerts",
    record(load_no=INT, check_no=INT, check_name=STRING, message=STRING),
    key=("load_no", "check_no"),
)


class QualityHistory:
    """A warehouse's stored quality reports, with one alert record per failed check per load."""

    def __init__(self, warehouse: Warehouse):
        self.results = warehouse.table(HISTORY)
        self.alerts = warehouse.table(ALERTS)

    def record(self, load_no: int, report: DataFrame) -> None:
        """Store a load's report. Results and alerts already recorded for the load are left unchanged."""
        self.results.insert_new(report.withColumn("load_no", F.lit(load_no)))
        self.alerts.insert_new(self.results.read().filter(F.col("severity") == ERROR))

    def trend(self) -> DataFrame:
        """Return violation counts per check and load, with the `change` since the previous load."""
        previous_count = F.lag("violation_count").over(
            Window.partitionBy("check_no").orderBy("load_no")
        )
        return self.results.read().select(
            "load_no",
            "check_no",
            "violation_count",
            (F.col("violation_count") - previous_count).alias("change"),
            "severity",
            (F.col("severity") == ERROR).alias("alert"),
        )
