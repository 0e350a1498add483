"""The data lake: a root directory for all tables, models and streaming checkpoints written by the jobs."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.times import format_month, trunc_month
from roomtide.session import apply_defaults, create_work_dir
from roomtide.sources.files import Folder
from roomtide.sources.table import Table

PARTITION_COLUMNS = {
    "readings": ("sensor_type", "month"),
    "quarantine": ("replayable",),
    "system_metrics": ("month",),
    "window_metrics": ("month",),
    "aggregated_metrics": ("month",),
    "unified_readings": ("refused", "month"),
    "daily_rollup": ("day",),
    "consumed_messages": ("month",),
    "message_outcomes": ("month",),
    "point_outcomes": ("month",),
    "database_outcomes": ("month",),
    "distinct_readings": ("month",),
    "points": ("month",),
}
FILE_FORMATS = {"point_lines": "text"}


class Lake:
    """A catalog of named tables under ``root``, which defaults to a new shared work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = apply_defaults(spark)
        self.folder = Folder(spark, root or create_work_dir(spark, "lake"))
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            layout = PARTITION_COLUMNS.get(name, ()), FILE_FORMATS.get(name, "parquet")
            self._tables[name] = Table(self.spark, self.folder / name, *layout)
        return self._tables[name]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and read it back."""
        self[name].replace(df)
        return self[name].read()


class JobRun:
    """A job run, numbered from 1. The next run reuses ``number`` unless this one ends with ``has_worked`` set."""

    def __init__(self, lake: Lake, job_name: str, has_worked: bool = False):
        self._runs = Folder(lake.spark, lake.folder / f"runs/{job_name}")
        self.number = next(
            number for number in count(1) if not self._runs.exists(str(number))
        )
        self.has_worked = has_worked

    def end(self) -> None:
        if self.has_worked:
            self._runs.write_text(str(self.number), "")
            self.number, self.has_worked = self.number + 1, False


def with_month(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the ``month`` partition column (``YYYY-MM``), derived from ``time_col``."""
    return df.withColumn("month", format_month(trunc_month(time_col)))
