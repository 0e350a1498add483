"""Shared plan defaults and helpers for opening the input dataset and output lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.dataset import Dataset, read_lake_table
from roomtide.sources.lake import Lake

# Plans never read the system clock, which keeps reports reproducible. Pass ``as_of`` to override the report time.
REPORT_TIME = datetime(2025, 2, 28, 18, 30, tzinfo=UTC)
# Default sensor for single-sensor reports.
REPORT_SENSOR = "temp_sensor_1000"


def init_job_context(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> tuple[Dataset, Lake]:
    """Return a job's input dataset and output lake, using a new shared work directory if ``lake_dir`` is unset."""
    data = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    return data, data.lake if lake.folder.path == data.lake.folder.path else lake


def get_current_registry(data: Dataset, lake: Lake) -> DataFrame:
    """Return the lake's sensor registry if it exists, falling back to the input dataset's registry."""
    return (
        read_lake_table(lake, "sensors")
        if lake["sensors"].exists()
        else data["sensors"]
    )
