"""Plans for monitoring data quality, ingest performance, service health and offline sensors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs.reporting import record_health
from roomtide.operators import (
    health,
    layout,
    performance,
    quality,
    registry,
    validation,
)
from roomtide.operators.performance import FRAME_BATCHES
from roomtide.plans.context import REPORT_TIME, get_current_registry, init_job_context
from roomtide.session import materialize
from roomtide.sources.dataset import Dataset
from roomtide.sources.table import Load


def monitoring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    lake_dir: str | None = None
) -> DataFrame:
    """Append a report on ingest performance, data quality and partitions to the monitoring table, and log it.

    The report has one row per metric, so successive reports form a time series. Performance metrics come from the
    most recently logged run.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    partitions = layout.describe_partitions(layout.monthly_counts(data.readings()))
    report = materialize(
        health.health_report(
            data["batch_log"], _get_quality_counts(data), partitions, as_of
        )
    )
    record_health(report, lake)
    return report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and invalid raw reading counts and error rates per sensor type.

    Rates are per 100 valid readings and can exceed 100; ``reject_share`` is relative to all readings received.
    """
    return quality.quality_report(_get_quality_counts(Dataset(spark, data_dir)))


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    lake_dir: str | None = None
) -> DataFrame:
    """Append each collected batch's size, stored reading count and error count to a log table, and return the table.

    If given, ``delivery`` acts as an idempotency key, so reruns do not log the same delivery twice.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    batches = quality.batch_metrics(
        validation.screen(data["raw_readings"], get_current_registry(data, lake))
    )
    lake["collected_batches"].append(batches, Load(delivery) if delivery else None)
    return lake["collected_batches"].read()


def performance_summary(
    spark: SparkSession, data_dir: str, *, frame: int = FRAME_BATCHES
) -> DataFrame:
    """Summarise the performance of each ingest run over its last ``frame`` batches (100 by default).

    ``readings_per_second`` is based on the run's total uptime, and ``recent_per_second`` on the time spanned by those
    batches.
    """
    return performance.performance_summary(Dataset(spark, data_dir)["batch_log"], frame)


def rolling_performance(
    spark: SparkSession, data_dir: str, *, frame: int = FRAME_BATCHES
) -> DataFrame:
    """Compute performance metrics after each batch over a rolling window of ``frame`` batches (100 by default).

    Use this to identify when a run began to slow down or fail.
    """
    return performance.rolling_performance(Dataset(spark, data_dir)["batch_log"], frame)


def cumulative_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of stored readings and the overall throughput after each batch of a run."""
    return performance.cumulative_throughput(Dataset(spark, data_dir)["batch_log"])


def hourly_ingest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingest latency, throughput and error rate across all runs."""
    return performance.hourly_performance(Dataset(spark, data_dir)["batch_log"])


def system_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency, CPU, memory, disk and network metrics per service component.

    The 95th percentile is exact, and samples without a finite value are excluded.
    """
    return health.system_overview(Dataset(spark, data_dir)["system_metrics"])


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay and the number of readings that miss the latency target or their window.

    Use this to tune streaming watermarks and to decide whether a backfill is needed.
    """
    return health.arrival_delays(Dataset(spark, data_dir).readings())


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with forward clock skew, which puts readings in the wrong windows and masks newer values."""
    return health.fast_clocks(Dataset(spark, data_dir).readings())


def silent_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    silence: timedelta = registry.OFFLINE_THRESHOLD
) -> DataFrame:
    """Find sensors that are registered as active but have stopped reporting or have never reported.

    Uses the readings directly because the registry's ``last_reading`` may be stale.
    """
    data = Dataset(spark, data_dir)
    return registry.find_silent_sensors(
        data["sensors"], data.readings(), as_of, silence
    )


def _get_quality_counts(data: Dataset) -> DataFrame:
    """Return the quality counts from the monitored ingest stream if present, or compute them from raw readings."""
    if "ingest_quality" in data:
        return data.lake["ingest_quality"].read()
    return quality.quality_counts(validation.validate(data["raw_readings"]))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's typical reporting interval and use it to estimate the number of missing readings."""
    return health.completeness(Dataset(spark, data_dir).readings())
