"""Streaming alerts for sustained threshold breaches.

Each job appends to ``alerts/<rule>`` the sample at which the rule starts ``firing`` and the sample at which it is
``resolved``. State between batches consists of the last ``grace`` of samples, plus at most two per open episode.

An episode depends on the order of all samples for its key, so a per-key state function would send a hot key through a
single task. Each batch is instead processed as a static DataFrame. It writes its alerts first, then saves the pending
samples to ``pending/<rule>``. A batch replayed between the two writes therefore sees the same input.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true, is_finite
from roomtide.functions.times import shift_timestamp
from roomtide.model import TEMPERATURE
from roomtide.operators.alerts import (
    HIGH_TEMPERATURE_RULE,
    LATENCY_METRIC,
    SYSTEM_LATENCY_RULE,
    SustainedRule,
)
from roomtide.operators.series import SlicedSeries
from roomtide.schemas import READING_ORDER
from roomtide.session import cached
from roomtide.sources.lake import Lake
from roomtide.sources.table import Load
from roomtide.streaming.clock import (
    GRACE_PERIOD,
    end_of_feed_timestamp,
    is_on_time,
    arrival_time,
)
from roomtide.streaming.runner import Stream, StreamingJob


def sustained_heat_job(
    readings: DataFrame,
    lake: Lake,
    rule: SustainedRule = HIGH_TEMPERATURE_RULE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Alert on sustained high temperature per sensor."""
    is_monitored = (F.col("sensor_type") == TEMPERATURE.name) & F.col(
        "sensor_id"
    ).isNotNull()
    return _build_sustained_alert_job(
        readings, is_monitored, "sensor_id", F.lit("arrival"), lake, rule, grace
    )


def latency_job(
    probes: DataFrame,
    lake: Lake,
    rule: SustainedRule = SYSTEM_LATENCY_RULE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Alert on sustained high latency per component.

    Probes have no arrival time, so each component's watermark follows its own probe timestamps, and a fast clock on
    one component does not affect the others. A component's probes must be no more than ``grace`` out of order.
    """
    samples = probes.withColumns(
        {"value": F.col("metric_value"), "created_at": F.col("timestamp")}
    )
    is_monitored = (F.col("metric_name") == LATENCY_METRIC) & is_finite("value")
    return _build_sustained_alert_job(
        samples, is_monitored, "component", F.col("component"), lake, rule, grace
    )


def _build_sustained_alert_job(
    samples: DataFrame,
    is_monitored: Column,
    key: str,
    watermark_key: Column,
    lake: Lake,
    rule: SustainedRule,
    grace: timedelta,
) -> StreamingJob:
    """Build a job that evaluates ``rule`` per ``key``, tracking a separate watermark per ``watermark_key``.

    A sample's position in its series is final once the latest arrival for its ``watermark_key`` is more than ``grace``
    past its timestamp. The end-of-feed marker finalizes all samples.
    """
    alerts_table = lake[f"alerts/{rule.name}"]
    state_table = lake[f"pending/{rule.name}"]
    is_breach = F.col("value") > rule.limit

    def write_batch(batch: DataFrame, load_id: Load) -> None:
        new_rows = batch.filter(is_monitored & is_on_time(grace))
        new_rows = new_rows.select(
            key, *READING_ORDER, "value", F.lit(False).alias("logged")
        )
        max_arrivals = batch.groupBy(watermark_key.alias("clock")).agg(
            F.max(arrival_time()).alias("now")
        )
        saved_arrivals = lake.publish(f"pending/{rule.name}_clocks", max_arrivals)
        is_end_of_feed = not saved_arrivals.filter(
            F.col("now") == end_of_feed_timestamp()
        ).isEmpty()
        df = (
            state_table.create(new_rows.schema)
            .read()
            .unionByName(new_rows)
            .withColumn("clock", watermark_key)
        )
        df = df.join(saved_arrivals, "clock", "left")
        is_final = F.lit(is_end_of_feed) | is_true(
            shift_timestamp("timestamp", grace) < F.col("now")
        )
        series = SlicedSeries(
            df.filter(is_final).select(new_rows.columns), [key], READING_ORDER
        )
        episode_samples = series.with_previous(follows_breach=is_breach).filter(
            is_breach | F.col("follows_breach")
        )
        with cached(episode_samples), cached(
            _find_episodes(episode_samples, key, rule)
        ) as episodes:
            alerts_table.append(_get_state_changes(episodes, key), load_id)
            pending_rows = df.filter(~is_final).select(new_rows.columns)
            state_table.replace(
                pending_rows.unionByName(_get_open_episode_samples(episodes, key)),
                load=load_id,
            )

    return StreamingJob(Stream(rule.name, samples, lake, write_batch))


def _find_episodes(
    episode_samples: DataFrame, key: str, rule: SustainedRule
) -> DataFrame:
    """Return one row per episode with its ``opening``, ``firing`` and ``closing`` samples.

    ``firing`` is null unless the breach lasted for the rule's duration. ``closing`` is the first sample after the
    breach, or null while the episode is open.
    """
    sample = F.struct(*READING_ORDER, "value", "logged")
    is_breach = F.col("value") > rule.limit
    is_episode_start = is_breach & ~is_true(F.col("follows_breach"))
    is_sustained = F.col("timestamp") >= shift_timestamp(
        "opening.timestamp", rule.duration
    )
    return (
        SlicedSeries(episode_samples, [key], READING_ORDER)
        .with_last_known("opening", F.when(is_episode_start, sample))
        .groupBy(key, "opening")
        .agg(
            F.min(F.when(is_breach & is_sustained, sample)).alias("firing"),
            F.min(F.when(~is_breach, sample)).alias("closing"),
        )
    )


def _get_state_changes(episodes: DataFrame, key: str) -> DataFrame:
    samples_by_state = F.create_map(
        F.lit("firing"), F.col("firing"), F.lit("resolved"), F.col("closing")
    )
    return (
        episodes.filter(F.col("firing").isNotNull())
        .select(key, "opening", F.explode(samples_by_state).alias("state", "sample"))
        .filter(~F.col("sample.logged"))
        .select(
            "sample.id",
            key,
            "state",
            F.col("opening.timestamp").alias("started_at"),
            "sample.timestamp",
            "sample.value",
        )
    )


def _get_open_episode_samples(episodes: DataFrame, key: str) -> DataFrame:
    """Return each open episode's opening and firing samples, which are enough to resume it in the next batch."""
    samples = F.array_distinct(F.array_compact(F.array("opening", "firing")))
    open_episodes = episodes.filter(F.col("closing").isNull())
    return open_episodes.select(key, F.inline(samples)).withColumn(
        "logged", F.lit(True)
    )
