"""Threshold alerts on individual readings and on sustained breaches."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import first_match, is_true
from roomtide.functions.kinds import map_by_kind, limits_by_kind
from roomtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    seconds_between,
    shift_timestamp,
    trunc_week,
)
from roomtide.model import CLIMATE, Kinds
from roomtide.operators.health import finite_probes
from roomtide.operators.locations import with_known_location
from roomtide.operators.runs import find_runs
from roomtide.operators.selection import drop_null_sensor_ids
from roomtide.operators.series import SlicedSeries, build_sensor_series
from roomtide.schemas import READING_ORDER, SERIES_KEY
from roomtide.session import MAX_BROADCAST_ROWS, get_num_salts


@dataclass(frozen=True)
class SustainedRule:
    """Alert rule that fires once values have stayed strictly above ``limit`` for ``duration``."""

    name: str
    limit: float
    duration: timedelta


HIGH_TEMPERATURE_RULE = SustainedRule("high_temperature", limit=30, duration=5 * MINUTE)
SYSTEM_LATENCY_RULE = SustainedRule("system_latency", limit=1, duration=2 * MINUTE)
LATENCY_METRIC = "latency_seconds"


def is_below_limit(kinds: Kinds = CLIMATE) -> Column:
    return map_by_kind(lambda kind: F.col("value") < kind.alert_limits[0], kinds)


def is_above_limit(kinds: Kinds = CLIMATE) -> Column:
    return map_by_kind(lambda kind: F.col("value") > kind.alert_limits[1], kinds)


def threshold_alerts(readings: DataFrame, kinds: Kinds = CLIMATE) -> DataFrame:
    """Return readings strictly outside the alert limits, with the threshold each one breached."""
    is_low = is_below_limit(kinds)
    low, high = limits_by_kind(lambda kind: kind.alert_limits, kinds)
    return readings.filter(is_low | is_above_limit(kinds)).select(
        "sensor_type",
        "id",
        "sensor_id",
        "timestamp",
        "value",
        F.concat("sensor_type", F.when(is_low, "_low").otherwise("_high")).alias(
            "alert"
        ),
        F.when(is_low, low).otherwise(high).alias("threshold"),
    )


def top_alert_locations(
    readings: DataFrame, sensors: DataFrame, top_n: int = 10, kinds: Kinds = CLIMATE
) -> DataFrame:
    """Return the ``top_n`` locations by alert count for each sensor type and week."""
    sensor_counts = readings.groupBy(*SERIES_KEY, trunc_week().alias("week")).agg(
        F.count_if(is_below_limit(kinds) | is_above_limit(kinds)).alias("alert_count"),
        F.count("*").alias("reading_count"),
    )
    rank_window = Window.partitionBy("sensor_type", "week").orderBy(
        F.desc("alert_count"), "location"
    )
    return (
        with_known_location(sensor_counts, sensors)
        .groupBy("sensor_type", "week", "location")
        .agg(*[F.sum(name).alias(name) for name in ("alert_count", "reading_count")])
        .filter(F.col("alert_count") > 0)
        .select(
            "sensor_type",
            "week",
            F.row_number().over(rank_window).alias("position"),
            "location",
            "alert_count",
            "reading_count",
            stats.percentage("alert_count", "reading_count").alias("alert_rate"),
        )
        .filter(F.col("position") <= top_n)
    )


def sustained_episodes(samples: DataFrame, rule: SustainedRule) -> DataFrame:
    """Find runs of consecutive samples above the rule's limit for at least its duration. Time gaps do not end a run.

    ``samples`` has the columns ``subject``, ``timestamp``, ``id`` and ``value``.
    """
    episodes = find_runs(
        SlicedSeries(samples, ["subject"], READING_ORDER),
        lambda df: df.filter(F.col("value") > rule.limit),
        keep=micros_between("started_at", "ended_at") >= to_micros(rule.duration),
    )
    return episodes.select(
        F.lit(rule.name).alias("rule_name"),
        "subject",
        "started_at",
        "ended_at",
        F.col("row_count").alias("sample_count"),
        F.col("max_value").cast("double").alias("peak_value"),
    )


def builtin_rule_alerts(
    temperatures: DataFrame, system_metrics: DataFrame
) -> DataFrame:
    """Return episodes of sustained high temperature per sensor and sustained high latency per component."""
    temp_samples = drop_null_sensor_ids(temperatures).select(
        F.col("sensor_id").alias("subject"), *READING_ORDER, "value"
    )
    latency_samples = (
        finite_probes(system_metrics)
        .filter(F.col("metric_name") == LATENCY_METRIC)
        .select(
            F.col("component").alias("subject"),
            *READING_ORDER,
            F.col("metric_value").alias("value")
        )
    )
    return sustained_episodes(temp_samples, HIGH_TEMPERATURE_RULE).unionByName(
        sustained_episodes(latency_samples, SYSTEM_LATENCY_RULE)
    )


def validate_rules(rules: DataFrame, kinds: Kinds = CLIMATE) -> DataFrame:
    """Add a ``problem`` column with each user-defined rule's validation error, or null if the rule is valid."""
    validation_error = first_match(
        [
            (
                ~is_true(F.col("sensor_type").isin([kind.name for kind in kinds])),
                "no readings of this sensor type",
            ),
            (~is_true(F.col("comparator").isin(">", "<")), "comparator is not > or <"),
            (F.col("threshold").isNull(), "no threshold"),
            (F.col("duration_seconds").isNull(), "no duration"),
        ]
    )
    return rules.withColumn("problem", validation_error)


def rule_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return alert episodes for every valid rule. Readings are sorted once, before the join with the rules."""
    valid_rules = validate_rules(rules).filter(F.col("problem").isNull())
    if valid_rules.count() <= MAX_BROADCAST_ROWS.of(rules.sparkSession):
        num_salts, valid_rules = 1, F.broadcast(
            valid_rules.withColumn("_salt", F.lit(0))
        )
    else:
        num_salts = get_num_salts(rules.sparkSession)
        valid_rules = valid_rules.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
    salt = F.pmod(F.hash("id"), F.lit(num_salts))
    is_upper_limit = F.col("comparator") == ">"
    is_breach = F.when(is_upper_limit, F.col("value") > F.col("threshold")).otherwise(
        F.col("value") < F.col("threshold")
    )
    episodes = find_runs(
        build_sensor_series(readings),
        lambda df: df.withColumn("_salt", salt)
        .join(valid_rules, ["sensor_type", "_salt"])
        .filter(is_breach),
        keep=seconds_between("started_at", "ended_at") >= F.col("duration_seconds"),
        by=["rule_id", "rule_name", "comparator", "duration_seconds"],
    )
    return episodes.select(
        "rule_id",
        "first_id",
        "rule_name",
        "sensor_id",
        "started_at",
        "ended_at",
        F.col("row_count").alias("reading_count"),
        F.when(is_upper_limit, F.col("max_value"))
        .otherwise(F.col("min_value"))
        .alias("worst_value"),
    )


def time_outside_limits(
    readings: DataFrame, max_hold: timedelta = HOUR, kinds: Kinds = CLIMATE
) -> DataFrame:
    """Compute the time above and below the alert limits, and the time-weighted mean, per sensor and day.

    Each value is carried forward until the sensor's next reading, for at most ``max_hold``. Time weighting is
    needed because sensors report more frequently during an event.
    """
    with_next_timestamp = build_sensor_series(readings).with_following(
        next_at="timestamp"
    )
    intervals = with_next_timestamp.withColumn(
        "until", F.least("next_at", shift_timestamp("timestamp", max_hold))
    )
    day_numbers = F.sequence(period_index("timestamp", DAY), period_index("until", DAY))
    day_start_us = F.col("day_number") * to_micros(DAY)
    duration_us = F.least(
        F.unix_micros("until"), day_start_us + to_micros(DAY)
    ) - F.greatest(F.unix_micros("timestamp"), day_start_us)

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held_us")).otherwise(0))

    return (
        intervals.withColumn("day_number", F.explode(day_numbers))
        .withColumn("held_us", duration_us)
        .filter(F.col("held_us") > 0)
        .groupBy(
            *SERIES_KEY,
            F.date_from_unix_date(F.col("day_number").cast("int")).alias("day")
        )
        .agg(
            F.sum("held_us").alias("covered_us"),
            sum_duration_if(is_above_limit(kinds)).alias("above_us"),
            sum_duration_if(is_below_limit(kinds)).alias("below_us"),
            stats.mean(
                F.sum(stats.to_cents() * F.col("held_us")), F.sum("held_us")
            ).alias("time_weighted_avg"),
        )
    )
