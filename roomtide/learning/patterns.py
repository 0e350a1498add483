"""Mine sequential patterns that recur across rooms, such as "motion starts, then humidity rises".

Readings are converted to events, and sequences are extended one event at a time while they meet the minimum support.
An event has at most one successor of each event type, so each iteration is linear in the remaining sequences.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true, union_all
from roomtide.functions.kinds import in_valid_range, numeric_value, map_by_kind
from roomtide.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from roomtide.model import KINDS, Kinds, SensorKind
from roomtide.operators.locations import with_known_location
from roomtide.operators.selection import drop_null_sensor_ids
from roomtide.operators.series import build_sensor_series
from roomtide.session import materialize

# Consecutive readings count as a change if they differ by at least this fraction of the valid range within this time.
CHANGE_THRESHOLD = 0.08
MAX_STEP_TIME = HOUR
# Default maximum time between consecutive events in a sequence.
DEFAULT_MAX_GAP = 15 * MINUTE


def detect_room_events(
    readings: DataFrame,
    sensors: DataFrame,
    debounce_interval: timedelta,
    kinds: Kinds = KINDS,
) -> DataFrame:
    """Detect change events per room, returning the type as ``event`` and the start time in microseconds as ``at``.

    Repeats of a change within ``debounce_interval`` are merged into one event, regardless of which sensors report them.
    """
    delta = F.col("value") - F.col("previous_value")

    def classify_change(kind: SensorKind) -> Column:
        threshold = (
            CHANGE_THRESHOLD * (kind.valid_range[1] - kind.valid_range[0])
            if kind.numeric
            else 1
        )
        up, down = ("rises", "falls") if kind.numeric else ("starts", "stops")
        return F.when(delta >= threshold, f"{kind.name}_{up}").when(
            delta <= -threshold, f"{kind.name}_{down}"
        )

    changes_df = (
        build_sensor_series(
            drop_null_sensor_ids(readings)
            .filter(_is_measurement(kinds))
            .withColumn("value", numeric_value())
        )
        .with_previous(previous_at="timestamp", previous_value="value")
        .filter(
            micros_between("previous_at", "timestamp").between(
                1, to_micros(MAX_STEP_TIME)
            )
        )
        .select(
            "sensor_id", "timestamp", map_by_kind(classify_change, kinds).alias("event")
        )
        .dropna(subset="event")
    )
    event_micros = F.unix_micros("timestamp")
    gap_micros = F.col("at") - F.lag("until").over(
        Window.partitionBy("location", "event").orderBy("at")
    )
    return (
        with_known_location(changes_df, sensors)
        .groupBy("location", "event", period_index("timestamp", debounce_interval))
        .agg(F.min(event_micros).alias("at"), F.max(event_micros).alias("until"))
        .withColumn("continues", is_true(gap_micros <= to_micros(debounce_interval)))
        .filter(~F.col("continues"))
        .select("location", "event", "at")
    )


def mine_sequence_rules(
    events: DataFrame, max_gap: timedelta, min_occurrences: int, min_rooms: int
) -> DataFrame:
    """Mine rules "``condition`` is followed by ``outcome``", with at most ``max_gap`` between consecutive events.

    A rule must occur at least ``min_occurrences`` times across at least ``min_rooms`` rooms; it then becomes the
    condition of longer rules. ``confidence`` is the fraction of the condition's occurrences followed by the outcome.
    ``lift`` divides that by the outcome's base rate after any event, so above 1 the condition is predictive.
    """
    lookahead_window = (
        Window.partitionBy("location").orderBy("at").rangeBetween(1, to_micros(max_gap))
    )
    successor = F.struct(
        F.col("event").alias("outcome"), F.col("at").alias("outcome_at")
    )
    events = materialize(
        events.withColumn(
            "successors", F.collect_list(successor).over(lookahead_window)
        )
    )
    transitions_df = events.select("location", "event", "at", F.inline("successors"))
    base_rates_df = transitions_df.groupBy("outcome").agg(
        (F.count("*") / max(events.count(), 1)).alias("base_rate")
    )

    rule_keys = ["condition", "outcome"]
    extended_condition = F.concat_ws(" > ", "condition", "outcome").alias("condition")
    totals_df = events.groupBy(F.col("event").alias("condition")).agg(
        F.count("*").alias("total")
    )
    sequences_df = transitions_df.withColumn("condition", F.col("event"))
    rules_by_level = []
    support_aggs = F.count("*").alias("occurrences"), F.count_distinct(
        "location"
    ).alias("rooms")
    is_frequent = (F.col("occurrences") >= min_occurrences) & (
        F.col("rooms") >= min_rooms
    )
    while True:
        rules_by_level.append(
            materialize(
                sequences_df.groupBy(rule_keys)
                .agg(*support_aggs)
                .filter(is_frequent)
                .join(totals_df, "condition")
            )
        )
        if rules_by_level[-1].isEmpty():
            break
        totals_df = rules_by_level[-1].select(
            extended_condition, F.col("occurrences").alias("total")
        )
        prefixes_df = sequences_df.join(
            rules_by_level[-1], rule_keys, "left_semi"
        ).select(extended_condition, "location", "outcome", "outcome_at")
        sequences_df = materialize(
            prefixes_df.toDF("condition", *transitions_df.columns[:3]).join(
                transitions_df, transitions_df.columns[:3]
            )
        )

    confidence = F.col("occurrences") / F.col("total")
    metric_cols = confidence.alias("confidence"), (
        confidence / F.col("base_rate")
    ).alias("lift")
    rules_df = (
        union_all(rules_by_level)
        .join(base_rates_df, "outcome")
        .select(*rule_keys, "occurrences", "rooms", *metric_cols)
    )
    return rules_df.orderBy(F.desc("lift"), *rule_keys)


def discover_patterns(
    readings: DataFrame,
    sensors: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    min_occurrences: int = 5,
    min_rooms: int = 2,
) -> DataFrame:
    return mine_sequence_rules(
        detect_room_events(readings, sensors, max_gap),
        max_gap,
        min_occurrences,
        min_rooms,
    )


def _is_measurement(kinds: Kinds) -> Column:
    """Check that a value is not an error code, i.e. not outside the valid range by more than that range's width."""

    def widen_valid_range(kind: SensorKind) -> SensorKind:
        low, high = kind.valid_range
        return replace(kind, valid_range=(2 * low - high, 2 * high - low))

    return in_valid_range(
        kinds=[widen_valid_range(kind) if kind.numeric else kind for kind in kinds]
    )
