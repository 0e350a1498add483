"""Test the unsupervised plans against brute-force implementations and synthetic data with known patterns."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from roomtide import HUMIDITY, MOTION, TEMPERATURE, Dataset
from roomtide.functions.times import HOUR, MINUTE
from roomtide.learning import patterns, profiles, room_anomalies
from roomtide.operators.rooms import aggregate_room_hours
from roomtide.plans import models, sql
from tests import planted
from tests.builders import after_noon, make_df, readings, make_registry, values
from tests.comparison import assert_same_rows, query_duckdb

ROOM_READINGS_SQL = f"""
    SELECT sensor_type, sensor_id, location, timestamp, level,
           CASE sensor_type WHEN 'temperature' THEN value BETWEEN 15 AND 30
                            WHEN 'humidity' THEN value BETWEEN 30 AND 70 ELSE true END AS plausible,
           CASE sensor_type WHEN 'temperature' THEN value BETWEEN 0 AND 45
                            WHEN 'humidity' THEN value BETWEEN -10 AND 110 ELSE true END AS measured
    FROM ({sql.load_statement("all_readings")}) JOIN ({sql.load_statement("rooms")}) USING (sensor_id)
    ORDER BY sensor_type, sensor_id, timestamp, id
"""


def test_sensors_are_clustered_by_known_daily_cycle(spark, planted_dir):
    clusters = dict(
        values(
            models.daily_profile_clusters(spark, planted_dir), "sensor_id", "cluster"
        )
    )
    hour_cluster_pairs = {
        (planted.warmest_hour(room), clusters.pop(f"t{room}")) for room in planted.ROOMS
    }
    assert sorted(cluster for _, cluster in hour_cluster_pairs) == [0, 1, 2, 3]
    assert not clusters


def test_daily_profile_clusters_are_compact_and_deterministic(spark, fleet_dir, lake):
    temperature_df = Dataset(spark, fleet_dir).readings(TEMPERATURE)
    clustered_df = profiles.cluster_profiles(temperature_df, lake)
    profile_vectors = np.array(
        values(profiles.build_daily_profiles(temperature_df), "profile", by="sensor_id")
    )
    clusters = np.array(values(clustered_df, "cluster", by="sensor_id"))
    centroids = np.array(
        [
            profile_vectors[clusters == cluster].mean(axis=0)
            for cluster in range(clusters.max() + 1)
        ]
    )
    distances = np.linalg.norm(profile_vectors[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        values(lake["profile_centres"].read(), "centre", by="cluster"),
        centroids,
        atol=1e-9,
    )
    assert values(clustered_df, "distance", by="sensor_id") == pytest.approx(
        distances.min(axis=1)
    )
    assert (
        np.sum(distances.min(axis=1) ** 2)
        <= np.sum((profile_vectors - profile_vectors.mean(axis=0)) ** 2) / 2
    )
    assert_same_rows(
        profiles.cluster_profiles(temperature_df.repartition(7), lake), clustered_df
    )


def test_single_profile_forms_its_own_cluster(lake):
    readings_df = readings(
        [
            (sensor, after_noon(hours=hour), 20 + hour % 3)
            for sensor in "ab"
            for hour in range(24)
        ][:-1]
    )
    assert values(profiles.cluster_profiles(readings_df, lake)) == [
        ("a", 24, 0, pytest.approx(0))
    ]


def test_room_hour_that_breaks_signal_correlation_scores_highest(lake):
    rng, hourly_rows = Random(3), []
    for hour in range(24 * 20):
        deviation = rng.gauss(0, 1)
        hourly_rows.append(
            (
                "hall",
                after_noon(hours=hour),
                21 + deviation,
                50 + 4 * deviation + rng.gauss(0, 0.3),
                None,
            )
        )
    # Each value is normal on its own, but temperature and humidity are positively correlated in this room.
    outlier = ("hall", after_noon(days=30), 22.5, 44.0, None)
    schema = "location string, hour timestamp, temperature double, humidity double, motion double"
    reported_exprs = [f"{name} AS {name}_reported" for name in room_anomalies.SIGNALS]
    hourly_df = make_df(
        schema, [*hourly_rows, outlier, ("new", after_noon(0), None, None, 1.0)]
    )
    scored_df = room_anomalies.fit_and_score(
        hourly_df.selectExpr("*", *reported_exprs, "0 AS implausible_readings"), lake
    )
    ranked = values(scored_df, "score", "hour")
    assert len(ranked) == len(hourly_rows) + 2
    assert ranked[-1][1] == outlier[1]
    assert np.isfinite([score for score, _ in ranked]).all()


def test_overheated_hour_has_high_anomaly_score(lake):
    readings_df = readings(
        [
            ("a", after_noon(hours=hour), 35 if hour == 50 else 21 + hour % 5 / 4)
            for hour in range(72)
        ]
    )
    scored_df = room_anomalies.fit_and_score(
        aggregate_room_hours(readings_df, make_registry(a="hall")), lake
    )
    assert scored_df.dropna(subset="score").count() == 72
    assert values(
        scored_df.where("score > 3"), "hour", "temperature", "implausible_readings"
    ) == [(after_noon(hours=50), 35, 1)]


def test_mahalanobis_distances_match_numpy_reference(spark, awkward_dir):
    readings_pdf = (
        query_duckdb(awkward_dir, ROOM_READINGS_SQL)
        .to_pandas()
        .astype({"level": float})
    )
    readings_pdf["timestamp"] = readings_pdf.timestamp.dt.floor("h")
    reported = readings_pdf.pivot_table(
        "level", ["location", "timestamp"], "sensor_type"
    )
    hourly_means = (
        readings_pdf[readings_pdf.plausible]
        .pivot_table("level", ["location", "timestamp"], "sensor_type")
        .reindex_like(reported)
    )
    room_means = (
        hourly_means.groupby("location")
        .transform("mean")
        .fillna({"temperature": 22.5, "humidity": 50})
    )
    centred = hourly_means - room_means
    by_hour_of_day = centred.groupby(
        ["location", centred.index.get_level_values("timestamp").hour]
    )
    baseline = room_means + (by_hour_of_day.transform("sum") - centred.fillna(0)) / (
        by_hour_of_day.transform("count") + centred.isna()
    )
    residuals = hourly_means - baseline
    prior_hours = room_anomalies.PRIOR_HOURS

    expected = []
    for location, room_residuals in residuals.groupby("location"):
        zero_filled = room_residuals.fillna(0).to_numpy()
        weights = np.sqrt(room_residuals.count().to_numpy() + prior_hours)
        covariance = (
            zero_filled.T @ zero_filled + np.diag(prior_hours * (residuals**2).mean())
        ) / np.outer(weights, weights)
        for residual in (reported - baseline).loc[location].to_numpy():
            observed = ~np.isnan(residual)
            expected.append(
                np.sqrt(
                    residual[observed]
                    @ np.linalg.solve(
                        covariance[np.ix_(observed, observed)], residual[observed]
                    )
                )
            )
    actual = values(
        models.learned_anomaly_scores(spark, awkward_dir),
        "location",
        "hour",
        "distance",
    )
    assert [distance for *_, distance in actual] == pytest.approx(expected)


def test_discovers_known_sequence_with_expected_confidence():
    sensors_df = make_registry(
        **{f"{prefix}{room}": f"bath {room}" for prefix in "mh" for room in range(3)}
    )
    motion_rows, humidity_rows = [], []
    for room, day in product(range(3), range(4)):
        motion_rows += [
            (f"m{room}", after_noon(minute, days=day), minute == 10)
            for minute in (0, 10, 50)
        ]
        # Simulate a shower: humidity rises after motion starts on three of the four days.
        humidity_rows += [
            (f"h{room}", after_noon(5, days=day), 45),
            (f"h{room}", after_noon(15, days=day), 65 if day else 45),
        ]
    rules_df = patterns.discover_patterns(
        readings(motion_rows, MOTION).unionByName(readings(humidity_rows, HUMIDITY)),
        sensors_df,
    )
    assert values(rules_df) == [
        ("motion_starts", "humidity_rises", 9, 3, 0.75, pytest.approx(0.75 / (9 / 33)))
    ]


def test_discovers_four_step_sequence_with_out_of_range_values():
    sensors_df = make_registry(
        **{f"{prefix}{room}": f"kitchen {room}" for prefix in "mt" for room in range(2)}
    )
    motion_rows, temperature_rows = [], []
    for room, day in product(range(2), range(3)):
        motion_rows += [
            (f"m{room}", after_noon(minute, days=day), minute == 10)
            for minute in (0, 10, 30)
        ]
        temperature_rows += [
            (f"t{room}", after_noon(minute, days=day), 34 if minute == 20 else 25)
            for minute in (0, 20, 40)
        ]
    rules_df = patterns.discover_patterns(
        readings(motion_rows, MOTION).unionByName(readings(temperature_rows)),
        sensors_df,
    )
    longest_rule = (
        "motion_starts > temperature_rises > motion_stops",
        "temperature_falls",
        6,
        1,
    )
    assert longest_rule in values(
        rules_df, "condition", "outcome", "occurrences", "confidence"
    )


def test_sequence_rules_match_brute_force_reference(spark, awkward_dir):
    max_gap = 15 * MINUTE
    min_change = {"temperature": 1.2, "humidity": 3.2, "motion": 1}
    changes_by_room = defaultdict(set)
    for previous, current in pairwise(
        row
        for row in query_duckdb(awkward_dir, ROOM_READINGS_SQL).to_pylist()
        if row["measured"]
    ):
        sensor_type = current["sensor_type"]
        delta = float(current["level"] - previous["level"])
        within_hour = (
            previous["timestamp"] < current["timestamp"] <= previous["timestamp"] + HOUR
        )
        if (previous["sensor_type"], previous["sensor_id"]) == (
            sensor_type,
            current["sensor_id"],
        ) and within_hour:
            if abs(delta) >= min_change[sensor_type]:
                direction = (
                    ("stops", "starts")
                    if sensor_type == "motion"
                    else ("falls", "rises")
                )[delta > 0]
                changes_by_room[current["location"]].add(
                    (f"{sensor_type}_{direction}", current["timestamp"])
                )

    def get_preceding_names(time, candidates) -> set[str]:
        return {
            name
            for name, event_time in candidates
            if time - max_gap <= event_time < time
        }

    condition_counts = Counter()
    rooms_by_rule = defaultdict(list)
    for room, changes in changes_by_room.items():
        events = [
            (name, time)
            for name, time in changes
            if name not in get_preceding_names(time, changes)
        ]
        sequences = []
        for name, time in sorted(events, key=lambda event: event[1]):
            conditions = [
                "anything",
                name,
                *[
                    f"{prefix} > {name}"
                    for prefix in get_preceding_names(time, sequences)
                ],
            ]
            sequences += [(condition, time) for condition in conditions[1:]]
            condition_counts.update(conditions)
            for rule in product(
                conditions,
                {
                    outcome
                    for outcome, outcome_time in events
                    if time < outcome_time <= time + max_gap
                },
            ):
                rooms_by_rule[rule].append(room)

    confidence = {
        rule: len(rooms) / condition_counts[rule[0]]
        for rule, rooms in rooms_by_rule.items()
    }
    expected = [
        {
            "condition": condition,
            "outcome": outcome,
            "occurrences": len(rooms),
            "rooms": len(set(rooms)),
            "confidence": confidence[condition, outcome],
            "lift": confidence[condition, outcome] / confidence["anything", outcome],
        }
        for (condition, outcome), rooms in rooms_by_rule.items()
        if condition != "anything" and len(rooms) >= 5 and len(set(rooms)) >= 2
    ]
    assert_same_rows(
        models.discover_event_patterns(spark, awkward_dir),
        pa.Table.from_pylist(expected),
    )
