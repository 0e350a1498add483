"""Test successive incremental job runs against a persistent lake."""

import logging
from decimal import Decimal

import pytest

from roomtide import Dataset
from roomtide.jobs import summaries
from roomtide.plans import analytics, streams
from tests.awkward import write_tables
from tests.builders import NOON, after_noon, make_payload, readings, values
from tests.comparison import assert_same_rows

SENSOR = ("temp_sensor_1", "temperature", "hall", "active", None, NOON, NOON)


@pytest.fixture
def export(tmp_path_factory):
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("export"), {"sensors": [SENSOR], **tables}
    )


def test_replay_ingests_new_rows_unless_already_finalised(spark, lake, export):
    raw_rows = [(i, 1, after_noon(i), make_payload()) for i in (1, 2, 3)]
    for rows in (raw_rows[:2], raw_rows):
        result_df = streams.stream_ingest_readings(
            spark, export(raw_readings=rows), lake_dir=lake.folder.path
        )
    assert values(result_df, "reading_id") == [1, 2, 3]
    streams.stream_threshold_alerts(spark, export(), lake_dir=lake.folder.path)
    updated_data_dir = export(temperature_readings=[(1, "a", Decimal(40), NOON, NOON)])
    with pytest.raises(ValueError, match="gained rows"):
        streams.stream_threshold_alerts(
            spark, updated_data_dir, lake_dir=lake.folder.path
        )


def test_incremental_rollups_match_full_recomputation(spark, lake, export):
    rows = [(0, "a", Decimal(10), after_noon(days=-9), None)]
    for day in (0, 1, 2, 2):
        late_time = after_noon(days=-9)
        current_time = after_noon(days=day)
        for event_time in (late_time, current_time):
            rows.append(
                (
                    len(rows),
                    "a",
                    Decimal(20 + day),
                    event_time,
                    after_noon(len(rows), days=day),
                )
            )
        data_dir = export(temperature_readings=rows)
        incremental_df = analytics.incremental_daily_rollup(
            spark, data_dir, as_of=current_time, lake_dir=lake.folder.path
        )
    assert_same_rows(
        incremental_df.drop("last_load"),
        analytics.incremental_daily_rollup(spark, data_dir).drop("last_load"),
    )
    summaries.merge_incremental_loads(Dataset(spark, data_dir).readings(), lake)
    assert_same_rows(summaries.daily_rollup(lake), incremental_df)


def test_rollup_warns_about_backdated_readings(lake, caplog):
    summaries.merge_incremental_loads(readings([("a", NOON, 20)]), lake)
    summaries.merge_incremental_loads(
        readings([("a", NOON, 20), ("a", after_noon(-1), 20)]), lake
    )
    assert "1 readings are backdated" in caplog.text
