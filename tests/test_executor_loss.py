"""Test that jobs reusing cached DataFrames across several writes tolerate executor loss between writes."""

import pytest

from roomtide import plans
from roomtide.plans import sql
from roomtide.sources.table import Table
from tests.comparison import assert_same_rows, query_duckdb


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks after each commit."""
    jsc = spark.sparkContext._jsc
    original_commit = Table._commit
    spark_env = jsc.sc().env()

    def commit_and_simulate_executor_loss(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(Table, "_commit", commit_and_simulate_executor_loss)


@pytest.mark.parametrize(
    "name",
    [
        "stream_message_fanout",
        "stream_deduplicate",
        "stream_sustained_heat",
        "stream_occupied_heat",
        "stream_offline_alerts",
    ],
)
def test_recomputation_after_executor_loss_gives_same_result(
    spark, awkward_dir, losing_executors, name
):
    assert_same_rows(
        plans.catalog()[name](spark, awkward_dir),
        query_duckdb(awkward_dir, sql.load_statement(name)),
    )
