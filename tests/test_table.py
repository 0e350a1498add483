"""Tests for the atomicity, isolation and idempotency guarantees of lake tables."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from roomtide.session import run_concurrently
from roomtide.sources import table as tables
from roomtide.sources.files import Folder
from roomtide.sources.table import Load, ConcurrentRewriteError, Table
from tests.builders import get_input_files, make_df, values


def rows(*records: tuple[str | None, int]):
    return make_df("part string, number bigint", records)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table")


@pytest.fixture
def table(spark, path) -> Table:
    seeded_table = Table(spark, path, ["part"])
    seeded_table.append(rows(("a", 1), ("b", 2)))
    return seeded_table


@pytest.fixture
def other_job(spark, path, table) -> Table:
    return Table(spark, path, ["part"])


def test_missing_table_error_includes_path(spark, path):
    with pytest.raises(FileNotFoundError, match=path):
        Table(spark, path).read()


def test_append_is_idempotent_per_load_id_across_runs(table, other_job):
    table.append(rows(("a", 3)), Load("feed", 0))
    other_job.append(rows(("a", 3)), Load("feed", 0))
    other_job.append(rows(("a", 4)), Load("another/feed *", 0))
    assert values(table.read(), "number") == [1, 2, 3, 4]


def test_appends_write_plain_parquet_without_directory_listing(spark, path, table):
    with patch.object(Folder, "glob", side_effect=AssertionError):
        run_concurrently(
            spark,
            *[partial(table.append, rows(("a", number))) for number in range(3, 19)],
        )
    assert values(spark.read.parquet(path), "number") == list(range(1, 19))


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="does not fit"):
        table.append(rows(("a", 1)).withColumn("number", F.lit("one")))


def test_replacing_partition_does_not_rewrite_other_partitions(table):
    original_files = get_input_files(table.read([("b",)]))
    table.replace(
        table.read([("a",)]).withColumn("number", F.col("number") * 10), [("a",)]
    )
    assert values(table.read()) == [("a", 10), ("b", 2)]
    assert get_input_files(table.read([("b",)])) == original_files


def test_failed_write_leaves_table_unchanged(table, other_job):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "number", F.raise_error(F.col("part")).cast("bigint")
            )
        )
    assert values(other_job.read()) == [("a", 1), ("b", 2)]


def test_rows_that_fail_verification_are_not_committed(table):
    def fail_verification(staged_df):
        raise RuntimeError(f"{staged_df.count()} row is too few")

    with pytest.raises(RuntimeError, match="1 row"):
        table.replace(rows(("a", 9)), verify=fail_verification)
    assert values(table.read(), "number") == [1, 2]


def test_reader_has_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(rows(("c", 3)))
    assert values(snapshot_df, "number") == [1, 2]


def test_writer_retains_only_its_most_recent_rewrites(table, monkeypatch):
    monkeypatch.setattr(tables, "SPARE_REWRITES", 2)
    for number in range(5):
        table.replace(rows(("c", number)))
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("partitions", [None, [("a",), ("b",)]])
def test_rewrite_preserves_concurrent_appends(table, other_job, partitions):
    snapshot = table.snapshot()
    other_job.append(rows(("a", 3)))
    table.replace(table.read(of=snapshot).filter("number > 1"), partitions, snapshot)
    assert values(table.read(), "number") == [2, 3]


def test_concurrent_rewrite_that_commits_last_fails(table, other_job):
    with pytest.raises(ConcurrentRewriteError):
        table.replace(table.read(), verify=lambda _: other_job.replace(rows(("a", 7))))
    assert values(table.read(), "number") == [7]


def test_concurrent_updates_are_all_applied(spark, path, table):
    def increment() -> None:
        Table(spark, path, ["part"]).update(
            lambda current_df: current_df.withColumn("number", F.col("number") + 1)
        )

    run_concurrently(spark, *[increment] * 4)
    assert values(table.read(), "number") == [5, 6]


def test_publish_fails_if_target_is_created_just_before_rename(spark, path):
    folder = Folder(spark, path)
    for file_path in ("mine/file", "taken/other"):
        folder.write_text(file_path, "")
    with patch.object(folder, "exists", side_effect=[False, True]), pytest.raises(
        FileExistsError
    ):
        folder.publish("mine", "taken")
    assert folder.glob("*/*") == ["mine/file", "taken/other"]


def test_vacuum_deletes_only_own_folders_and_others_are_listed_as_unused(
    path, other_job
):
    other_job.append(rows(("a", 3)))
    other_job.replace(rows(), [("a",)])
    other_job.vacuum()
    assert values(other_job.read()) == [("b", 2)]
    (unused_folder,) = other_job.unused_folders()
    assert list(Path(path).glob("*/part=a")) == [Path(path, unused_folder)]
