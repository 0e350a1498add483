"""File-based streaming sources, and replay of stored tables through them."""

import time
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.functions.columns import (
    ColumnLike,
    as_column,
    create_empty_df,
    create_single_row_df,
)
from roomtide.functions.times import timestamp_lit
from roomtide.schemas import READING_COLUMNS
from roomtide.session import BATCH_BYTES_PER_CORE, get_shuffle_partitions
from roomtide.sources.dataset import TEXT_OPTIONS
from roomtide.sources.files import Folder
from roomtide.sources.lake import Lake
from roomtide.streaming.clock import end_of_feed_timestamp, arrival_time
from roomtide.streaming.runner import StreamingJob

# Estimated row size. Batches consist of whole files, so each replay file is sized to about one core's share of a batch.
ROW_BYTES = 32
# Smaller files would be dominated by the Parquet footer.
MIN_ROWS_PER_FILE = 256


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files under ``folder`` recursively, reading each once, oldest first and ``batch_bytes`` per micro-batch."""
    max_bytes = (
        batch_bytes
        or BATCH_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes, **TEXT_OPTIONS
    ).load(folder)


class Replay:
    """Replays a table as a stream ordered by ``arrival``, to backfill a streaming job or test it on historical data.

    The job is stopped and restarted once, at ``restart_at`` or by default halfway through. If ``end_column`` is given,
    a final record carries the end-of-feed timestamp in that column, which closes every open window.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival: ColumnLike,
        end_column: str | None = None,
        restart_at: datetime | None = None,
    ):
        self._spark = df.sparkSession
        self._rows = df
        self._arrival = as_column(arrival)
        self._end_column = end_column
        self._restart_at = restart_at

    def play(
        self,
        lake: Lake,
        name: str,
        build_job: Callable[[DataFrame], StreamingJob],
        idle_runs: int = 0,
    ) -> None:
        """Run a newly built job on each chunk of the table, then run ``idle_runs`` more times with no new input.

        The sorted copy of the table and the checkpoints are stored in the lake under ``replays/<name>``, separately
        from those of live jobs. A repeated call resumes where the previous one stopped and adds only the table's new
        rows. A feed that has ended cannot accept new rows.
        """
        folder = Folder(self._spark, lake.folder / f"replays/{name}")

        def run_job() -> None:
            job = build_job(
                read_feed(self._spark, folder / "rows/feed", self._rows.schema)
            )
            job.with_checkpoints_in(folder / "checkpoints").drain()

        self._copy_new_rows(folder)
        for chunk_dir in folder.glob("rows/copy-*/run=*"):
            if not folder.exists(marker_path := f"{chunk_dir}/_played"):
                _publish_files(folder, folder.glob(f"{chunk_dir}/part-*"))
                for _ in range(1 + idle_runs * chunk_dir.endswith("run=1")):
                    run_job()
                folder.write_text(marker_path, "")

    def _copy_new_rows(self, folder: Folder) -> None:
        df = self._rows
        num_copies = len(folder.glob("rows/copy-*"))
        if num_copies:
            copied_df = self._spark.read.schema(df.schema).parquet(
                folder / "rows", recursiveFileLookup=True
            )
            df = df.exceptAll(copied_df)
            if df.isEmpty():
                return
            if self._end_column:
                raise ValueError(
                    f"The table has gained rows, but the feed in {folder.path} has closed all its windows"
                )
        if self._end_column:
            end_marker = create_single_row_df(
                self._spark, f"{self._end_column} timestamp", [end_of_feed_timestamp()]
            )
            df = df.unionByName(end_marker, allowMissingColumns=True)

        cores = self._spark.sparkContext.defaultParallelism
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        partitions = get_shuffle_partitions(self._spark)
        # Sorting uses less memory per row than aggregation, so a quarter of the partitions is enough to avoid spilling.
        partitions_per_run = max(min(cores, partitions), partitions // 8)
        is_second_run = (
            self._arrival >= timestamp_lit(self._restart_at)
            if self._restart_at
            else F.spark_partition_id() >= partitions_per_run
        )
        partitioned_df = df.repartitionByRange(
            2 * partitions_per_run, self._arrival, F.hash(*df.columns)
        )
        partitioned_df = partitioned_df.withColumn("run", is_second_run.cast("int"))
        rows_per_file = max(
            BATCH_BYTES_PER_CORE.of(self._spark) // ROW_BYTES, MIN_ROWS_PER_FILE
        )
        writer = partitioned_df.sortWithinPartitions("run", self._arrival).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("run").parquet(folder / staging_dir)
        for partition_dir in (f"{staging_dir}/run=0", f"{staging_dir}/run=1"):
            if not folder.exists(partition_dir):
                create_empty_df(self._spark, df.schema).write.parquet(
                    folder / partition_dir
                )
        folder.publish(staging_dir, f"rows/copy-{num_copies:06d}")


def replay_readings(readings: DataFrame) -> Replay:
    """Return a replay of stored readings in arrival order, followed by an end-of-feed marker."""
    return Replay(readings.select(*READING_COLUMNS), arrival_time(), "created_at")


def _publish_files(folder: Folder, files: list[str]) -> None:
    """Move files into the feed with increasing modification times, since the file source reads oldest first."""
    for file in sorted(
        files,
        key=lambda name: (int(name.split("part-")[1].split("-")[0]), len(name), name),
    ):
        time.sleep(0.002)
        folder.touch(file)
        folder.publish(file, file.replace("rows/", "rows/feed/", 1))
