"""Spark session configuration, the shared work directory, and concurrent execution of independent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Records the auto-tuned initial partition count, to distinguish it from a user-configured value.
AUTO_PARTITIONS_KEY = "spark.roomtide.shuffle.fittedPartitions"

# Applied to sessions created by this library.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The legacy INT96 encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid writing a small cached micro-batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every expression would double the calls needed to plan a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied to any session unless already set. These affect performance only, not results.
DEFAULT_SETTINGS = {
    # Split join partitions skewed by a high-volume sensor, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default threshold would leave about ten million readings from one sensor in a single task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Readings expand to 10-30x their compressed size in a sort or hash table, so keep partitions small.
    "spark.sql.files.maxPartitionBytes": "16m",
    PARTITION_BYTES_KEY: str(8 * 2**20),
    # Write a task's few month partitions concurrently to avoid sorting all its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Python workers hold several copies of each batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Merge session windows before the shuffle to reduce skew from high-traffic rooms.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Streaming state grows with the number of sensors, so keep it off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class IntSetting(NamedTuple):
    """An integer setting whose default can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate minimum number of rows per slice when splitting a time series.
MIN_SLICE_ROWS = IntSetting("spark.roomtide.series.minSliceRows", 16_000)
# Row count threshold for broadcasting the sensor registry or the alert rules.
MAX_BROADCAST_ROWS = IntSetting("spark.roomtide.maxBroadcastRows", 500_000)
# Target compressed input bytes per shuffle partition.
INPUT_BYTES_PER_PARTITION = IntSetting(
    "spark.roomtide.shuffle.inputBytesPerPartition", 4 * 2**20
)
# Upper bound on the shuffle partition count derived from input size.
MAX_AUTO_PARTITIONS = IntSetting("spark.roomtide.shuffle.maxPartitions", 16_384)
# Maximum Bloom filter size in 64-bit words. At ten keys per word, the false positive rate is about 1 in 16.
BLOOM_FILTER_WORDS = IntSetting("spark.roomtide.sieve.words", 2**20)
# Number of tasks used to train a seeded model. Changing it produces a different model of equal quality.
TRAINING_TASKS = IntSetting("spark.roomtide.training.tasks", 32)
# Maximum micro-batch size per cluster core, for file sources and broker sources respectively.
BATCH_BYTES_PER_CORE = IntSetting("spark.roomtide.stream.bytesPerCore", 32 * 2**20)
BATCH_MESSAGES_PER_CORE = IntSetting("spark.roomtide.stream.messagesPerCore", 500_000)


def get_session(
    app_name: str = "roomtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the library defaults. Master and resources come from ``spark-submit``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return apply_defaults(
        SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding user-configured values."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive query execution (AQE) coalesces partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to ``input_bytes``, unless the user has configured it.

    AQE coalesces small partitions but never splits those of an aggregation or a window, so with a fixed count,
    per-task memory would grow with the input. The count is never lowered, as unevaluated DataFrames may rely on it.
    """
    if spark.conf.get(INITIAL_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(AUTO_PARTITIONS_KEY, None),
    ):
        return
    num_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION.of(spark),
        MAX_AUTO_PARTITIONS.of(spark),
    )
    num_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if num_partitions > get_shuffle_partitions(spark):
        for key in (AUTO_PARTITIONS_KEY, INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, num_partitions)


@contextmanager
def large_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily raise the advisory partition size to write larger files, unless the user has configured it."""
    is_default = (
        spark.conf.get(PARTITION_BYTES_KEY, None)
        == DEFAULT_SETTINGS[PARTITION_BYTES_KEY]
    )
    if is_default:
        spark.conf.set(PARTITION_BYTES_KEY, "64m")
    try:
        yield
    finally:
        if is_default:
            spark.conf.set(PARTITION_BYTES_KEY, DEFAULT_SETTINGS[PARTITION_BYTES_KEY])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_num_salts(spark: SparkSession) -> int:
    """Return the number of salts needed to split a hot key with a third of all rows into average-sized partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) // 3 + 2


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir`` that all executors can access."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomtide-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared work directory as Parquet and read them back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = create_work_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row processing."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
