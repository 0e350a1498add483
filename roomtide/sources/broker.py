"""Kafka source for the sensor topics. Requires the Spark Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.model import KINDS, Kinds
from roomtide.session import BATCH_MESSAGES_PER_CORE


def build_kafka_options(
    servers: str, max_offsets: int, kinds: Kinds = KINDS
) -> dict[str, str]:
    """Build options that subscribe to each kind's topic, starting at the earliest offsets if there is no checkpoint."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(kind.topic for kind in kinds),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets),
    }


def read_kafka_messages(
    spark: SparkSession,
    servers: str,
    max_offsets: int | None = None,
    kinds: Kinds = KINDS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the sensor topics as a ``broker_messages`` stream, with at most ``max_offsets`` messages per micro-batch.

    High-volume topic partitions are split across multiple tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    base_options = build_kafka_options(
        servers, max_offsets or BATCH_MESSAGES_PER_CORE.of(spark) * num_cores, kinds
    )
    reader = spark.readStream.format("kafka").option("minPartitions", num_cores)
    return to_broker_messages(
        reader.options(**{**base_options, **(options or {})}).load()
    )


def to_broker_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``broker_messages`` schema."""
    return kafka_df.select(
        F.col("offset").alias("offset_no"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )
