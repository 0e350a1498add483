"""Lookup joins against the sensor registry.

The registry grows with the fleet, so it is broadcast only when it is known to be small. In batch queries,
adaptive query execution (AQE) checks the size and otherwise splits skewed join partitions. Stateful streaming
queries are planned without AQE, so the registry is counted here and the join is salted if it is large.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.session import MAX_BROADCAST_ROWS, get_num_salts


def with_location(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep rows from registered sensors and add the registry's ``location``, which may be null."""
    return _salted_join(df, sensors.select("sensor_id", "location"), "inner")


def with_known_location(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``location``, keeping only rows from registered sensors whose location is not null."""
    return with_location(df, sensors.filter(F.col("location").isNotNull()))


def group_by_room_hour(summaries: DataFrame, sensors: DataFrame) -> GroupedData:
    """Group hourly sensor summaries by non-null ``location`` and ``hour``.

    Repartitions before aggregating. Until the shuffle, a room's sensors are spread across tasks, so partial
    aggregation would merge almost nothing and each task would hold every summary again in a room-level buffer.
    """
    return (
        with_known_location(summaries, sensors)
        .repartition("location", "hour")
        .groupBy("location", "hour")
    )


def flag_registered(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add a ``registered`` flag that is true if the row's ``sensor_id`` has an exact match in the registry."""
    registered_ids = sensors.select("sensor_id", F.lit(True).alias("registered"))
    return _salted_join(df, registered_ids, "left").withColumn(
        "registered", is_true(F.col("registered"))
    )


def filter_unregistered(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return rows whose ``sensor_id`` is not in the registry."""
    return df.join(sensors, "sensor_id", "left_anti")


def _salted_join(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    if not df.isStreaming:
        return df.join(lookup_df, "sensor_id", how)
    if lookup_df.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), "sensor_id", how)
    num_salts = get_num_salts(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    replicated_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_lookup, ["sensor_id", "_salt"], how).drop("_salt")
