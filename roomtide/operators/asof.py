"""As-of join: match each row to the most recent event with the same join key."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import to_micros, micros_between
from roomtide.operators.series import SlicedSeries


def asof_join(
    df: DataFrame, events: DataFrame, join_key: str, within: timedelta | None = None
) -> DataFrame:
    """Add a ``match`` struct with the latest event for each row's key at or before the row's timestamp.

    Both sides must have the ``join_key``, ``timestamp`` and ``id`` columns; the highest event id breaks timestamp
    ties. ``match`` is null if there is no such event, or if it is older than ``within``.

    Both sides are unioned into one sorted series and events are forward-filled. This avoids generating
    row-event pairs, so the work is linear in the input even for skewed keys.
    """
    common_cols = [join_key, "timestamp", "id"]
    event_struct = F.struct(*[name for name in events.columns if name != join_key])
    unioned = df.withColumn("_is_row", F.lit(True)).unionByName(
        events.select(
            *common_cols, F.lit(False).alias("_is_row"), event_struct.alias("_event")
        ),
        allowMissingColumns=True,
    )
    matched = SlicedSeries(
        unioned, [join_key], ["timestamp", "_is_row", "id"]
    ).with_last_known("match", F.col("_event"))
    match = F.col("match")
    if within is not None:
        match = F.when(
            micros_between("match.timestamp", "timestamp") <= to_micros(within), match
        )
    return matched.filter("_is_row").select(*df.columns, match.alias("match"))
