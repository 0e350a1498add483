"""Stateful streams that persist only the rows still pending after each micro-batch.

Spark's stateful operators write every key in a batch to the state store, even keys finalized within that batch. When
processing a backlog, that covers nearly all keys and dominates the runtime. Here each batch is processed as a static
DataFrame instead. It writes its results first, then saves the pending rows and its watermark to
``pending/<name>/<query id>``. A batch replayed between the two writes therefore sees the same input.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, is_true
from roomtide.functions.times import SECOND, to_micros
from roomtide.sources.lake import Lake
from roomtide.sources.table import Load
from roomtide.streaming.runner import Stream

# In epoch microseconds; earlier than any valid timestamp.
_INITIAL_WATERMARK = -(2**62)


class StatefulBatch(NamedTuple):
    """A micro-batch's new (``fresh``) rows and the ``pending`` rows carried over from earlier batches.

    Call ``leave`` as the last step to save the pending rows for the next batch.
    """

    fresh: DataFrame
    pending: DataFrame
    leave: Callable[[DataFrame], None]
    load: Load
    last_watermark: int
    watermark: int

    def is_final(self, timestamp: ColumnLike) -> Column:
        """Return whether the watermark has reached ``timestamp``, meaning all rows up to it have arrived."""
        return is_true(F.unix_micros(timestamp) <= self.watermark)

    def was_final(self, timestamp: ColumnLike) -> Column:
        """Return whether the previous batch's watermark had already reached ``timestamp``."""
        return is_true(F.unix_micros(timestamp) <= self.last_watermark)


def build_stateful_stream(
    name: str,
    df: DataFrame,
    lake: Lake,
    arrival: Column,
    lag: timedelta,
    prepare: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[StatefulBatch], None],
    downstream: bool = False,
) -> Stream:
    """Build a stream that converts each batch to the state schema with ``prepare``, then calls ``process_batch``.

    The watermark trails the latest ``arrival`` by ``lag``. Rows that ``prepare`` filters out still advance it.
    """

    def write_batch(batch: DataFrame, load_id: Load) -> None:
        new_rows = prepare(batch)
        state_table = lake[f"pending/{name}/{load_id.writer}"].create(new_rows.schema)
        snapshot = state_table.snapshot()
        if snapshot.load and snapshot.load.number >= load_id.number:
            return
        last_watermark = (
            int(snapshot.load.writer) if snapshot.load else _INITIAL_WATERMARK
        )
        max_arrival = batch.agg(F.max(F.unix_micros(arrival))).first()[0]
        # The extra second keeps a row that is exactly ``lag`` late ahead of the watermark.
        watermark = (
            last_watermark
            if max_arrival is None
            else max(last_watermark, max_arrival - to_micros(lag + SECOND))
        )

        def save_state(pending_rows: DataFrame) -> None:
            state_table.replace(
                pending_rows, of=snapshot, load=Load(str(watermark), load_id.number)
            )

        process_batch(
            StatefulBatch(
                new_rows,
                state_table.read(of=snapshot),
                save_state,
                load_id,
                last_watermark,
                watermark,
            )
        )

    return Stream(name, df, lake, write_batch, downstream=downstream)
