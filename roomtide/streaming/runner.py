"""Start, drain and gracefully stop streaming queries that write to a lake."""

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.times import SECOND, to_interval_string
from roomtide.session import cached, is_local
from roomtide.sources.lake import Lake
from roomtide.sources.table import Load

Sink = Callable[[DataFrame, Load], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StopRequested(RuntimeError):
    """Raised to abort a batch that started after a stop request. The next run processes the batch instead."""


class Stream:
    """A streaming query whose progress and state are checkpointed in the lake under its ``name``.

    ``sink`` receives each micro-batch and its :class:`Load`. Spark may redeliver a batch after a failure; passing
    the load ID to table writes makes a sink idempotent. ``on_stop`` is called when the query stops without a failure.
    A ``downstream`` query reads the output of another query in the same job.
    """

    def __init__(
        self,
        name: str,
        df: DataFrame,
        lake: Lake,
        sink: Sink,
        output_mode: str = "append",
        on_stop: Callable[[], None] | None = None,
        downstream: bool = False,
    ):
        self.name = name
        self.query: StreamingQuery | None = None
        self.checkpoint = lake.folder / f"checkpoints/{name}"
        self.downstream = downstream
        self._rows = df
        self._on_stop = on_stop
        self._sink = sink
        self._output_mode = output_mode
        self._between_batches = threading.Lock()
        self._stopping = False

    def start(self, every: timedelta | None = SECOND) -> None:
        """Start the query with ``every`` as its trigger interval. If ``None``, process the available input and stop."""
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        writer = self._rows.writeStream.outputMode(self._output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        spark = self._rows.sparkSession
        if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
            # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism
            )
        with self._between_batches:
            self._stopping = False
            self.query = writer.trigger(**trigger).foreachBatch(self._deliver).start()

    def stop(self) -> None:
        """Wait for the current batch to finish, then stop the query."""
        was_running, self._stopping = not self._stopping, True
        with self._between_batches:
            query = self.query
        if query is not None:
            query.stop()
            error = query.exception()
            if (
                self._on_stop
                and was_running
                and (error is None or StopRequested.__name__ in str(error))
            ):
                self._on_stop()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        with self._between_batches:
            if self._stopping:
                raise StopRequested(self.name)
            self._sink(batch, Load(self.query.id, batch_id))


class StreamingJob:
    """A group of streams that start and stop together."""

    def __init__(self, *streams: Stream):
        if len({stream.name for stream in streams}) < len(streams):
            raise ValueError("Two of the streams would share one checkpoint")
        self.streams = streams

    def with_checkpoints_in(self, folder: str) -> "StreamingJob":
        """Store the streams' checkpoints in ``folder`` instead of the default location in the lake."""
        for stream in self.streams:
            stream.checkpoint = f"{folder}/{stream.name}"
        return self

    def start(self, every: timedelta | None = SECOND) -> None:
        for stream in self.streams:
            stream.start(every)

    def stop(self) -> None:
        for stream in self.streams:
            stream.stop()

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        try:
            for downstream in (False, True):
                streams_to_run = [
                    stream for stream in self.streams if stream.downstream == downstream
                ]
                for stream in streams_to_run:
                    stream.start(every=None)
                for stream in streams_to_run:
                    stream.query.awaitTermination()
        finally:
            self.stop()

    def run_until(self, stop_event: threading.Event, every: timedelta = SECOND) -> None:
        """Run until ``stop_event`` is set. If one stream fails, stop the others and raise its error."""
        try:
            self.start(every)
            while not stop_event.wait(every.total_seconds()):
                for stream in self.streams:
                    if error := stream.query.exception():
                        raise error
        finally:
            self.stop()


def build_append_stream(
    name: str,
    df: DataFrame,
    lake: Lake,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    downstream: bool = False,
) -> Stream:
    """Build a stream that applies ``transform`` to each batch and appends the result to the table ``name``."""
    table = lake[name]

    def write_batch(batch: DataFrame, load_id: Load) -> None:
        if table.has(load_id):
            # The batch is already committed, but Spark only saves its state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch), load_id)

    return Stream(name, df, lake, write_batch, downstream=downstream)


def with_materialized_batch(sink: Sink) -> Sink:
    """Wrap ``sink`` to materialize each batch, so state is updated exactly once even with zero or multiple reads."""

    def write_batch(batch: DataFrame, load_id: Load) -> None:
        with cached(batch):
            batch.count()
            sink(batch, load_id)

    return write_batch
