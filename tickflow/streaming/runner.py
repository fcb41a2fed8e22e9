"""Running streaming queries: bounded runs and per-batch progress records."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StringType, StructField, StructType

PROGRESS_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("input_rows", LongType()),
        StructField("start_offset", StringType()),
        StructField("end_offset", StringType()),
    ]
)


def run_available(writer, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` to process everything available now, wait for it and raise its error."""
    w = writer.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


class _ProgressLog(StreamingQueryListener):
    """Keeps the progress of every micro-batch of the queries it hears of, by run."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {}
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event):
        self.ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event):
        p = event.progress
        source = p.sources[0] if p.sources else None
        offsets = (None, None) if source is None else (str(source.startOffset), str(source.endOffset))
        self.rows.setdefault(str(p.runId), []).append((int(p.batchId), int(p.numInputRows), *offsets))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.setdefault(str(event.runId), threading.Event()).set()


def run_with_progress(spark: SparkSession, writer, wait_seconds: float = 60) -> DataFrame:
    """Run ``writer`` over everything available and return the progress of all its micro-batches:
    batch id, input rows and source offsets.

    A query object remembers only its latest batches, so each is recorded as it ends.
    """
    log = _ProgressLog()
    spark.streams.addListener(log)
    try:
        run = str(run_available(writer).runId)
        # Events arrive in order: once the end of the run is heard, so is every batch before it.
        if not log.ended.setdefault(run, threading.Event()).wait(wait_seconds):
            raise TimeoutError(f"the end of streaming run {run} was not reported")
    finally:
        spark.streams.removeListener(log)
    return spark.createDataFrame(log.rows.get(run, []), PROGRESS_SCHEMA)
