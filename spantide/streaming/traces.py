"""Assemble trace summaries from a stream of span versions.

The spans of unfinished traces are a table that each micro-batch reads and replaces, and
the summaries written so far say which traces are done.  A version of a span whose trace
is done goes to a table of late versions, however late it comes.  All tables have a folder
for each micro-batch, so a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.operators.rollup import finish_rollup, rollup_aggregates, with_call_measures
from spantide.operators.versions import SPAN_IDENTITY, newest_per_key, with_start_ms
from spantide.schemas import TABLES
from spantide.streaming.runner import read_batches, remove_batch, write_batch, write_marker
from spantide.tables import stream_table

#: Trace id of a request to emit all traces held (not a valid trace id).
DRAIN = "-drain-"


def _finished(held: DataFrame, clock: float | None, delay: float | None, idle: float) -> DataFrame:
    """Summaries of the traces that are done at this time; of all traces without a clock."""
    root = F.when(F.col("parent_span_id").isNull(), F.struct("start_time", "span_id"))
    traces = held.groupBy("trace_id").agg(
        *rollup_aggregates(),
        F.min_by("end_time", root).alias("_root_end"),
        F.max(F.coalesce("end_time", "start_time")).alias("_last"),
        F.bool_or(F.col("parent_span_id").isNull()).alias("complete"),
    )
    if clock is not None:
        done = F.coalesce("_root_end", F.col("_last") + idle) <= F.lit(clock - delay)
        traces = traces.where(done)
    return finish_rollup(traces, "complete")


def start_traces(
    spark: SparkSession,
    source: str,
    control: str,
    out: str,
    checkpoint: str,
    delay: str | None = None,
    idle: str = "1 hour",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Write one summary per trace to ``out`` once the trace is done.

    A trace is done when the stream has seen an event ``delay`` after the end of its first
    root span, or ``delay`` and ``idle`` after its last event if no root has ended.  Without
    a delay, and whatever the delay, :func:`drain_traces` emits every trace still held; the
    stream then goes on with later rows.  ``control`` is the folder for such requests.

    Each micro-batch reads the trace ids of all summaries, and the spans of unfinished
    traces in full: choose an interval in keeping with their size.
    """
    data = stream_table(spark, source, "span_versions", max_files_per_trigger)
    requests = stream_table(spark, os.path.join(control, "*"), "span_versions")
    wait = None if delay is None else pd.Timedelta(delay).total_seconds()
    quiet = pd.Timedelta(idle).total_seconds()
    held_path, clock_path, summaries_path, late_path = (os.path.join(out, name) for name in ("held", "clock", "summaries", "late"))
    written: list[int] = []

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        arrived = with_call_measures(with_start_ms(df), "start_ms", "created_at", "ingest_seq").persist()
        try:
            event = F.when(F.col("trace_id") != DRAIN, F.coalesce("end_time", "start_time"))
            seen = arrived.agg(F.max(event).alias("clock"), F.coalesce(F.bool_or(F.col("trace_id") == DRAIN), F.lit(False)).alias("drain")).first()
            spans = arrived.where(F.col("trace_id") != DRAIN)
            clock = seen.clock
            if batch_id:
                done = read_batches(session, summaries_path).where(F.col("batch") < batch_id).select("trace_id")
                # the batch's ids are few, so the summaries are not shuffled
                known = done.join(spans.select("trace_id").distinct(), "trace_id", "left_semi").distinct()
                write_batch(spans.join(known, "trace_id", "left_semi"), late_path, batch_id)
                held = session.read.parquet(os.path.join(held_path, f"batch={batch_id - 1}"))
                spans = held.unionByName(spans.join(known, "trace_id", "left_anti"))
                before = session.read.parquet(os.path.join(clock_path, f"batch={batch_id - 1}")).first().clock
                clock = max((c for c in (clock, before) if c is not None), default=None)
            else:
                write_batch(spans.limit(0), late_path, batch_id)
            current = newest_per_key(spans, SPAN_IDENTITY)
            if seen.drain:
                finished = _finished(current, None, None, quiet)
            elif wait is None or clock is None:
                finished = _finished(current.limit(0), None, None, quiet)
            else:
                finished = _finished(current, clock, wait, quiet)
            write_batch(finished, summaries_path, batch_id)
            emitted = session.read.parquet(os.path.join(summaries_path, f"batch={batch_id}")).select("trace_id")
            write_batch(current.join(emitted, "trace_id", "left_anti"), held_path, batch_id)
            write_batch(session.createDataFrame([(clock,)], "clock double"), clock_path, batch_id)
        finally:
            arrived.unpersist()
        # a batch that runs again needs the tables of the one before
        written.append(batch_id)
        if len(written) > 2:
            remove_batch(session, held_path, written.pop(0))

    writer = data.unionByName(requests).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    trigger = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return trigger.start()


def init_control(spark: SparkSession, control: str) -> None:
    """Create the folder for requests (with an empty file) so the stream can watch it."""
    spark.createDataFrame([], TABLES["span_versions"]).coalesce(1).write.mode("overwrite").parquet(os.path.join(control, "init"))


def drain_traces(spark: SparkSession, control: str, name: str = "drain") -> None:
    """Ask the stream to emit every trace it holds.  Each request needs a name of its own."""
    write_marker(spark, control, name, {"ingest_seq": -1, "trace_id": DRAIN, "span_id": DRAIN, "start_time": 0.0}, "span_versions")


def emitted_traces(spark: SparkSession, out: str) -> DataFrame:
    """The trace summaries emitted so far; ``complete`` if a span had no parent."""
    return read_batches(spark, os.path.join(out, "summaries")).drop("batch")


def late_stream_spans(spark: SparkSession, out: str) -> DataFrame:
    """Span versions that arrived after their trace's summary was emitted."""
    late = read_batches(spark, os.path.join(out, "late"))
    return late.select("trace_id", "span_id", "service_name", "ingest_seq", "start_time", "end_time", F.col("batch").alias("arrived_in_batch"))
