"""Streaming jobs: ingest, current span versions, hourly statistics and rate
limiting, each surviving stops and restarts.

All jobs read a folder (or file) of Parquet as a file stream with the table's
declared schema and keep their progress in a checkpoint folder; sinks are
exactly-once (the file sink) or idempotent per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.functions import month_key
from spantide.operators import access
from spantide.operators.stats import hourly_service_stats
from spantide.operators.versions import latest_spans, latest_traces, newest_per_key, with_start_ms
from spantide.sources import ingest, span_store
from spantide.streaming.runner import read_batches, write_batch
from spantide.tables import stream_table

# Folders that a micro-batch's spans are dealt into by trace.
TRACE_BUCKETS = 64


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ---------------------------------------------------------------- ingest


def start_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Stream ingest envelopes into stored span rows (``out/spans``) and rejects
    (``out/quarantine``).  Each micro-batch writes its own folders, so a replayed
    batch neither loses nor repeats rows."""
    batches = stream_table(spark, source, "span_batches", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_batch(ingest.ingest_all(df), os.path.join(out, "spans"), batch_id)
            write_batch(ingest.rejected_records(df), os.path.join(out, "quarantine"), batch_id)
        finally:
            df.unpersist()

    writer = batches.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def ingested_spans(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "spans")).drop("batch")


# ---------------------------------------------------------------- versions


def start_span_versions(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Append every received span version to ``out`` (the file sink is exactly-once)."""
    versions = stream_table(spark, source, "span_versions", max_files_per_trigger)
    rows = with_start_ms(versions).withColumn("month", month_key("start_ms"))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("month")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def current_span_view(spark: SparkSession, out: str) -> DataFrame:
    """Current version per span identity over everything the stream appended."""
    return latest_spans(spark.read.parquet(out).drop("month"))


# ---------------------------------------------------------------- hourly series


def start_hourly_stats(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Keep the hourly series current from a stream of trace summaries.

    Each micro-batch appends its versions to ``out/versions`` and recomputes only
    the (service, hour) rows its traces fall in, from the current version of every
    trace in those hours, into ``out/hours/batch=<id>``.  A trace's hour never
    changes (its start is part of its identity), so a re-sent version corrects
    its hour and an old trace still reaches its hour; nothing counts twice.
    """
    versions_path = os.path.join(out, "versions")
    hours_path = os.path.join(out, "hours")
    stream = stream_table(spark, source, "trace_versions", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "start_ms")
        batch = with_start_ms(df).withColumn("hour_key", (F.unix_seconds(hour) / 3600).cast("long"))
        write_batch(batch, versions_path, batch_id, partition_by="hour_key")
        touched = batch.select("service_name", "hour_key").distinct()
        every = read_batches(df.sparkSession, versions_path).where(F.col("batch") <= batch_id).drop("batch")
        # Spark broadcasts the touched hours if they are few, and then reads only their folders.
        affected = every.join(touched, ["service_name", "hour_key"], "left_semi")
        hours = hourly_service_stats(latest_traces(affected.drop("hour_key", "start_ms")))
        write_batch(hours, hours_path, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_hourly_stats(spark: SparkSession, out: str) -> DataFrame:
    """The newest recomputation of every (service, hour)."""
    hours = read_batches(spark, os.path.join(out, "hours"))
    newest = hours.groupBy("service_name", "hour").agg(F.max("batch").alias("batch"))
    return hours.join(newest, ["service_name", "hour", "batch"]).drop("batch")


# ---------------------------------------------------------------- hourly series from requests


def start_request_hours(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Keep trace summaries current from a stream of ingest requests.

    Each micro-batch stores its accepted spans (``out/spans``) and rejects
    (``out/quarantine``), then summarises the traces it touched anew from all their
    current spans (``out/traces``).  Spans of any age count, a replayed batch replaces its
    own folders, and nothing waits for a watermark, so draining is an ``available_now`` run.
    Spans are stored in buckets of traces, so a small batch reads few of them.
    """
    spans_path, traces_path = os.path.join(out, "spans"), os.path.join(out, "traces")
    batches = stream_table(spark, source, "span_batches", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(ingest.rejected_records(df), os.path.join(out, "quarantine"), batch_id)
        versions = span_store.ingested_versions(ingest.ingest_all(df)).drop("month")
        bucket = F.pmod(F.xxhash64("trace_id"), F.lit(TRACE_BUCKETS)).cast("int")
        # Rebalancing splits the bucket of a very large trace over several tasks.
        by_bucket = versions.withColumn("bucket", bucket).hint("rebalance", "bucket")
        write_batch(by_bucket, spans_path, batch_id, partition_by="bucket")
        schema = T.StructType(
            [*versions.schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        )
        stored = read_batches(df.sparkSession, spans_path, schema).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("bucket", "trace_id").distinct()
        affected = stored.join(touched, ["bucket", "trace_id"], "left_semi").drop("batch", "bucket")
        write_batch(span_store.trace_summaries(affected).drop("month"), traces_path, batch_id)

    writer = batches.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_request_hours(spark: SparkSession, out: str) -> DataFrame:
    """The hourly series over the newest summary of every trace."""
    traces = read_batches(spark, os.path.join(out, "traces"))
    return hourly_service_stats(with_start_ms(newest_per_key(traces, ["trace_id"], ["batch"])))


# ---------------------------------------------------------------- rate limits


def start_rate_limit(
    spark: SparkSession,
    source: str,
    api_keys: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = "2 minutes",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Count requests per client and clock minute from a request stream.

    The watermark bounds the state: minutes behind it are final and evicted.
    Each micro-batch writes its updated minutes; readers keep the newest.
    """
    requests = stream_table(spark, source, "request_log", max_files_per_trigger)
    limited = access.limited_requests(requests, api_keys).withWatermark("ts", delay)
    counts = limited.groupBy("client", "limit", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    counts = counts.select("client", "limit", F.col("w.start").alias("minute"), "requests")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_rate_limits(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out)
    newest = rows.groupBy("client", "minute").agg(F.max("batch").alias("batch"))
    latest = rows.join(newest, ["client", "minute", "batch"]).drop("batch")
    return access.allowed_rejected(latest)
