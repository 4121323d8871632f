"""Streaming jobs run to completion over a store folder.

Each job streams a table of the folder through its streaming pipeline with an
``availableNow`` trigger, in a fresh run folder beside the session's
checkpoints, drains it, and returns the final result read back from the sink.
The same ``start_*`` functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.plans.common import CURRENT_SPANS_SQL, run_folder, table
from spantide.plans.dashboard import HOURLY_SERVICE_STATS_SQL
from spantide.plans.ingest import INGEST_FLAT_SPANS_SQL, INGEST_SPAN_BATCHES_SQL, INGESTED_TRACES_SQL
from spantide.plans.store import BUILD_TRACES_SQL
from spantide.streaming import jobs, traces
from spantide.streaming.runner import run_available
from spantide.tables import table_path


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest envelopes as a stream; returns the stored span rows once drained."""
    run = run_folder(spark, "stream-ingest")
    out = os.path.join(run, "out")
    run_available(jobs.start_ingest(spark, table_path(base, "span_batches"), out, os.path.join(run, "checkpoint")))
    spans = jobs.ingested_spans(spark, out)
    return spans.select(
        "batch_id",
        "span_index",
        "trace_id",
        "span_id",
        "service_name",
        "status",
        "start_time",
        "duration_ms",
        "total_tokens",
        "total_cost",
        "month",
    )


def stream_latest_spans(spark: SparkSession, base: str) -> DataFrame:
    """Current span versions kept from a stream of span versions."""
    run = run_folder(spark, "stream-latest-spans")
    out = os.path.join(run, "versions")
    run_available(
        jobs.start_span_versions(spark, table_path(base, "span_versions"), out, os.path.join(run, "checkpoint"))
    )
    view = jobs.current_span_view(spark, out)
    return view.select(
        "service_name",
        "trace_id",
        F.col("start_ms").alias("start_time"),
        "span_id",
        "ingest_seq",
        "created_at",
        "status",
        "output",
    )


def stream_traces(spark: SparkSession, base: str, delay: str | None = None) -> DataFrame:
    """Trace summaries assembled from a stream of span versions, then drained."""
    run = run_folder(spark, "stream-traces")
    control, out, ckpt = (os.path.join(run, name) for name in ("control", "out", "checkpoint"))
    traces.init_control(spark, control)
    source = table_path(base, "span_versions")
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay=delay))
    traces.drain_traces(spark, control)
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay=delay))
    return traces.emitted_traces(spark, out)


def stream_hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-service statistics kept current from a stream of trace summaries."""
    run = run_folder(spark, "stream-hourly")
    out = os.path.join(run, "out")
    run_available(
        jobs.start_hourly_stats(spark, table_path(base, "trace_versions"), out, os.path.join(run, "checkpoint"))
    )
    return jobs.current_hourly_stats(spark, out).select(
        "service_name", "hour", "trace_count", "error_count", "total_duration_ms", "total_tokens", "total_cost"
    )


def stream_ingest_to_hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    """The hourly series kept current straight from a stream of ingest requests."""
    run = run_folder(spark, "stream-request-hours")
    out = os.path.join(run, "out")
    run_available(jobs.start_request_hours(spark, table_path(base, "span_batches"), out, os.path.join(run, "checkpoint")))
    return jobs.current_request_hours(spark, out)


def stream_rate_limit(spark: SparkSession, base: str) -> DataFrame:
    """Allowed and rejected requests per client and minute from a request stream."""
    run = run_folder(spark, "stream-rate-limit")
    out = os.path.join(run, "out")
    keys = table(spark, base, "api_keys")
    run_available(
        jobs.start_rate_limit(spark, table_path(base, "request_log"), keys, out, os.path.join(run, "checkpoint"))
    )
    return jobs.current_rate_limits(spark, out)


# DuckDB statements: a drained stream returns what the batch job returns.

STREAM_LATEST_SPANS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT service_name, trace_id, start_ms AS start_time, span_id, ingest_seq, created_at, status, output
FROM current_spans"""
)

STREAM_HOURLY_STATS_SQL = HOURLY_SERVICE_STATS_SQL

STREAM_TRACES_SQL = "SELECT *, root_span_id IS NOT NULL AS complete FROM (" + BUILD_TRACES_SQL + ")"

STREAM_RATE_LIMIT_SQL = """
WITH keyed AS (
  SELECT r.*, coalesce(nullif(header_key, ''),
      nullif(CASE WHEN starts_with("authorization", 'Bearer ') THEN substr("authorization", 8) END, ''),
      nullif(query_key, '')) AS raw_key
  FROM request_log r WHERE path NOT IN ('/health', '/healthz', '/ready')
),
matched AS (
  SELECT k.*, a.key_hash AS m_hash, a.rate_limit AS m_limit
  FROM keyed k LEFT JOIN api_keys a ON a.key_hash = sha256(k.raw_key)
),
counts AS (
  SELECT CASE WHEN m_hash IS NOT NULL THEN m_hash ELSE 'ip:' || client_ip END AS client,
         CASE WHEN m_hash IS NOT NULL THEN m_limit ELSE 100 END AS lim,
         date_trunc('minute', ts) AS minute, count(*) AS requests
  FROM matched GROUP BY ALL
)
SELECT client, minute, requests,
  CASE WHEN lim <= 0 THEN requests ELSE least(requests, lim) END AS allowed,
  requests - CASE WHEN lim <= 0 THEN requests ELSE least(requests, lim) END AS rejected
FROM counts"""

_INGEST_COLUMNS = (
    "batch_id, span_index, trace_id, span_id, service_name, status, start_time, duration_ms, total_tokens, "
    "total_cost, month"
)
STREAM_INGEST_SQL = (
    "SELECT " + _INGEST_COLUMNS + " FROM (" + INGEST_SPAN_BATCHES_SQL + ")\nUNION ALL\nSELECT "
    + _INGEST_COLUMNS + " FROM (" + INGEST_FLAT_SPANS_SQL + ")"
)

STREAM_INGEST_TO_HOURLY_STATS_SQL = (
    "WITH" + INGESTED_TRACES_SQL + """
SELECT service_name, date_trunc('hour', start_time) AS hour, count(*) AS trace_count,
  count(*) FILTER (WHERE failed) AS error_count, sum(ms) AS total_duration_ms,
  CAST(sum(tokens) AS BIGINT) AS total_tokens, sum(cost) AS total_cost
FROM traces GROUP BY 1, 2"""
)
