"""Store maintenance jobs: compacting the version logs and building trace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantide.functions import month_key
from spantide.operators import spans as span_ops
from spantide.operators.rollup import rollup_traces
from spantide.operators.versions import SPAN_IDENTITY, TRACE_IDENTITY, distinct_rows, latest_spans as resolve_spans
from spantide.operators.versions import latest_traces as resolve_traces
from spantide.plans.common import CURRENT_SPANS_SQL, CURRENT_TRACES_SQL, current_spans, run_folder, table
from spantide.sources.sinks import replace_rows, write_partitioned


# Columns shown beside the identity by the version-resolution jobs; the compacted
# tables they write keep every column.
LATEST_SPAN_FIELDS = ["ingest_seq", "created_at", "start_time", "end_time", "status", "name", "output"]
LATEST_TRACE_FIELDS = ["ingest_seq", "created_at", "status", "total_duration_ms", "total_tokens", "total_cost", "error_count"]


def latest_spans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current version of every span identity, with ``start_ms``.

    The compacted table (every column) is written to ``out``, by default a folder that
    lasts as long as the session, partitioned by the month of the start and sorted by
    identity, and read back.  Compacting the output again changes nothing.
    """
    out = out or run_folder(spark, "latest-spans")
    current = resolve_spans(table(spark, base, "span_versions")).withColumn("month", month_key("start_ms"))
    write_partitioned(current, out, SPAN_IDENTITY)
    current = spark.read.schema(current.schema).parquet(out)
    return current.select(*SPAN_IDENTITY, *LATEST_SPAN_FIELDS)


def latest_traces(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current version of every trace summary identity, plus ``start_ms``."""
    current = resolve_traces(table(spark, base, "trace_versions"))
    if out is not None:
        write_partitioned(current.withColumn("month", month_key("start_ms")), out, TRACE_IDENTITY)
        current = spark.read.parquet(out).drop("month")
    return current.select(*TRACE_IDENTITY, *LATEST_TRACE_FIELDS)


def build_traces(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Roll current spans up into one summary per trace.

    The trace table is written to ``out``, by default a folder that lasts as long as the
    session, partitioned by month of start;
    re-running over the same input replaces the same partitions with the same rows, and a
    trace whose start has moved to another month is stored there only.
    """
    out = out or run_folder(spark, "traces")
    traces = rollup_traces(current_spans(spark, base)).withColumn("month", month_key("start_time"))
    replace_rows(traces, out, "trace_id")
    return spark.read.schema(traces.schema).parquet(out).drop("month")


def normalize_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each received span row (one per ingest_seq) as a stored row."""
    stored = span_ops.normalize_spans(distinct_rows(table(spark, base, "span_versions")))
    return stored.select(
        "ingest_seq",
        "start_time",
        "end_time",
        "duration_ms",
        "total_tokens",
        "total_cost",
        "month",
        "hour",
        "input",
        "output",
        "reasoning",
    )


def context_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Per received span: context tokens used divided by the limit (0 if unknown)."""
    df = distinct_rows(table(spark, base, "span_versions"))
    return span_ops.with_context_utilization(df).select("ingest_seq", "context_utilization")


def clamp_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Per received span: confidence clamped into [0, 1], NULL kept."""
    df = distinct_rows(table(spark, base, "span_versions"))
    return span_ops.with_clamped_confidence(df).select("ingest_seq", "confidence")


def resolve_span_status(spark: SparkSession, base: str) -> DataFrame:
    """Per received span: its recorded and its resolved status."""
    df = distinct_rows(table(spark, base, "span_versions"))
    return span_ops.resolve_span_status(df).select(
        "ingest_seq", "status", "resolved_status", "error_type", "error_message"
    )


LATEST_SPANS_SQL = (
    "WITH"
    + CURRENT_SPANS_SQL
    + """
SELECT service_name, trace_id, start_ms, span_id, ingest_seq, created_at, start_time, end_time,
       status, name, output
FROM current_spans"""
)

LATEST_TRACES_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + """
SELECT service_name, start_ms, trace_id, ingest_seq, created_at, status, total_duration_ms,
       total_tokens, total_cost, error_count
FROM current_traces"""
)

TO_MS_SQL = "make_timestamp(CAST(round({c} * 1e6) AS BIGINT) - CAST(round({c} * 1e6) AS BIGINT) % 1000)"

BUILD_TRACES_SQL = (
    "WITH"
    + CURRENT_SPANS_SQL
    + """,
per_span AS (
  SELECT *,
    (SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(llm_calls) AS t(c)) AS tok,
    (SELECT coalesce(sum(coalesce(c.token_usage.prompt_tokens, 0) * 0.00003
                      + coalesce(c.token_usage.completion_tokens, 0) * 0.00006), 0)
       FROM unnest(llm_calls) AS t(c)) AS cost
  FROM current_spans
)
SELECT trace_id,
  coalesce(arg_min(service_name, (start_time, span_id)) FILTER (WHERE parent_span_id IS NULL),
           arg_min(service_name, (start_time, span_id, service_name))) AS service_name,
  arg_min(span_id, (start_time, span_id)) FILTER (WHERE parent_span_id IS NULL) AS root_span_id,
  """
    + TO_MS_SQL.format(c="min(start_time)")
    + """ AS start_time,
  """
    + TO_MS_SQL.format(c="max(end_time)")
    + """ AS end_time,
  coalesce((max(end_time) - min(start_time)) * 1000, 0) AS duration_ms,
  count(*) AS span_count,
  count(*) FILTER (WHERE status = 'error') AS error_count,
  CAST(sum(tok) AS BIGINT) AS total_tokens,
  CAST(sum(cost) AS DOUBLE) AS total_cost,
  CAST(sum(len(tool_calls)) AS BIGINT) AS total_tool_calls,
  CAST(sum(len(llm_calls)) AS BIGINT) AS total_llm_calls,
  CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_and(status = 'ok') THEN 'ok' ELSE 'unset' END
    AS status
FROM per_span GROUP BY trace_id
"""
)

NORMALIZE_SPANS_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_seq) * FROM span_versions)
SELECT ingest_seq,
  """ + TO_MS_SQL.format(c="start_time") + """ AS start_time,
  """ + TO_MS_SQL.format(c="end_time") + """ AS end_time,
  coalesce((end_time - start_time) * 1000, 0) AS duration_ms,
  CAST((SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(llm_calls) AS t(c)) AS BIGINT)
    AS total_tokens,
  CAST((SELECT coalesce(sum(coalesce(c.token_usage.prompt_tokens, 0) * 0.00003
        + coalesce(c.token_usage.completion_tokens, 0) * 0.00006), 0) FROM unnest(llm_calls) AS t(c)) AS DOUBLE)
    AS total_cost,
  CAST(year(""" + TO_MS_SQL.format(c="start_time") + """) * 100 + month(""" + TO_MS_SQL.format(c="start_time") + """)
    AS INTEGER) AS month,
  date_trunc('hour', """ + TO_MS_SQL.format(c="start_time") + """) AS hour,
  coalesce(input, '') AS input, coalesce(output, '') AS output, coalesce(reasoning, '') AS reasoning
FROM d"""

CONTEXT_UTILIZATION_SQL = """
SELECT DISTINCT ingest_seq,
  CASE WHEN context_tokens_limit = 0 THEN 0.0 ELSE context_tokens_used / context_tokens_limit END
    AS context_utilization
FROM span_versions"""

CLAMP_CONFIDENCE_SQL = """
SELECT DISTINCT ingest_seq, CASE WHEN confidence IS NULL THEN NULL ELSE greatest(0.0, least(1.0, confidence)) END
  AS confidence
FROM span_versions"""

RESOLVE_SPAN_STATUS_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_seq) * FROM span_versions),
r AS (
  SELECT *, CASE WHEN status = 'error' OR error_type IS NOT NULL THEN 'error'
                 WHEN status = 'unset' AND end_time IS NOT NULL THEN 'ok' ELSE status END AS resolved_status
  FROM d
)
SELECT ingest_seq, status, resolved_status,
  CASE WHEN resolved_status = 'error' THEN error_type END AS error_type,
  CASE WHEN resolved_status = 'error' THEN error_message END AS error_message
FROM r"""
