"""Ingest jobs: envelopes to stored span rows, with quarantine and batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.plans import dashboard
from spantide.plans.common import raw_table, run_folder, table
from spantide.session import stored
from spantide.sources import ingest, span_store
from spantide.sources.sinks import append_partitioned

STORED_KEY = ["service_name", "trace_id", "start_time", "span_id"]


def _store(spark: SparkSession, spans: DataFrame, out: str | None, quarantine: str | None, batches: DataFrame) -> DataFrame:
    """Append spans and rejects to their tables, by default in folders that last as long as the session."""
    ingest.rejected_records(batches).write.mode("append").parquet(quarantine or run_folder(spark, "rejects"))
    if out:  # the table may hold other spans
        spans = stored(spans)
        append_partitioned(spans, out, STORED_KEY)
        return spans
    folder = run_folder(spark, "spans")
    append_partitioned(spans, folder, STORED_KEY)
    return spark.read.schema(spans.schema).parquet(folder)


def ingest_span_batches(
    spark: SparkSession, base: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Accepted spans of nested-span envelopes (route /v1/ingest) as stored rows.

    They are appended to the span table ``out``, partitioned by month, and rejected bodies and
    spans to ``quarantine`` with reasons; both default to folders that last as long as the session.
    """
    batches = raw_table(spark, base, "span_batches").where(F.col("route") == F.lit(ingest.NESTED_ROUTE))
    spans = ingest.ingest_nested(batches)
    spans = _store(spark, spans, out, quarantine, batches)
    return spans.select(
        "batch_id",
        "span_index",
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        "kind",
        "status",
        "start_time",
        "end_time",
        "duration_ms",
        "service_name",
        "service_version",
        "total_tokens",
        "total_cost",
        "month",
        "created_at",
    )


def ingest_flat_spans(spark: SparkSession, base: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Accepted legacy flat spans (route /ingest) as stored rows, written like nested ones."""
    batches = raw_table(spark, base, "span_batches").where(F.col("route") == F.lit(ingest.FLAT_ROUTE))
    spans = ingest.ingest_flat(batches)
    spans = _store(spark, spans, out, quarantine, batches)
    return spans.select(
        "batch_id",
        "span_index",
        "trace_id",
        "span_id",
        "name",
        "kind",
        "status",
        "start_time",
        "end_time",
        "duration_ms",
        "service_name",
        F.size("llm_calls").alias("llm_call_count"),
        F.size("tool_calls").alias("tool_call_count"),
        "total_tokens",
        "total_cost",
        "month",
    )


def validate_records(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every rejected body or span of both routes with all its reasons.

    The rejects are appended to ``quarantine`` with their raw text, by default in a folder that
    lasts as long as the session.
    """
    rejects = stored(ingest.rejected_records(raw_table(spark, base, "span_batches")))
    rejects.write.mode("append").parquet(quarantine or run_folder(spark, "rejects"))
    return rejects.drop("raw")


def batch_report(spark: SparkSession, base: str) -> DataFrame:
    """Spans received, accepted and rejected per ingest batch."""
    return ingest.batch_report(raw_table(spark, base, "span_batches"))


def ingest_to_service_stats(
    spark: SparkSession, base: str, service_name: str | None = None, out: str | None = None
) -> DataFrame:
    """From raw ingest requests to each service's headline figures.

    Builds a store in the new folder ``out`` (by default one that lasts as long as the
    session): accepted spans, the traces built from them, and rejected bodies and spans
    with their reasons in ``quarantine``.  Every span and trace job can read it.
    """
    store = out or run_folder(spark, "ingested")
    batches = raw_table(spark, base, "span_batches")
    ingest.rejected_records(batches).write.parquet(f"{store}/quarantine")
    versions = span_store.ingested_versions(ingest.ingest_all(batches))
    span_store.append_spans(span_store.numbered_versions(versions, table(spark, base, "span_batches")), store)
    span_store.write_traces(span_store.trace_summaries(span_store.stored_spans(spark, store)), store)
    return dashboard.service_stats(spark, store, service_name)


# DuckDB statement stating what the nested-envelope ingest returns.

INGEST_SPAN_BATCHES_SQL = r"""
WITH bodies AS (
  SELECT batch_id, received_at, CAST(body AS JSON) AS doc FROM span_batches
  WHERE route = '/v1/ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.spans') = 'ARRAY'
),
elements AS (
  SELECT batch_id, received_at, doc->>'$.service_name' AS env_service, doc->>'$.service_version' AS env_version,
         unnest(CAST(json_extract(doc, '$.spans') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(doc, '$.spans') AS JSON[]), 1) - 1 AS span_index
  FROM bodies
),
checked AS (
  SELECT *,
    json_type(e) = 'OBJECT' AS is_object,
    coalesce(json_type(e, '$.trace_id'), 'NULL') <> 'NULL' AND coalesce(json_type(e, '$.span_id'), 'NULL') <> 'NULL'
      AND coalesce(json_type(e, '$.name'), 'NULL') <> 'NULL'
      AND coalesce(json_type(e, '$.start_time'), 'NULL') <> 'NULL' AS has_required,
    coalesce(json_type(e, '$.start_time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND coalesce(json_type(e, '$.end_time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AS times_ok,
    coalesce(json_type(e, '$.kind'), 'NULL') = 'NULL' OR (json_type(e, '$.kind') = 'VARCHAR' AND e->>'$.kind' IN
      ('agent', 'thought', 'tool_call', 'llm', 'decision', 'action', 'retrieval')) AS kind_ok,
    coalesce(json_type(e, '$.status'), 'NULL') = 'NULL' OR (json_type(e, '$.status') = 'VARCHAR' AND e->>'$.status' IN
      ('unset', 'ok', 'error')) AS status_ok
  FROM elements
),
accepted AS (
  SELECT *, TRY_CAST(e->>'$.start_time' AS DOUBLE) AS s, TRY_CAST(e->>'$.end_time' AS DOUBLE) AS t,
    CASE WHEN json_type(e, '$.llm_calls') = 'ARRAY' THEN CAST(json_extract(e, '$.llm_calls') AS JSON[]) ELSE [] END
      AS calls
  FROM checked WHERE is_object AND has_required AND times_ok AND kind_ok AND status_ok
),
stored AS (
  SELECT *,
    make_timestamp(CAST(round(s * 1e6) AS BIGINT) - CAST(round(s * 1e6) AS BIGINT) % 1000) AS start_ms,
    make_timestamp(CAST(round(t * 1e6) AS BIGINT) - CAST(round(t * 1e6) AS BIGINT) % 1000) AS end_ms
  FROM accepted
)
SELECT batch_id, CAST(span_index AS INTEGER) AS span_index, e->>'$.trace_id' AS trace_id, e->>'$.span_id' AS span_id,
  e->>'$.parent_span_id' AS parent_span_id, e->>'$.name' AS name, coalesce(e->>'$.kind', 'agent') AS kind,
  coalesce(e->>'$.status', 'unset') AS status, start_ms AS start_time, end_ms AS end_time,
  coalesce((t - s) * 1000, 0) AS duration_ms,
  coalesce(env_service, e->>'$.service_name', 'default') AS service_name,
  coalesce(env_version, e->>'$.service_version', '') AS service_version,
  CAST(coalesce(list_sum(list_transform(calls,
    lambda c: coalesce(TRY_CAST(c->>'$.token_usage.total_tokens' AS BIGINT), 0))), 0) AS BIGINT) AS total_tokens,
  CAST(coalesce(list_sum(list_transform(calls,
    lambda c: coalesce(TRY_CAST(c->>'$.token_usage.prompt_tokens' AS BIGINT), 0) * 0.00003
            + coalesce(TRY_CAST(c->>'$.token_usage.completion_tokens' AS BIGINT), 0) * 0.00006)), 0) AS DOUBLE)
    AS total_cost,
  CAST(year(start_ms) * 100 + month(start_ms) AS INTEGER) AS month,
  received_at AS created_at
FROM stored"""

VALIDATE_RECORDS_SQL = r"""
WITH checked AS (
  SELECT batch_id, route, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM span_batches
),
parsed AS (
  SELECT batch_id, route, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.spans') = 'ARRAY' THEN doc END
    AS doc, coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.spans') = 'ARRAY', false) AS good
  FROM checked
),
bad AS (SELECT batch_id, CAST(NULL AS INTEGER) AS span_index, route, ['bad_body'] AS reasons FROM parsed WHERE NOT good),
elements AS (
  SELECT batch_id, route, unnest(CAST(json_extract(doc, '$.spans') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(doc, '$.spans') AS JSON[]), 1) - 1 AS span_index
  FROM parsed WHERE good
),
typed AS (
  SELECT *, json_type(e) = 'OBJECT' AS obj,
    coalesce(json_type(e, '$.start_time'), 'NULL') AS st, coalesce(json_type(e, '$.end_time'), 'NULL') AS et
  FROM elements
),
reasoned AS (
  SELECT batch_id, CAST(span_index AS INTEGER) AS span_index, route, list_sort(list_distinct(list_filter([
    CASE WHEN NOT obj THEN 'not_object' END,
    CASE WHEN coalesce(json_type(e, '$.trace_id'), 'NULL') = 'NULL' THEN 'missing:trace_id' END,
    CASE WHEN coalesce(json_type(e, '$.span_id'), 'NULL') = 'NULL' THEN 'missing:span_id' END,
    CASE WHEN coalesce(json_type(e, '$.name'), 'NULL') = 'NULL' THEN 'missing:name' END,
    CASE WHEN st = 'NULL' THEN 'missing:start_time' END,
    CASE WHEN obj AND st <> 'NULL' AND NOT (st IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (route <> '/v1/ingest'
      AND st = 'VARCHAR' AND regexp_full_match(e->>'$.start_time',
        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
      AND TRY_CAST(e->>'$.start_time' AS TIMESTAMPTZ) IS NOT NULL)) THEN 'type:start_time' END,
    CASE WHEN obj AND et <> 'NULL' AND NOT (et IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (route <> '/v1/ingest'
      AND et = 'VARCHAR' AND regexp_full_match(e->>'$.end_time',
        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
      AND TRY_CAST(e->>'$.end_time' AS TIMESTAMPTZ) IS NOT NULL)) THEN 'type:end_time' END,
    CASE WHEN route = '/v1/ingest' AND obj AND coalesce(json_type(e, '$.kind'), 'NULL') <> 'NULL'
      AND NOT (json_type(e, '$.kind') = 'VARCHAR' AND e->>'$.kind' IN
        ('agent', 'thought', 'tool_call', 'llm', 'decision', 'action', 'retrieval')) THEN 'enum:kind' END,
    CASE WHEN route = '/v1/ingest' AND obj AND coalesce(json_type(e, '$.status'), 'NULL') <> 'NULL'
      AND NOT (json_type(e, '$.status') = 'VARCHAR' AND e->>'$.status' IN ('unset', 'ok', 'error'))
      THEN 'enum:status' END
  ], lambda r: r IS NOT NULL))) AS reasons
  FROM typed
)
SELECT * FROM bad
UNION ALL
SELECT * FROM reasoned WHERE len(reasons) > 0"""

FLAT_SPAN_ROWS_SQL = r"""
WITH bodies AS (
  SELECT batch_id, CAST(body AS JSON) AS doc FROM span_batches
  WHERE route = '/ingest' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.spans') = 'ARRAY'
),
elements AS (
  SELECT batch_id, doc->>'$.service_name' AS env_service, unnest(CAST(json_extract(doc, '$.spans') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(doc, '$.spans') AS JSON[]), 1) - 1 AS span_index
  FROM bodies
),
times AS (
  SELECT *,
    coalesce(json_type(e, '$.start_time'), 'NULL') AS st, coalesce(json_type(e, '$.end_time'), 'NULL') AS et,
    CASE WHEN coalesce(json_type(e, '$.start_time'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(round(TRY_CAST(e->>'$.start_time' AS DOUBLE) * 1e6) AS BIGINT)
         WHEN json_type(e, '$.start_time') = 'VARCHAR' AND regexp_full_match(e->>'$.start_time',
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
         THEN epoch_us(TRY_CAST(e->>'$.start_time' AS TIMESTAMPTZ)) END AS s_us,
    CASE WHEN coalesce(json_type(e, '$.end_time'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(round(TRY_CAST(e->>'$.end_time' AS DOUBLE) * 1e6) AS BIGINT)
         WHEN json_type(e, '$.end_time') = 'VARCHAR' AND regexp_full_match(e->>'$.end_time',
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
         THEN epoch_us(TRY_CAST(e->>'$.end_time' AS TIMESTAMPTZ)) END AS e_us,
    CASE WHEN coalesce(json_type(e, '$.start_time'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(e->>'$.start_time' AS DOUBLE)
         ELSE epoch_us(TRY_CAST(e->>'$.start_time' AS TIMESTAMPTZ)) / 1e6 END AS s_sec,
    CASE WHEN coalesce(json_type(e, '$.end_time'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(e->>'$.end_time' AS DOUBLE)
         ELSE epoch_us(TRY_CAST(e->>'$.end_time' AS TIMESTAMPTZ)) / 1e6 END AS e_sec
  FROM elements
),
accepted AS (
  SELECT *,
    TRY_CAST(e->>'$.input_tokens' AS BIGINT) AS it, TRY_CAST(e->>'$.output_tokens' AS BIGINT) AS ot,
    TRY_CAST(e->>'$.total_tokens' AS BIGINT) AS tt
  FROM times
  WHERE json_type(e) = 'OBJECT'
    AND coalesce(json_type(e, '$.trace_id'), 'NULL') <> 'NULL' AND coalesce(json_type(e, '$.span_id'), 'NULL') <> 'NULL'
    AND coalesce(json_type(e, '$.name'), 'NULL') <> 'NULL' AND st <> 'NULL' AND s_us IS NOT NULL
    AND (et = 'NULL' OR e_us IS NOT NULL)
),
flagged AS (
  SELECT *, (e->>'$.model') IS NOT NULL OR it IS NOT NULL OR ot IS NOT NULL OR tt IS NOT NULL AS has_call,
    make_timestamp(s_us - s_us % 1000) AS start_ms,
    CASE WHEN e_us IS NOT NULL THEN make_timestamp(e_us - e_us % 1000) END AS end_ms
  FROM accepted
)
SELECT batch_id, CAST(span_index AS INTEGER) AS span_index, e->>'$.trace_id' AS trace_id, e->>'$.span_id' AS span_id,
  e->>'$.name' AS name, coalesce(e->>'$.kind', 'agent') AS kind, coalesce(e->>'$.status', 'ok') AS status,
  start_ms AS start_time, end_ms AS end_time,
  coalesce(TRY_CAST(e->>'$.duration_ms' AS DOUBLE), (e_sec - s_sec) * 1000, 0) AS duration_ms,
  coalesce(env_service, 'default') AS service_name,
  CAST(CASE WHEN has_call THEN 1 ELSE 0 END AS INTEGER) AS llm_call_count,
  CAST(CASE WHEN json_type(e, '$.tools_called') = 'ARRAY' THEN json_array_length(e, '$.tools_called') ELSE 0 END
    AS INTEGER) AS tool_call_count,
  CAST(CASE WHEN has_call THEN coalesce(tt, coalesce(it, 0) + coalesce(ot, 0)) ELSE 0 END AS BIGINT) AS total_tokens,
  coalesce(TRY_CAST(e->>'$.cost' AS DOUBLE),
    CASE WHEN has_call THEN CAST(coalesce(it, 0) * 0.00003 + coalesce(ot, 0) * 0.00006 AS DOUBLE) END, 0.0)
    AS total_cost,
  CAST(year(start_ms) * 100 + month(start_ms) AS INTEGER) AS month"""

INGEST_FLAT_SPANS_SQL = FLAT_SPAN_ROWS_SQL + "\nFROM flagged"

BATCH_REPORT_SQL = (
    "WITH rejected AS (" + VALIDATE_RECORDS_SQL + """),
counts AS (
  SELECT batch_id, count(*) FILTER (WHERE span_index IS NOT NULL) AS n_rejected FROM rejected GROUP BY batch_id
),
sizes AS (
  SELECT batch_id, route, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM span_batches
)
SELECT s.batch_id, s.route,
  CASE WHEN json_type(s.doc) = 'OBJECT' AND json_type(s.doc, '$.spans') = 'ARRAY'
       THEN CAST(json_array_length(s.doc, '$.spans') AS BIGINT) END AS received,
  CAST(CASE WHEN json_type(s.doc) = 'OBJECT' AND json_type(s.doc, '$.spans') = 'ARRAY'
       THEN json_array_length(s.doc, '$.spans') - coalesce(c.n_rejected, 0) ELSE 0 END AS BIGINT) AS accepted,
  CAST(coalesce(c.n_rejected, 0) AS BIGINT) AS rejected
FROM sizes s LEFT JOIN counts c USING (batch_id)"""
)

INGESTED_TRACES_SQL = (
    " nested AS (" + INGEST_SPAN_BATCHES_SQL + """),
flat AS (""" + FLAT_SPAN_ROWS_SQL + """, e->>'$.parent_span_id' AS parent_span_id
FROM flagged),
stored AS (
  SELECT batch_id, span_index, trace_id, span_id, parent_span_id, service_name, status, start_time, end_time,
    total_tokens, total_cost FROM nested
  UNION ALL
  SELECT batch_id, span_index, trace_id, span_id, parent_span_id, service_name, status, start_time, end_time,
    total_tokens, total_cost FROM flat
),
spans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY service_name, trace_id, start_time, span_id
                                   ORDER BY received_at DESC, batch_id DESC, span_index DESC) AS rn
    FROM stored s JOIN span_batches USING (batch_id)) WHERE rn = 1
),
traces AS (
  SELECT trace_id,
    coalesce(arg_min(service_name, (start_time, span_id)) FILTER (WHERE parent_span_id IS NULL),
             arg_min(service_name, (start_time, span_id, service_name))) AS service_name,
    bool_or(status = 'error') AS failed, min(start_time) AS start_time,
    coalesce((epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1000, 0) AS ms,
    sum(total_tokens) AS tokens, sum(total_cost) AS cost
  FROM spans GROUP BY trace_id
)"""
)

INGEST_TO_SERVICE_STATS_SQL = (
    "WITH" + INGESTED_TRACES_SQL + """
SELECT t.service_name, count(*) AS total_traces,
  (SELECT count(*) FROM spans s WHERE s.service_name = t.service_name) AS total_spans,
  count(*) FILTER (WHERE failed) AS error_traces, count(*) FILTER (WHERE failed) / count(*) AS error_rate,
  avg(ms) AS avg_duration_ms, quantile_cont(ms, 0.5) AS p50_duration_ms, quantile_cont(ms, 0.95) AS p95_duration_ms,
  quantile_cont(ms, 0.99) AS p99_duration_ms, CAST(sum(tokens) AS BIGINT) AS total_tokens, sum(cost) AS total_cost
FROM traces t GROUP BY t.service_name"""
)
