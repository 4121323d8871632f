"""Call-tree jobs: resolved trees, root causes, self time, critical paths, and
records attached to their spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantide.operators import records, tree
from spantide.plans.common import CURRENT_SPANS_SQL, current_spans, raw_table, run_folder
from spantide.sources import span_store
from spantide.tables import table_path


def span_tree(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth and path of every current span; broken or looping chains flagged."""
    return tree.span_tree(current_spans(spark, base))


def root_cause_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per trace with failures, the deepest failed span of its call tree."""
    return tree.root_cause_spans(current_spans(spark, base))


def span_self_time(spark: SparkSession, base: str) -> DataFrame:
    """Per span, the time not covered by its children."""
    return tree.span_self_time(current_spans(spark, base))


def critical_path(spark: SparkSession, base: str) -> DataFrame:
    """The chain of spans that set each trace's end-to-end latency."""
    return tree.critical_path(current_spans(spark, base))


def attach_span_records(spark: SparkSession, base: str) -> DataFrame:
    """Current spans with the calls, events and values logged against them."""
    return records.attach_span_records(current_spans(spark, base), raw_table(spark, base, "span_records"))


def records_to_traces(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trace summaries in which the calls logged against open spans count.

    The completed spans, with the logged calls, events and alternatives themselves, are
    stored in the new folder ``out`` (by default one that lasts as long as the session),
    where every span job can read them.
    """
    store = out or run_folder(spark, "completed-spans")
    completed = records.complete_spans(current_spans(spark, base), raw_table(spark, base, "span_records"))
    span_store.append_spans(span_store.with_totals(completed.drop("start_ms")), store)
    return records.completed_traces(spark.read.parquet(table_path(store, "span_versions")))


SPAN_SELF_TIME_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
pairs AS (
  SELECT p.trace_id, p.span_id, p.service_name, p.start_ms, c.start_time AS cs, c.end_time AS ce,
         p.start_time AS ps, p.end_time AS pe
  FROM current_spans p JOIN current_spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
),
clipped AS (
  SELECT trace_id, span_id, service_name, start_ms, greatest(cs, ps) AS s, least(ce, pe) AS e
  FROM pairs WHERE ce IS NOT NULL AND pe IS NOT NULL AND least(ce, pe) > greatest(cs, ps)
),
swept AS (
  SELECT *, max(e) OVER (PARTITION BY trace_id, span_id, service_name, start_ms ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM clipped
),
covered AS (
  SELECT trace_id, span_id, service_name, start_ms,
         sum(greatest(0, e - greatest(s, coalesce(reach, s)))) * 1000 AS child_ms
  FROM swept GROUP BY ALL
),
kids AS (SELECT trace_id, span_id, service_name, start_ms, count(*) AS children FROM pairs GROUP BY ALL)
SELECT s.trace_id, s.span_id, s.service_name, s.start_ms, CAST(coalesce(k.children, 0) AS BIGINT) AS children,
  (s.end_time - s.start_time) * 1000 AS duration_ms,
  CASE WHEN s.end_time IS NOT NULL THEN coalesce(c.child_ms, 0) END AS child_ms,
  (s.end_time - s.start_time) * 1000 - CASE WHEN s.end_time IS NOT NULL THEN coalesce(c.child_ms, 0) END AS self_ms
FROM current_spans s
LEFT JOIN covered c USING (trace_id, span_id, service_name, start_ms)
LEFT JOIN kids k USING (trace_id, span_id, service_name, start_ms)"""
)

ATTACH_SPAN_RECORDS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
recs AS (SELECT DISTINCT ON (trace_id, span_id, seq) * FROM span_records),
per_span AS (
  SELECT trace_id, span_id,
    count(*) FILTER (WHERE record_type = 'llm_call') AS n_llm,
    count(*) FILTER (WHERE record_type = 'tool_call') AS n_tool,
    count(*) FILTER (WHERE record_type = 'event') AS n_event,
    list(json_extract_string(payload, '$.value') ORDER BY seq) FILTER (WHERE record_type = 'alternative') AS alts,
    max(seq) FILTER (WHERE record_type = 'reasoning') AS r_seq,
    arg_max_null(json_extract_string(payload, '$.text'), seq) FILTER (WHERE record_type = 'reasoning') AS r_text,
    max(seq) FILTER (WHERE record_type = 'confidence') AS c_seq,
    arg_max_null(TRY_CAST(json_extract_string(payload, '$.value') AS DOUBLE), seq)
      FILTER (WHERE record_type = 'confidence') AS c_value,
    coalesce(sum(coalesce(TRY_CAST(json_extract_string(payload, '$.token_usage.total_tokens') AS BIGINT), 0))
      FILTER (WHERE record_type = 'llm_call'), 0) AS r_tokens
  FROM recs GROUP BY trace_id, span_id
)
SELECT s.service_name, s.trace_id, s.start_ms, s.span_id,
  CAST(len(s.llm_calls) + n_llm AS INTEGER) AS llm_calls_count,
  CAST(len(s.tool_calls) + n_tool AS INTEGER) AS tool_calls_count,
  CAST(len(s.events) + n_event AS INTEGER) AS events_count,
  list_concat(coalesce(s.alternatives, []), coalesce(alts, [])) AS alternatives,
  CASE WHEN r_seq IS NOT NULL THEN coalesce(r_text, '') ELSE coalesce(s.reasoning, '') END AS reasoning,
  CASE WHEN c_seq IS NOT NULL THEN greatest(0.0, least(1.0, c_value)) ELSE s.confidence END AS confidence,
  CAST((SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(s.llm_calls) AS t(c)) + r_tokens
       AS BIGINT) AS total_tokens
FROM current_spans s JOIN per_span USING (trace_id, span_id)"""
)

_TREE_WALK = """,
nodes AS (
  SELECT trace_id, span_id, arg_max_null(parent_span_id, (created_at, ingest_seq)) AS parent,
         arg_max_null(status, (created_at, ingest_seq)) AS status,
         arg_max_null(struct_pack(name, error_type, error_message, start_time), (created_at, ingest_seq)) AS r
  FROM current_spans GROUP BY trace_id, span_id
),
walk AS (
  SELECT trace_id, span_id, span_id AS root, 0 AS depth, [span_id] AS path FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.trace_id, n.span_id, w.root, w.depth + 1, list_append(w.path, n.span_id)
  FROM nodes n JOIN walk w ON n.trace_id = w.trace_id AND n.parent = w.span_id
),
tree AS (
  SELECT n.*, w.root AS root_span_id, CAST(w.depth AS INTEGER) AS depth, w.path, w.span_id IS NULL AS orphan
  FROM nodes n LEFT JOIN walk w USING (trace_id, span_id)
)"""

SPAN_TREE_SQL = (
    "WITH RECURSIVE" + CURRENT_SPANS_SQL + _TREE_WALK + """
SELECT trace_id, span_id, root_span_id, depth, path, orphan FROM tree"""
)

ROOT_CAUSE_SPANS_SQL = (
    "WITH RECURSIVE" + CURRENT_SPANS_SQL + _TREE_WALK + """,
failed AS (SELECT * FROM tree WHERE status = 'error'),
pick AS (
  SELECT trace_id, arg_min(struct_pack(span_id, depth, r), (-depth, r.start_time, span_id)) AS p
  FROM failed WHERE NOT orphan GROUP BY trace_id
)
SELECT trace_id, p.span_id AS span_id, p.depth AS depth, p.r.name AS name, p.r.error_type AS error_type,
  p.r.error_message AS error_message, (SELECT count(*) FROM failed f WHERE f.trace_id = pick.trace_id) AS failed_spans
FROM pick"""
)

_LOGGED_COUNT = """CASE WHEN record_type = 'llm_call' AND json_valid(payload)
           AND json_type(payload, '$.token_usage.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(payload->>'$.token_usage.{0}' AS BIGINT) ELSE 0 END"""

RECORDS_TO_TRACES_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
recs AS (SELECT DISTINCT ON (trace_id, span_id, seq) * FROM span_records),
logged AS (
  SELECT trace_id, span_id, count(*) AS n, count(*) FILTER (WHERE record_type = 'llm_call') AS n_llm,
    count(*) FILTER (WHERE record_type = 'tool_call') AS n_tool,
    sum(""" + _LOGGED_COUNT.format("total_tokens") + """) AS tok,
    sum(""" + _LOGGED_COUNT.format("prompt_tokens") + """) * 0.00003
      + sum(""" + _LOGGED_COUNT.format("completion_tokens") + """) * 0.00006 AS cost
  FROM recs GROUP BY ALL
),
own AS (
  SELECT s.*, l.n, l.n_llm, l.n_tool, l.tok, l.cost,
    (SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(llm_calls) AS t(c)) AS own_tok,
    (SELECT coalesce(sum(coalesce(c.token_usage.prompt_tokens, 0) * 0.00003
                      + coalesce(c.token_usage.completion_tokens, 0) * 0.00006), 0)
       FROM unnest(llm_calls) AS t(c)) AS own_cost
  FROM current_spans s LEFT JOIN logged l USING (trace_id, span_id)
)
SELECT trace_id,
  coalesce(arg_min(service_name, (start_time, span_id)) FILTER (WHERE parent_span_id IS NULL),
           arg_min(service_name, (start_time, span_id, service_name))) AS service_name,
  count(*) AS span_count, count(*) FILTER (WHERE status = 'error') AS error_count,
  CAST(sum(coalesce(n, 0)) AS BIGINT) AS attached_records,
  CAST(sum(len(llm_calls) + coalesce(n_llm, 0)) AS BIGINT) AS total_llm_calls,
  CAST(sum(len(tool_calls) + coalesce(n_tool, 0)) AS BIGINT) AS total_tool_calls,
  CAST(sum(own_tok + coalesce(tok, 0)) AS BIGINT) AS total_tokens,
  CAST(sum(own_cost + coalesce(cost, 0)) AS DOUBLE) AS total_cost,
  CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_and(status = 'ok') THEN 'ok' ELSE 'unset' END AS status
FROM own GROUP BY trace_id"""
)
