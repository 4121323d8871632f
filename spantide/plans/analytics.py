"""Analytics jobs over the store: cost, tools, failures, versions, experiments,
service levels, degradation, context pressure, models, steps and log quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantide.operators import analytics, workflow
from spantide.operators.versions import distinct_rows
from spantide.plans.common import CURRENT_SPANS_SQL, CURRENT_TRACES_SQL, current_spans, current_traces, table

# Latency threshold used by the service-level report when none is given.
DEFAULT_SLA_MS = 10_000.0
# Instant at which unfinished steps are looked for when none is given.
DEFAULT_AS_OF = "2026-05-01 00:00:00"


def cost_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Token use and estimated cost per service, provider and model."""
    return analytics.cost_by_model(current_spans(spark, base))


def cost_by_model_daily(spark: SparkSession, base: str) -> DataFrame:
    """Token use and estimated cost per service, UTC day, provider and model."""
    return analytics.cost_by_model(current_spans(spark, base), by_day=True)


def tool_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Calls, failures and latency percentiles per tool name."""
    return analytics.tool_latency_stats(current_spans(spark, base))


def failure_patterns(spark: SparkSession, base: str) -> DataFrame:
    """The most frequent failures per service, error type and message."""
    return analytics.failure_patterns(current_spans(spark, base))


def version_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Error rate, latency, tokens and cost per service version."""
    return analytics.version_comparison(current_spans(spark, base))


def experiment_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Outcome, latency and cost per service and experiment tag."""
    return analytics.experiment_comparison(current_traces(spark, base))


def sla_attainment(spark: SparkSession, base: str, threshold_ms: float = DEFAULT_SLA_MS) -> DataFrame:
    """Share of traces per service and day that succeeded within ``threshold_ms``."""
    return analytics.sla_attainment(current_traces(spark, base), threshold_ms)


def degradation_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Service hours whose mean duration is far above the previous 24 hours."""
    return analytics.degradation_alerts(current_traces(spark, base))


def context_pressure(spark: SparkSession, base: str) -> DataFrame:
    """How close spans come to the model context window, per service."""
    return analytics.context_pressure(current_spans(spark, base))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Span count, failure rate, latency and tokens per call per LLM."""
    return analytics.model_comparison(current_spans(spark, base))


def step_profile(spark: SparkSession, base: str) -> DataFrame:
    """Runs, failures, open spans and time per service, kind and step name."""
    return analytics.step_profile(current_spans(spark, base))


def ingest_lag(spark: SparkSession, base: str) -> DataFrame:
    """Receipt delay percentiles and late share per service and day."""
    return analytics.ingest_lag(distinct_rows(table(spark, base, "span_versions")))


def version_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, re-deliveries, superseded versions and identities per receipt day."""
    return analytics.version_audit(table(spark, base, "span_versions"))


def reconcile_trace_totals(spark: SparkSession, base: str) -> DataFrame:
    """Supplied trace totals against totals recomputed from stored spans."""
    return analytics.reconcile_trace_totals(table(spark, base, "trace_versions"), current_spans(spark, base))


def confidence_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Whether stated confidence can be trusted, per service and confidence band."""
    return analytics.confidence_calibration(current_spans(spark, base))


def workflow_graph(spark: SparkSession, base: str) -> DataFrame:
    """Which steps call which, and where failures spread to the caller."""
    return workflow.workflow_graph(workflow.newest_steps(table(spark, base, "span_versions")))


def stuck_steps(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The innermost steps still open at ``as_of`` (UTC), on which unfinished runs hang."""
    return workflow.stuck_steps(workflow.newest_steps(table(spark, base, "span_versions")), as_of)


_CALL_COST = (
    "coalesce(c.token_usage.prompt_tokens, 0) * 0.00003 + coalesce(c.token_usage.completion_tokens, 0) * 0.00006"
)

COST_BY_MODEL_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
calls AS (SELECT service_name, unnest(llm_calls) AS c FROM current_spans)
SELECT service_name, coalesce(c.provider, '') AS provider, coalesce(c.model, 'unknown') AS model,
  count(*) AS calls, count(*) FILTER (WHERE c.error IS NOT NULL) AS failed_calls,
  CAST(sum(coalesce(c.token_usage.prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
  CAST(sum(coalesce(c.token_usage.completion_tokens, 0)) AS BIGINT) AS completion_tokens,
  CAST(sum(coalesce(c.token_usage.total_tokens, 0)) AS BIGINT) AS total_tokens,
  CAST(sum(""" + _CALL_COST + """) AS DOUBLE) AS cost
FROM calls GROUP BY ALL"""
)

COST_BY_MODEL_DAILY_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
calls AS (SELECT service_name, CAST(start_ms AS DATE) AS day, unnest(llm_calls) AS c FROM current_spans)
SELECT service_name, day, coalesce(c.provider, '') AS provider, coalesce(c.model, 'unknown') AS model,
  count(*) AS calls, count(*) FILTER (WHERE c.error IS NOT NULL) AS failed_calls,
  CAST(sum(coalesce(c.token_usage.prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
  CAST(sum(coalesce(c.token_usage.completion_tokens, 0)) AS BIGINT) AS completion_tokens,
  CAST(sum(coalesce(c.token_usage.total_tokens, 0)) AS BIGINT) AS total_tokens,
  CAST(sum(""" + _CALL_COST + """) AS DOUBLE) AS cost
FROM calls GROUP BY ALL"""
)

TOOL_LATENCY_STATS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
calls AS (SELECT unnest(tool_calls) AS c FROM current_spans)
SELECT coalesce(c.name, '') AS tool_name, count(*) AS calls,
  count(*) FILTER (WHERE c.error IS NOT NULL) AS failed,
  count(*) FILTER (WHERE c.error IS NOT NULL) / count(*) AS failure_rate,
  avg(c.duration_ms) AS avg_ms, quantile_cont(c.duration_ms, 0.5) AS p50_ms,
  quantile_cont(c.duration_ms, 0.95) AS p95_ms
FROM calls GROUP BY 1"""
)

FAILURE_PATTERNS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT service_name, error_type, error_message, count(*) AS spans, count(DISTINCT trace_id) AS traces,
  min(start_ms) AS first_seen, max(start_ms) AS last_seen
FROM current_spans WHERE status = 'error' GROUP BY ALL"""
)

_SPAN_TOKENS = "(SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(llm_calls) AS t(c))"
_SPAN_COST = "(SELECT coalesce(sum(" + _CALL_COST + "), 0) FROM unnest(llm_calls) AS t(c))"

VERSION_COMPARISON_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT service_name, coalesce(service_version, '') AS service_version, count(*) AS spans,
  count(*) FILTER (WHERE status = 'error') AS error_spans,
  count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
  quantile_cont((end_time - start_time) * 1000, 0.95) AS p95_duration_ms,
  CAST(sum(""" + _SPAN_TOKENS + """) AS BIGINT) AS total_tokens,
  CAST(sum(""" + _SPAN_COST + """) AS DOUBLE) AS total_cost
FROM current_spans GROUP BY 1, 2"""
)

EXPERIMENT_COMPARISON_SQL = (
    "WITH" + CURRENT_TRACES_SQL + """
SELECT service_name, tags['experiment'] AS experiment, count(*) AS traces,
  avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate,
  avg(total_duration_ms) AS avg_duration_ms, quantile_cont(total_duration_ms, 0.95) AS p95_duration_ms,
  avg(total_tokens) AS avg_tokens, avg(total_cost) AS avg_cost
FROM current_traces WHERE map_contains(tags, 'experiment') GROUP BY 1, 2"""
)

SLA_ATTAINMENT_SQL = (
    "WITH" + CURRENT_TRACES_SQL + """
SELECT service_name, CAST(start_ms AS DATE) AS day, count(*) AS traces,
  count(*) FILTER (WHERE status <> 'error' AND total_duration_ms <= 10000) AS within_sla,
  count(*) FILTER (WHERE status <> 'error' AND total_duration_ms <= 10000) / count(*) AS attainment
FROM current_traces GROUP BY 1, 2"""
)

DEGRADATION_ALERTS_SQL = (
    "WITH" + CURRENT_TRACES_SQL + """,
hourly AS (
  SELECT service_name, date_trunc('hour', start_ms) AS hour, sum(total_duration_ms) / count(*) AS avg_ms
  FROM current_traces GROUP BY 1, 2
),
base AS (
  SELECT h.service_name, h.hour, h.avg_ms, count(b.avg_ms) AS n, avg(b.avg_ms) AS m, stddev_pop(b.avg_ms) AS s
  FROM hourly h LEFT JOIN hourly b
    ON b.service_name = h.service_name AND b.hour >= h.hour - INTERVAL 24 HOUR AND b.hour < h.hour
  GROUP BY 1, 2, 3
)
SELECT service_name, hour, avg_ms, CAST(n AS INTEGER) AS baseline_hours,
  CASE WHEN n >= 3 THEN m END AS baseline_mean, CASE WHEN n >= 3 THEN s END AS baseline_std,
  CASE WHEN n >= 3 AND s <> 0 THEN (avg_ms - m) / s END AS z,
  coalesce(CASE WHEN n >= 3 AND s <> 0 THEN (avg_ms - m) / s END > 3, false) AS alert
FROM base"""
)

CONTEXT_PRESSURE_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
m AS (SELECT service_name, context_tokens_used / context_tokens_limit AS u FROM current_spans
      WHERE context_tokens_limit > 0)
SELECT service_name, count(*) AS spans, count(*) FILTER (WHERE u >= 0.9) AS over_90,
  count(*) FILTER (WHERE u >= 0.9) / count(*) AS share_over_90, max(u) AS max_utilization,
  count(*) FILTER (WHERE u > 1) AS over_limit
FROM m GROUP BY 1"""
)

MODEL_COMPARISON_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
calls AS (
  SELECT service_name, trace_id, start_ms, span_id, status, (end_time - start_time) * 1000 AS ms,
         unnest(llm_calls) AS c FROM current_spans
),
per_span AS (
  SELECT service_name, trace_id, start_ms, span_id, status, ms, coalesce(c.provider, '') AS provider,
    coalesce(c.model, 'unknown') AS model, count(*) AS n, sum(coalesce(c.token_usage.total_tokens, 0)) AS tok
  FROM calls GROUP BY ALL
)
SELECT provider, model, count(*) AS spans, avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate,
  quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, sum(tok) / sum(n) AS tokens_per_call
FROM per_span GROUP BY 1, 2"""
)

STEP_PROFILE_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT service_name, kind, name, count(*) AS spans, count(*) FILTER (WHERE status = 'error') AS errors,
  count(*) FILTER (WHERE end_time IS NULL) AS open,
  coalesce(sum((end_time - start_time) * 1000), 0) AS total_ms,
  quantile_cont((end_time - start_time) * 1000, 0.95) AS p95_ms
FROM current_spans GROUP BY 1, 2, 3"""
)

INGEST_LAG_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_seq) * FROM span_versions),
l AS (SELECT service_name, CAST(created_at AS DATE) AS day,
        epoch_us(created_at) / 1e6 - coalesce(end_time, start_time) AS lag FROM d)
SELECT service_name, day, count(*) AS rows, quantile_cont(lag, 0.5) AS p50_lag_s,
  quantile_cont(lag, 0.95) AS p95_lag_s, count(*) FILTER (WHERE lag > 3600) AS late_rows,
  count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share
FROM l GROUP BY 1, 2"""

VERSION_AUDIT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (ingest_seq) *, make_timestamp(CAST(round(start_time * 1e6) AS BIGINT)
      - CAST(round(start_time * 1e6) AS BIGINT) % 1000) AS start_ms FROM span_versions
),
r AS (
  SELECT CAST(created_at AS DATE) AS day,
    row_number() OVER (PARTITION BY service_name, trace_id, start_ms, span_id
                       ORDER BY created_at DESC, ingest_seq DESC) = 1 AS cur FROM d
),
v AS (SELECT day, count(*) FILTER (WHERE NOT cur) AS superseded, count(*) FILTER (WHERE cur) AS identities
      FROM r GROUP BY 1),
a AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS rows, count(DISTINCT ingest_seq) AS distinct_rows
      FROM span_versions GROUP BY 1)
SELECT day, rows, rows - distinct_rows AS redelivered, distinct_rows,
  CAST(coalesce(superseded, 0) AS BIGINT) AS superseded, CAST(coalesce(identities, 0) AS BIGINT) AS identities
FROM a LEFT JOIN v USING (day)"""

RECONCILE_TRACE_TOTALS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
sup AS (
  SELECT * FROM (SELECT trace_id, total_tokens, error_count, status,
     row_number() OVER (PARTITION BY trace_id ORDER BY created_at DESC, ingest_seq DESC) AS rn
     FROM trace_versions) WHERE rn = 1
),
comp AS (
  SELECT trace_id, CAST(sum(""" + _SPAN_TOKENS + """) AS BIGINT) AS tok,
    count(*) FILTER (WHERE status = 'error') AS errs,
    CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_and(status = 'ok') THEN 'ok' ELSE 'unset' END AS st
  FROM current_spans GROUP BY 1
)
SELECT coalesce(sup.trace_id, comp.trace_id) AS trace_id, sup.trace_id IS NOT NULL AS has_summary,
  comp.trace_id IS NOT NULL AS has_spans, sup.total_tokens AS supplied_tokens, comp.tok AS computed_tokens,
  comp.tok - sup.total_tokens AS token_diff, sup.error_count AS supplied_errors, comp.errs AS computed_errors,
  comp.errs - sup.error_count AS error_diff, sup.status AS supplied_status, comp.st AS computed_status,
  sup.status = comp.st AS status_match
FROM sup FULL OUTER JOIN comp ON sup.trace_id = comp.trace_id"""
)

CONFIDENCE_CALIBRATION_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
stated AS (
  SELECT service_name, greatest(0.0, least(1.0, confidence)) AS c, CASE WHEN status = 'ok' THEN 1.0 ELSE 0.0 END AS good
  FROM current_spans WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND status IN ('ok', 'error')
)
SELECT service_name, CAST(len(list_filter(range(1, 10), lambda b: c >= b / 10)) AS INTEGER) AS band,
  count(*) AS spans, avg(c) AS mean_confidence, avg(good) AS success_rate, avg(c) - avg(good) AS gap
FROM stated GROUP BY 1, 2"""
)

NEWEST_STEPS_SQL = """
steps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY created_at DESC, ingest_seq DESC) AS rn
    FROM span_versions) WHERE rn = 1
)"""

WORKFLOW_GRAPH_SQL = (
    "WITH" + NEWEST_STEPS_SQL + """
SELECT c.service_name, p.kind AS parent_kind, p.name AS parent_name, c.kind, c.name, count(*) AS calls,
  count(DISTINCT c.trace_id) AS traces, count(*) FILTER (WHERE c.status = 'error') AS failed,
  count(*) FILTER (WHERE c.status = 'error' AND p.status = 'error') AS spread,
  count(*) FILTER (WHERE c.status = 'error' AND p.status = 'error')
    / nullif(count(*) FILTER (WHERE c.status = 'error'), 0) AS spread_rate
FROM steps c JOIN steps p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
GROUP BY ALL"""
)

STUCK_STEPS_SQL = (
    "WITH" + NEWEST_STEPS_SQL + """,
running AS (SELECT * FROM steps WHERE end_time IS NULL AND start_time <= epoch(TIMESTAMP '""" + DEFAULT_AS_OF + """'))
SELECT r.trace_id, r.span_id, r.service_name, r.kind, r.name, p.name AS parent_name,
  (epoch(TIMESTAMP '""" + DEFAULT_AS_OF + """') - r.start_time) * 1000 AS elapsed_ms
FROM running r LEFT JOIN steps p ON p.trace_id = r.trace_id AND p.span_id = r.parent_span_id
WHERE NOT EXISTS (SELECT 1 FROM running c
                  WHERE c.trace_id = r.trace_id AND c.parent_span_id = r.span_id AND c.span_id <> r.span_id)"""
)
