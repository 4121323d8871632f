"""Explore jobs: trace lists and pages, lookups, span views, timelines and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.operators import explore, search
from spantide.operators.skew import numbered
from spantide.operators.versions import latest_by_trace_id, latest_spans as resolve_spans, prefilter_identity
from spantide.operators.versions import latest_traces as resolve_traces
from spantide.plans.common import CURRENT_SPANS_SQL, CURRENT_TRACES_SQL, current_spans, current_traces, table
from spantide.plans.dashboard import DEFAULT_AS_OF
from spantide.functions import epoch_to_ms_timestamp

# Query text used when a search job is run without one.
DEFAULT_QUERY = "timeout error"


def _spans_for(spark: SparkSession, base: str):
    versions = table(spark, base, "span_versions")

    def current_of(ids: DataFrame, bound: int) -> DataFrame:
        return resolve_spans(explore.spans_of(versions, ids, bound))

    return current_of


def _traces_in(spark: SparkSession, base: str, service_name=None, start_from=None, start_to=None) -> DataFrame:
    """Current traces, narrowed by service and start before version resolution."""
    versions = prefilter_identity(table(spark, base, "trace_versions"), service_name, start_from, start_to)
    return resolve_traces(versions)


def filter_traces(
    spark: SparkSession, base: str, service_name=None, status=None, start_from=None, start_to=None
) -> DataFrame:
    """Current traces by optional service, status and inclusive start range."""
    kept = explore.filter_traces(_traces_in(spark, base, service_name, start_from, start_to), service_name, status,
                                 start_from, start_to)
    return kept.select("service_name", "start_ms", "trace_id", "status", "total_duration_ms")


def page_traces(
    spark: SparkSession,
    base: str,
    service_name=None,
    status=None,
    start_from=None,
    start_to=None,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """One page of the newest-first trace list with the total and a more-pages flag."""
    if not isinstance(page, int) or page < 1 or not isinstance(page_size, int) or page_size < 1:
        raise ValueError("page and page_size must be integers of at least 1")
    traces = _traces_in(spark, base, service_name, start_from, start_to)
    filtered = explore.filter_traces(traces, service_name, status, start_from, start_to)
    offset = (page - 1) * page_size
    rows = explore.trace_page(filtered, _spans_for(spark, base), offset, page_size)
    return rows.withColumn("has_more", F.lit(offset + page_size) < F.col("total"))


def list_traces(
    spark: SparkSession, base: str, service_name=None, status=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """The newest-first trace list by limit (1 to 1000) and offset (0 or more)."""
    if not isinstance(limit, int) or not 1 <= limit <= 1000:
        raise ValueError("limit must be an integer from 1 to 1000")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be a non-negative integer")
    filtered = explore.filter_traces(_traces_in(spark, base, service_name), service_name, status)
    return explore.trace_page(filtered, _spans_for(spark, base), offset, limit).drop("total")


def _newest_trace_id(trace_versions: DataFrame) -> DataFrame:
    return trace_versions.agg(F.max_by("trace_id", F.struct("created_at", "ingest_seq")).alias("trace_id"))


def lookup_trace(spark: SparkSession, base: str, trace_id: str | None = None) -> DataFrame:
    """The current summary of one trace, or no row.

    Without ``trace_id`` the most recently received trace is looked up.
    """
    versions = table(spark, base, "trace_versions")
    if trace_id is None:
        wanted = versions.join(F.broadcast(_newest_trace_id(versions)), "trace_id", "left_semi")
    else:
        wanted = versions.where(F.col("trace_id") == F.lit(trace_id))
    row = latest_by_trace_id(wanted)
    return row.select(
        "trace_id",
        "service_name",
        epoch_to_ms_timestamp("start_time").alias("start_ms"),
        epoch_to_ms_timestamp("end_time").alias("end_ms"),
        "status",
        "total_duration_ms",
        "total_tokens",
        "total_cost",
        "error_count",
        "tags",
    )


def trace_detail(spark: SparkSession, base: str, trace_id: str | None = None) -> DataFrame:
    """One trace's header (with tags) beside each of its span summaries, in start
    order; no rows if the trace has no summary.  Without ``trace_id`` the most
    recently received trace is shown.

    Rows stay flat (one per span) rather than nesting the spans in one value, so
    a very large trace is not gathered into a single row.
    """
    versions = table(spark, base, "trace_versions")
    if trace_id is None:
        ids = _newest_trace_id(versions)
    else:
        ids = spark.range(1).select(F.lit(trace_id).alias("trace_id"))
    header = latest_by_trace_id(versions.join(F.broadcast(ids), "trace_id", "left_semi")).select(
        "trace_id",
        F.col("service_name").alias("trace_service_name"),
        epoch_to_ms_timestamp("start_time").alias("trace_start"),
        epoch_to_ms_timestamp("end_time").alias("trace_end"),
        F.col("total_duration_ms").alias("trace_duration_ms"),
        F.col("status").alias("trace_status"),
        "error_count",
        F.col("total_tokens").alias("trace_tokens"),
        F.col("total_cost").alias("trace_cost"),
        "tags",
    )
    spans = explore.span_summaries(_spans_for(spark, base)(ids, 1), F.col("start_time").alias("_start_s"))
    received = table(spark, base, "span_versions").join(F.broadcast(ids), "trace_id", "left_semi").select("trace_id")
    ordered = numbered(spans, ["trace_id"], ["_start_s", "span_id", "service_name"], "position", source=received).drop(
        "_start_s", "_group_min"
    )
    return header.join(ordered, "trace_id", "left")


def span_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Every current span as its 17 summary fields."""
    return explore.span_summaries(current_spans(spark, base))


def trace_span_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every current trace with its number of current spans."""
    return explore.trace_span_counts(current_traces(spark, base), current_spans(spark, base))


def trace_root_names(spark: SparkSession, base: str) -> DataFrame:
    """Every current trace with the name of its root span."""
    return explore.trace_root_names(current_traces(spark, base), current_spans(spark, base))


def trace_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each trace's current spans with step number and offset from the trace start."""
    return explore.trace_timeline(current_spans(spark, base), received=table(spark, base, "span_versions"))


def late_spans(spark: SparkSession, base: str) -> DataFrame:
    """Spans that ended after their trace's root span ended."""
    return explore.late_spans(current_spans(spark, base))


def open_traces(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, min_age_hours: float = 1.0) -> DataFrame:
    """Traces whose root span is still open ``min_age_hours`` after it started."""
    return explore.open_traces(current_spans(spark, base), as_of, min_age_hours)


def search_spans(spark: SparkSession, base: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Every current span matching any term of ``q``."""
    return search.search_spans(search.current_matches(table(spark, base, "span_versions"), q), q)


def search_top_k(spark: SparkSession, base: str, q: str = DEFAULT_QUERY, limit: int = 20) -> DataFrame:
    """The newest ``limit`` current spans matching ``q``, with snippets."""
    return search.search_top_k(search.current_matches(table(spark, base, "span_versions"), q), q, limit)


def search_spans_filtered(
    spark: SparkSession,
    base: str,
    q: str = DEFAULT_QUERY,
    service_name=None,
    status=None,
    min_duration_ms=None,
    max_duration_ms=None,
    start_from=None,
    start_to=None,
    limit: int = 20,
) -> DataFrame:
    """Span search narrowed by service, status, duration and start, with the total."""
    versions = prefilter_identity(table(spark, base, "span_versions"), service_name, start_from, start_to)
    current = search.current_matches(versions, q)
    return search.search_spans_filtered(
        current, q, None, status, min_duration_ms, max_duration_ms, start_from, start_to, limit
    )


_PAGE_SPANS = """
span_counts AS (SELECT trace_id, count(*) AS span_count FROM current_spans GROUP BY trace_id),
roots AS (SELECT trace_id, arg_min(name, (start_time, span_id)) AS root_span_name
          FROM current_spans WHERE parent_span_id IS NULL GROUP BY trace_id)"""

TRACE_SPAN_COUNTS_SQL = (
    "WITH" + CURRENT_TRACES_SQL + "," + CURRENT_SPANS_SQL + "," + _PAGE_SPANS + """
SELECT service_name, start_ms, trace_id, CAST(coalesce(span_count, 0) AS BIGINT) AS span_count
FROM current_traces LEFT JOIN span_counts USING (trace_id)"""
)

TRACE_ROOT_NAMES_SQL = (
    "WITH" + CURRENT_TRACES_SQL + "," + CURRENT_SPANS_SQL + "," + _PAGE_SPANS + """
SELECT service_name, start_ms, trace_id, root_span_name
FROM current_traces LEFT JOIN roots USING (trace_id)"""
)

_TRACE_LIST = """
ordered AS (
  SELECT *, row_number() OVER (ORDER BY start_ms DESC, trace_id ASC) AS position,
         count(*) OVER () AS total
  FROM current_traces
)
SELECT CAST(position AS BIGINT) AS position, trace_id, service_name, start_ms AS start_time,
       make_timestamp(CAST(round(end_time * 1e6) AS BIGINT) - CAST(round(end_time * 1e6) AS BIGINT) % 1000)
         AS end_time,
       total_duration_ms AS duration_ms, CAST(coalesce(span_count, 0) AS BIGINT) AS span_count, status,
       error_count, total_tokens, total_cost, root_span_name{extra}
FROM ordered LEFT JOIN span_counts USING (trace_id) LEFT JOIN roots USING (trace_id)
WHERE position > {offset} AND position <= {offset} + {limit}"""

PAGE_TRACES_SQL = (
    "WITH" + CURRENT_TRACES_SQL + "," + CURRENT_SPANS_SQL + "," + _PAGE_SPANS + ","
    + _TRACE_LIST.format(extra=", CAST(total AS BIGINT) AS total, 20 < total AS has_more", offset=0, limit=20)
)

LIST_TRACES_SQL = (
    "WITH" + CURRENT_TRACES_SQL + "," + CURRENT_SPANS_SQL + "," + _PAGE_SPANS + ","
    + _TRACE_LIST.format(extra="", offset=0, limit=100)
)

FILTER_TRACES_SQL = (
    "WITH" + CURRENT_TRACES_SQL + """
SELECT service_name, start_ms, trace_id, status, total_duration_ms FROM current_traces"""
)

SPAN_SUMMARIES_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT trace_id, span_id, parent_span_id, name, kind, status, start_ms AS start_time,
  make_timestamp(CAST(round(end_time * 1e6) AS BIGINT) - CAST(round(end_time * 1e6) AS BIGINT) % 1000) AS end_time,
  coalesce((end_time - start_time) * 1000, 0) AS duration_ms, service_name,
  coalesce(input, '') AS input, coalesce(output, '') AS output, coalesce(reasoning, '') AS reasoning,
  confidence, CAST(len(tool_calls) AS INTEGER) AS tool_calls_count,
  CAST(len(llm_calls) AS INTEGER) AS llm_calls_count,
  CAST((SELECT coalesce(sum(coalesce(c.token_usage.total_tokens, 0)), 0) FROM unnest(llm_calls) AS t(c))
       AS BIGINT) AS total_tokens
FROM current_spans"""
)

TRACE_TIMELINE_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """
SELECT trace_id, span_id, service_name, start_ms,
  row_number() OVER (PARTITION BY trace_id ORDER BY start_time, span_id, service_name) AS step,
  (start_time - min(start_time) OVER (PARTITION BY trace_id)) * 1000 AS offset_ms,
  coalesce((end_time - start_time) * 1000, 0) AS duration_ms, kind, name
FROM current_spans"""
)

LATE_SPANS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
roots AS (
  SELECT trace_id, arg_min_null(end_time, (start_time, span_id)) AS root_end
  FROM current_spans WHERE parent_span_id IS NULL GROUP BY trace_id
)
SELECT s.trace_id, s.span_id, s.service_name, s.start_ms AS start_time,
       (s.end_time - r.root_end) * 1000 AS lateness_ms
FROM current_spans s JOIN roots r USING (trace_id)
WHERE s.parent_span_id IS NOT NULL AND s.end_time IS NOT NULL AND r.root_end IS NOT NULL
  AND s.end_time > r.root_end"""
)

OPEN_TRACES_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
roots AS (
  SELECT trace_id, arg_min(struct_pack(service_name, span_id, start_ms, end_time), (start_time, span_id)) AS r
  FROM current_spans WHERE parent_span_id IS NULL GROUP BY trace_id
),
act AS (
  SELECT trace_id, count(*) AS spans, count(*) FILTER (WHERE status = 'error') AS error_spans,
    greatest(max(start_ms), coalesce(max(make_timestamp(CAST(round(end_time * 1e6) AS BIGINT)
      - CAST(round(end_time * 1e6) AS BIGINT) % 1000)), max(start_ms))) AS last_activity
  FROM current_spans GROUP BY trace_id
)
SELECT trace_id, r.service_name, r.span_id AS root_span_id, r.start_ms AS root_start, spans, error_spans,
       last_activity
FROM roots JOIN act USING (trace_id)
WHERE r.end_time IS NULL AND r.start_ms <= TIMESTAMP '2026-05-01 00:00:00' - INTERVAL 1 HOUR"""
)

_SEARCH_MATCH = """
lower(concat_ws(chr(31), coalesce(name, ''), coalesce(input, ''), coalesce(output, ''),
      coalesce(reasoning, ''), coalesce(error_message, '')))"""

SEARCH_SPANS_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
hay AS (SELECT *, """ + _SEARCH_MATCH + """ AS h FROM current_spans)
SELECT service_name, trace_id, start_ms, span_id, name,
       CAST((contains(h, 'timeout'))::INT + (contains(h, 'error'))::INT AS INTEGER) AS matched_terms
FROM hay WHERE contains(h, 'timeout') OR contains(h, 'error')"""
)

SEARCH_TOP_K_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
hay AS (SELECT *, """ + _SEARCH_MATCH + """ AS h FROM current_spans)
SELECT trace_id, span_id, name AS span_name, start_ms AS timestamp,
  substr(coalesce(nullif(error_message, ''), nullif(reasoning, ''), nullif(output, ''), coalesce(input, '')), 1, 200)
    AS snippet,
  1.0::DOUBLE AS relevance_score
FROM hay WHERE contains(h, 'timeout') OR contains(h, 'error')
ORDER BY start_ms DESC, trace_id, span_id LIMIT 20"""
)

SEARCH_SPANS_FILTERED_SQL = (
    "WITH" + CURRENT_SPANS_SQL + """,
hay AS (SELECT *, """ + _SEARCH_MATCH + """ AS h FROM current_spans),
hits AS (SELECT * FROM hay WHERE contains(h, 'timeout') OR contains(h, 'error'))
SELECT trace_id, span_id, name, kind, status, start_ms, coalesce((end_time - start_time) * 1000, 0) AS duration_ms,
  coalesce(input, '') AS input, coalesce(output, '') AS output, (SELECT count(*) FROM hits) AS total
FROM hits ORDER BY start_ms DESC, trace_id, span_id LIMIT 20"""
)

LOOKUP_TRACE_SQL = """
WITH newest AS (SELECT arg_max(trace_id, (created_at, ingest_seq)) AS trace_id FROM trace_versions),
row AS (
  SELECT v.* FROM trace_versions v JOIN newest USING (trace_id)
  ORDER BY created_at DESC, ingest_seq DESC LIMIT 1
)
SELECT trace_id, service_name,
  make_timestamp(CAST(round(start_time * 1e6) AS BIGINT) - CAST(round(start_time * 1e6) AS BIGINT) % 1000) AS start_ms,
  make_timestamp(CAST(round(end_time * 1e6) AS BIGINT) - CAST(round(end_time * 1e6) AS BIGINT) % 1000) AS end_ms,
  status, total_duration_ms, total_tokens, total_cost, error_count, tags
FROM row"""
