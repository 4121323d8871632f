"""Dashboard jobs: service statistics, hourly series and latency percentiles.

Every job takes the session and the folder holding the store's tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantide.operators import stats, versions
from spantide.plans.common import CURRENT_SPANS_SQL, CURRENT_TRACES_SQL, current_spans, current_traces, run_folder, table
from spantide.sources.sinks import write_partitioned

# The reporting instant used when none is given: the end of the period the
# store's current tables cover.
DEFAULT_AS_OF = "2026-05-01 00:00:00"


def service_stats(spark: SparkSession, base: str, service_name: str | None = None) -> DataFrame:
    """Per service: traces, error rate, mean/p50/p95/p99 duration, tokens, cost, spans.

    With ``service_name`` only that service's rows are read.
    """
    traces = versions.prefilter_identity(table(spark, base, "trace_versions"), service_name)
    spans = versions.prefilter_identity(table(spark, base, "span_versions"), service_name)
    return stats.service_stats(versions.latest_traces(traces), versions.latest_spans(spans))


def service_stats_window(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Service statistics over traces that started in the ``hours`` before ``as_of``."""
    end = versions.epoch_seconds(as_of)
    if not isinstance(hours, int) or isinstance(hours, bool) or not 1 <= hours <= 720:
        raise ValueError("hours must be an integer from 1 to 720")
    narrowed = versions.prefilter_identity(table(spark, base, "trace_versions"), None, end - hours * 3600.0, end)
    return stats.service_stats_window(versions.latest_traces(narrowed), as_of, hours)


def hourly_service_stats(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per service and hour: trace and error counts and additive sums.

    The series is written to ``out``, by default a folder that lasts as long as the session,
    as a table partitioned by month.
    """
    out = out or run_folder(spark, "hourly-stats")
    series = stats.with_hour_month(stats.hourly_service_stats(current_traces(spark, base)))
    write_partitioned(series, out, ["service_name", "hour"])
    return spark.read.schema(series.schema).parquet(out).drop("month")


def latency_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per service and percentile (p50, p95, p99) of trace duration."""
    return stats.latency_profile(current_traces(spark, base))


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current traces and current spans in the store."""
    return stats.table_counts(current_traces(spark, base), current_spans(spark, base))


def list_services(spark: SparkSession, base: str) -> DataFrame:
    """Service names that have trace summaries, ascending."""
    return stats.list_services(table(spark, base, "trace_versions"))


def approx_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based p50/p95/p99 trace duration per service (bounded memory)."""
    return stats.approx_latency_percentiles(current_traces(spark, base))


def approx_distinct_traces(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct traces per service and day over every received span row."""
    return stats.approx_distinct_traces(table(spark, base, "span_versions"))


# DuckDB statements stating what the jobs above return, over views named after the
# store's tables.  Tests compare each job with its statement.

SERVICE_STATS_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + ","
    + CURRENT_SPANS_SQL
    + """,
t AS (
  SELECT service_name, count(*) AS total_traces,
         count(*) FILTER (WHERE status = 'error') AS error_traces,
         avg(total_duration_ms) AS avg_duration_ms,
         quantile_cont(total_duration_ms, 0.5) AS p50_duration_ms,
         quantile_cont(total_duration_ms, 0.95) AS p95_duration_ms,
         quantile_cont(total_duration_ms, 0.99) AS p99_duration_ms,
         CAST(sum(total_tokens) AS BIGINT) AS total_tokens, sum(total_cost) AS total_cost
  FROM current_traces GROUP BY service_name
),
s AS (SELECT service_name, count(*) AS n FROM current_spans GROUP BY service_name)
SELECT t.service_name, total_traces, CAST(coalesce(s.n, 0) AS BIGINT) AS total_spans, error_traces,
       error_traces / total_traces AS error_rate, avg_duration_ms,
       p50_duration_ms, p95_duration_ms, p99_duration_ms, total_tokens, total_cost
FROM t LEFT JOIN s USING (service_name)
"""
)

SERVICE_STATS_WINDOW_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + """,
kept AS (
  SELECT * FROM current_traces
  WHERE start_ms BETWEEN TIMESTAMP '2026-05-01 00:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2026-05-01 00:00:00'
)
SELECT service_name, count(*) AS trace_count, count(*) FILTER (WHERE status = 'error') AS error_count,
  count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate, avg(total_duration_ms) AS avg_duration_ms,
  quantile_cont(total_duration_ms, 0.5) AS p50_duration_ms, quantile_cont(total_duration_ms, 0.95) AS p95_duration_ms,
  quantile_cont(total_duration_ms, 0.99) AS p99_duration_ms, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
  sum(total_cost) AS total_cost
FROM kept GROUP BY 1"""
)

HOURLY_SERVICE_STATS_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + """
SELECT service_name, date_trunc('hour', start_ms) AS hour, count(*) AS trace_count,
  count(*) FILTER (WHERE status = 'error') AS error_count, sum(total_duration_ms) AS total_duration_ms,
  CAST(sum(total_tokens) AS BIGINT) AS total_tokens, sum(total_cost) AS total_cost
FROM current_traces GROUP BY 1, 2"""
)

LATENCY_PROFILE_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + """,
q AS (
  SELECT service_name, quantile_cont(total_duration_ms, 0.5) AS p50, quantile_cont(total_duration_ms, 0.95) AS p95,
         quantile_cont(total_duration_ms, 0.99) AS p99
  FROM current_traces GROUP BY 1
)
SELECT service_name, 'p50' AS percentile, p50 AS duration_ms FROM q
UNION ALL SELECT service_name, 'p95', p95 FROM q
UNION ALL SELECT service_name, 'p99', p99 FROM q"""
)

TABLE_COUNTS_SQL = (
    "WITH"
    + CURRENT_TRACES_SQL
    + ","
    + CURRENT_SPANS_SQL
    + """
SELECT (SELECT count(*) FROM current_traces) AS traces, (SELECT count(*) FROM current_spans) AS spans"""
)

LIST_SERVICES_SQL = "SELECT DISTINCT service_name FROM trace_versions ORDER BY service_name"
