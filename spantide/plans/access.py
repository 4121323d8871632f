"""Access jobs over the request log: verdicts, limiter replay and key usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantide.operators import access
from spantide.plans.common import table


def audit_access(spark: SparkSession, base: str) -> DataFrame:
    """Allowed, missing key (401) or denied (403) for every logged request."""
    return access.audit_access(table(spark, base, "request_log"), table(spark, base, "api_keys"))


def rate_limit_replay(spark: SparkSession, base: str) -> DataFrame:
    """The per-minute limiter replayed over the request log."""
    out = access.rate_limit_replay(table(spark, base, "request_log"), table(spark, base, "api_keys"))
    return out.select("request_id", "client", "window", "allowed", "remaining", "reset")


def key_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily requests, allowed, denied and rate-limited counts per API key."""
    return access.key_usage_report(table(spark, base, "request_log"), table(spark, base, "api_keys")).select(
        "key_hash", "day", "name", "requests", "allowed", "denied", "rate_limited"
    )


_KEYED = """
keyed AS (
  SELECT r.*, coalesce(nullif(header_key, ''),
      nullif(CASE WHEN starts_with("authorization", 'Bearer ') THEN substr("authorization", 8) END, ''),
      nullif(query_key, '')) AS raw_key
  FROM request_log r
),
matched AS (
  SELECT k.*, a.key_hash AS m_hash, a.name AS m_name, a.rate_limit AS m_limit, a.scopes AS m_scopes
  FROM keyed k LEFT JOIN api_keys a ON a.key_hash = sha256(k.raw_key)
)"""

AUDIT_ACCESS_SQL = (
    "WITH" + _KEYED + """,
v AS (
  SELECT request_id, m_hash, m_name,
    CASE WHEN (SELECT count(*) FROM api_keys) = 0 THEN 'allowed'
         WHEN required_scope IS NULL THEN 'allowed'
         WHEN raw_key IS NULL THEN 'missing_key'
         WHEN m_hash IS NULL OR NOT (list_contains(m_scopes, required_scope) OR list_contains(m_scopes, 'admin'))
           THEN 'denied'
         ELSE 'allowed' END AS verdict
  FROM matched
)
SELECT request_id, verdict,
  CAST(CASE verdict WHEN 'allowed' THEN 200 WHEN 'missing_key' THEN 401 ELSE 403 END AS INTEGER) AS status_code,
  m_hash AS key_hash, m_name AS key_name
FROM v"""
)

_REPLAY = """,
lim AS (
  SELECT *, CASE WHEN m_hash IS NOT NULL THEN m_hash ELSE 'ip:' || client_ip END AS client,
    CASE WHEN m_hash IS NOT NULL THEN m_limit ELSE 100 END AS lim, date_trunc('minute', ts) AS "window"
  FROM matched WHERE path NOT IN ('/health', '/healthz', '/ready')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client, "window" ORDER BY ts, request_id) AS n FROM lim
),
replay AS (
  SELECT *, lim <= 0 OR n <= lim AS allowed,
    CAST(CASE WHEN lim <= 0 THEN -1 WHEN n <= lim THEN lim - n ELSE 0 END AS INTEGER) AS remaining,
    CAST(CASE WHEN lim <= 0 THEN 0 ELSE floor(60 - (epoch_us(ts) - epoch_us("window")) / 1e6) END AS INTEGER) AS reset
  FROM ranked
)"""

RATE_LIMIT_REPLAY_SQL = (
    "WITH" + _KEYED + _REPLAY + """
SELECT request_id, client, "window", allowed, remaining, reset FROM replay"""
)

KEY_USAGE_REPORT_SQL = (
    "WITH" + _KEYED + _REPLAY + """
SELECT m_hash AS key_hash, CAST(ts AS DATE) AS day, any_value(m_name) AS name, count(*) AS requests,
  count(*) FILTER (WHERE required_scope IS NULL OR list_contains(m_scopes, required_scope)
                   OR list_contains(m_scopes, 'admin')) AS allowed,
  count(*) FILTER (WHERE required_scope IS NOT NULL AND NOT (list_contains(m_scopes, required_scope)
                   OR list_contains(m_scopes, 'admin'))) AS denied,
  count(*) FILTER (WHERE NOT allowed) AS rate_limited
FROM replay WHERE m_hash IS NOT NULL GROUP BY 1, 2"""
)
