"""API access rules replayed over the request log: authentication verdicts, the
per-minute rate limiter and a daily per-key usage report.

The key table is a small dimension (one row per issued key).  It is broadcast
only after its row count is checked against ``MAX_BROADCAST_KEYS``; a larger
table is joined with a shuffle.  Raw keys are hashed inside the plan and never
appear in any output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.operators.skew import DEFAULT_HOT_ROWS, numbered

# Paths exempt from authentication scopes and rate limiting.
HEALTH_PATHS = ["/health", "/healthz", "/ready"]
# The scope that grants every other scope.
ADMIN_SCOPE = "admin"
# Requests without a known key are limited per client address at this rate.
ANONYMOUS_LIMIT = 100
BEARER_PREFIX = "Bearer "
MAX_BROADCAST_KEYS = 1_000_000


def _nonempty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def extracted_key() -> Column:
    """The request's key: header, else the bearer token, else the query string."""
    auth = F.col("authorization")
    bearer = F.when(auth.startswith(BEARER_PREFIX), F.substring(auth, len(BEARER_PREFIX) + 1, 1 << 30))
    return F.coalesce(_nonempty(F.col("header_key")), _nonempty(bearer), _nonempty(F.col("query_key")))


def keys_side(api_keys: DataFrame) -> DataFrame:
    """The key table prepared for joining, broadcast when its size is checked small."""
    keys = api_keys.select(
        F.col("key_hash").alias("_key_hash"),
        F.col("name").alias("_key_name"),
        F.col("rate_limit").alias("_rate_limit"),
        F.col("scopes").alias("_scopes"),
    )
    return F.broadcast(keys) if api_keys.count() <= MAX_BROADCAST_KEYS else keys


def with_key_match(requests: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Add ``_has_key`` and the matched key row (``_key_hash``, ``_key_name``,
    ``_rate_limit``, ``_scopes``; NULL without a match).  The raw key is dropped."""
    hashed = requests.withColumn("_raw", extracted_key()).withColumn(
        "_hash", F.when(F.col("_raw").isNotNull(), F.sha2(F.col("_raw"), 256))
    )
    joined = hashed.join(keys_side(api_keys), F.col("_hash") == F.col("_key_hash"), "left")
    return joined.withColumn("_has_key", F.col("_raw").isNotNull()).drop(
        "_raw", "_hash", "header_key", "authorization", "query_key"
    )


def _scope_ok() -> Column:
    return F.array_contains(F.col("_scopes"), F.col("required_scope")) | F.array_contains(
        F.col("_scopes"), F.lit(ADMIN_SCOPE)
    )


def audit_access(request_log: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Verdict per request: allowed (200), missing_key (401) or denied (403)."""
    no_keys = api_keys.limit(1).count() == 0
    df = with_key_match(request_log, api_keys)
    matched = F.col("_key_hash").isNotNull()
    if no_keys:
        verdict = F.lit("allowed")
    else:
        verdict = (
            F.when(F.col("required_scope").isNull(), F.lit("allowed"))
            .when(~F.col("_has_key"), F.lit("missing_key"))
            .when(~matched | ~F.coalesce(_scope_ok(), F.lit(False)), F.lit("denied"))
            .otherwise(F.lit("allowed"))
        )
    code = F.when(verdict == "allowed", 200).when(verdict == "missing_key", 401).otherwise(403)
    return df.select(
        "request_id",
        verdict.alias("verdict"),
        code.cast("int").alias("status_code"),
        F.col("_key_hash").alias("key_hash"),
        F.col("_key_name").alias("key_name"),
    )


def _client_columns() -> list[Column]:
    known = F.col("_key_hash").isNotNull()
    return [
        F.when(known, F.col("_key_hash")).otherwise(F.concat(F.lit("ip:"), F.col("client_ip"))).alias("client"),
        F.when(known, F.col("_rate_limit")).otherwise(F.lit(ANONYMOUS_LIMIT)).cast("int").alias("limit"),
    ]


def limited_requests(request_log: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Non-health requests with their client (key hash or ``ip:<addr>``), limit and
    clock minute."""
    df = with_key_match(request_log.where(~F.col("path").isin(HEALTH_PATHS)), api_keys)
    return df.select(
        "*",
        *_client_columns(),
        F.date_trunc("minute", "ts").alias("window"),
    )


def rate_limit_replay(request_log: DataFrame, api_keys: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Replay the per-minute limiter: allowed, remaining quota and seconds to reset.

    The n-th request of a client within a clock minute (by time, then id) is
    allowed while n is within the limit; a limit of 0 or less is unlimited.
    """
    df = limited_requests(request_log, api_keys).withColumn("_ts_us", F.unix_micros("ts"))
    minutes = request_log.select(F.date_trunc("minute", "ts").alias("window"))
    ranked = numbered(df, ["client", "window"], ["_ts_us", "request_id"], "_n", hot_rows, minutes)
    unlimited = F.col("limit") <= 0
    allowed = unlimited | (F.col("_n") <= F.col("limit"))
    elapsed = (F.unix_micros("ts") - F.unix_micros("window")) / F.lit(1_000_000.0)
    return ranked.select(
        "request_id",
        "client",
        "window",
        allowed.alias("allowed"),
        F.when(unlimited, F.lit(-1))
        .when(allowed, F.col("limit") - F.col("_n"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("remaining"),
        F.when(unlimited, F.lit(0)).otherwise(F.floor(F.lit(60.0) - elapsed)).cast("int").alias("reset"),
        "_key_hash",
        "_key_name",
        "required_scope",
        "_scopes",
        "ts",
    )


def key_usage_report(request_log: DataFrame, api_keys: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per known key and UTC day: requests, allowed, denied and rate-limited counts."""
    replay = rate_limit_replay(request_log, api_keys, hot_rows).where(F.col("_key_hash").isNotNull())
    # As in the audit, a request that names no scope is not denied.
    denied = F.col("required_scope").isNotNull() & ~F.coalesce(_scope_ok(), F.lit(False))
    return replay.groupBy(F.col("_key_hash").alias("key_hash"), F.to_date("ts").alias("day")).agg(
        F.first("_key_name").alias("name"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~denied).alias("allowed"),
        F.count_if(denied).alias("denied"),
        F.count_if(~F.col("allowed")).alias("rate_limited"),
    )


def minute_counts(limited: DataFrame) -> DataFrame:
    """Requests per client and minute with allowed and rejected counts."""
    counts = limited.groupBy("client", "limit", "window").agg(F.count(F.lit(1)).alias("requests"))
    return allowed_rejected(counts.withColumnRenamed("window", "minute"))


def allowed_rejected(counts: DataFrame) -> DataFrame:
    allowed = F.when(F.col("limit") <= 0, F.col("requests")).otherwise(F.least("requests", F.col("limit").cast("long")))
    return counts.select(
        "client",
        "minute",
        "requests",
        allowed.alias("allowed"),
        (F.col("requests") - allowed).alias("rejected"),
    )
