"""Resolving the version logs: the newest copy of each span and trace wins.

The store is append-only.  A span or trace summary may be received several times
(retries, re-sends with more data, exact re-deliveries); the current row of an
identity is the copy with the greatest ``(created_at, ingest_seq)``.  Exact
re-deliveries share their ``ingest_seq`` and are the same row.

The newest copy is picked with ``row_number() == 1`` over a window partitioned by
the identity.  Spark turns that filter into a ``WindowGroupLimit`` that already
drops losing copies before the shuffle, and because identities are near-unique
no task receives more than a handful of rows per key, however skewed traces or
services are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.functions import epoch_to_ms_timestamp

SPAN_IDENTITY = ["service_name", "trace_id", "start_ms", "span_id"]
TRACE_IDENTITY = ["service_name", "start_ms", "trace_id"]
VERSION_ORDER = ["created_at", "ingest_seq"]


def with_start_ms(df: DataFrame) -> DataFrame:
    """Add ``start_ms``: ``start_time`` rounded to whole microseconds, cut to ms."""
    return df.withColumn("start_ms", epoch_to_ms_timestamp("start_time"))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")


def latest_spans(span_versions: DataFrame) -> DataFrame:
    """Current spans: one row per (service_name, trace_id, start_ms, span_id).

    All columns of the kept row are returned unchanged, plus ``start_ms``.
    Idempotent: resolving the output again returns it unchanged.
    """
    df = span_versions if "start_ms" in span_versions.columns else with_start_ms(span_versions)
    return newest_per_key(df, SPAN_IDENTITY)


def latest_traces(trace_versions: DataFrame) -> DataFrame:
    """Current trace summaries: one row per (service_name, start_ms, trace_id)."""
    df = trace_versions if "start_ms" in trace_versions.columns else with_start_ms(trace_versions)
    return newest_per_key(df, TRACE_IDENTITY)


def latest_by_trace_id(trace_versions: DataFrame) -> DataFrame:
    """The newest summary per ``trace_id`` alone, whatever its start time."""
    return newest_per_key(trace_versions, ["trace_id"])


def distinct_rows(df: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """One row per receipt: rows sharing ``key`` are exact copies."""
    return df.dropDuplicates([key])


def epoch_seconds(bound) -> float:
    """A bound given as text or datetime, in UTC epoch seconds."""
    import datetime as dt

    if isinstance(bound, (int, float)):
        return float(bound)
    if isinstance(bound, str):
        bound = dt.datetime.fromisoformat(bound.replace("Z", "+00:00"))
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=dt.timezone.utc)
    return bound.timestamp()


def prefilter_identity(versions: DataFrame, service_name=None, start_from=None, start_to=None) -> DataFrame:
    """Narrow a version log by service and start before resolving versions.

    Both are part of every identity, so dropping rows outside them changes no
    identity's winner.  The start range is widened by a millisecond on the raw
    ``start_time`` so that Parquet statistics can skip row groups; the exact test
    on the millisecond start follows after resolution.
    """
    df = versions
    if service_name not in (None, ""):
        df = df.where(F.col("service_name") == F.lit(service_name))
    if start_from not in (None, ""):
        df = df.where(F.col("start_time") >= F.lit(epoch_seconds(start_from) - 0.001))
    if start_to not in (None, ""):
        df = df.where(F.col("start_time") <= F.lit(epoch_seconds(start_to) + 0.001))
    return df
