"""Service statistics over current traces: the dashboard's figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantide.functions import epoch_to_timestamp, hour_bucket, month_key
from spantide.operators.quantiles import (
    LATENCY_PERCENTILES,
    approx_percentile_agg,
    percentiles_by_group,
    unpack,
    with_percentiles,
)
from spantide.session import stored

MEASURES = ["status", "total_duration_ms", "total_tokens", "total_cost"]
PCT_COLUMNS = {"p50_duration_ms": "p50", "p95_duration_ms": "p95", "p99_duration_ms": "p99"}
DURATION_PERCENTILES = {"p50_duration_ms": 0.5, "p95_duration_ms": 0.95, "p99_duration_ms": 0.99}


def _trace_aggs(count_name: str, error_name: str) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col("status") == "error").alias(error_name),
        F.avg("total_duration_ms").alias("avg_duration_ms"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("total_cost").alias("total_cost"),
    ]


def service_stats(current_traces: DataFrame, current_spans: DataFrame) -> DataFrame:
    """Per service of current traces: counts, error rate, mean and percentile
    durations, tokens, cost, and the number of current spans of that service.

    A service with spans but no traces gives no row.
    """
    current_traces = stored(current_traces.select("service_name", *MEASURES))
    totals = current_traces.groupBy("service_name").agg(*_trace_aggs("total_traces", "error_traces"))
    traces = with_percentiles(totals, current_traces, ["service_name"], "total_duration_ms", DURATION_PERCENTILES)
    spans = current_spans.groupBy("service_name").agg(F.count(F.lit(1)).alias("total_spans"))
    joined = traces.join(spans, "service_name", "left")
    return joined.select(
        "service_name",
        "total_traces",
        F.coalesce("total_spans", F.lit(0).cast("long")).alias("total_spans"),
        "error_traces",
        (F.col("error_traces") / F.col("total_traces")).alias("error_rate"),
        "avg_duration_ms",
        *DURATION_PERCENTILES,
        "total_tokens",
        "total_cost",
    )


def service_stats_window(current_traces: DataFrame, as_of: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Service statistics over traces whose start lies in ``[as_of - hours, as_of]``."""
    if not isinstance(hours, int) or isinstance(hours, bool) or not 1 <= hours <= 720:
        raise ValueError("hours must be an integer from 1 to 720")
    end = F.to_timestamp(F.lit(str(as_of)))
    start = end - F.make_interval(hours=F.lit(hours))
    kept = stored(current_traces.where(F.col("start_ms").between(start, end)).select("service_name", *MEASURES))
    totals = kept.groupBy("service_name").agg(*_trace_aggs("trace_count", "error_count"))
    out = with_percentiles(totals, kept, ["service_name"], "total_duration_ms", DURATION_PERCENTILES)
    return out.select(
        "service_name",
        "trace_count",
        "error_count",
        (F.col("error_count") / F.col("trace_count")).alias("error_rate"),
        "avg_duration_ms",
        *DURATION_PERCENTILES,
        "total_tokens",
        "total_cost",
    )


def hourly_service_stats(current_traces: DataFrame) -> DataFrame:
    """Additive per-service, per-hour series; rows over disjoint traces add up."""
    return (
        current_traces.withColumn("hour", hour_bucket("start_ms"))
        .groupBy("service_name", "hour")
        .agg(
            F.count(F.lit(1)).alias("trace_count"),
            F.count_if(F.col("status") == "error").alias("error_count"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def merge_hourly(series: DataFrame) -> DataFrame:
    """Merge partial hourly series (e.g. from separate loads) by addition."""
    return series.groupBy("service_name", "hour").agg(
        *[F.sum(c).alias(c) for c in ["trace_count", "error_count", "total_duration_ms", "total_tokens", "total_cost"]]
    )


def with_hour_month(series: DataFrame) -> DataFrame:
    return series.withColumn("month", month_key("hour"))


def latency_profile(current_traces: DataFrame) -> DataFrame:
    """Each service's p50, p95 and p99 trace duration as one row per percentile."""
    wide = percentiles_by_group(stored(current_traces.select("service_name", "total_duration_ms")), ["service_name"], "total_duration_ms", LATENCY_PERCENTILES)
    return wide.unpivot("service_name", list(LATENCY_PERCENTILES), "percentile", "duration_ms")


def table_counts(current_traces: DataFrame, current_spans: DataFrame) -> DataFrame:
    """One row: the number of current traces and of current spans."""
    tagged = current_traces.select(F.lit(True).alias("_trace")).unionByName(
        current_spans.select(F.lit(False).alias("_trace"))
    )
    return tagged.agg(F.count_if("_trace").alias("traces"), F.count_if(~F.col("_trace")).alias("spans"))


def list_services(trace_versions: DataFrame) -> DataFrame:
    """Distinct service names that have trace summaries, ascending."""
    return trace_versions.select("service_name").distinct().orderBy("service_name")


def approx_latency_percentiles(current_traces: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 trace duration per service from a bounded-size sketch.

    The rank error is at most ``n / accuracy`` (1% of n for accuracy 100), so the
    default keeps it far inside 1% while memory stays bounded per group.
    """
    out = current_traces.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("traces"),
        approx_percentile_agg("total_duration_ms", LATENCY_PERCENTILES, accuracy),
    )
    return out.select("service_name", "traces", *unpack(PCT_COLUMNS))


def approx_distinct_traces(span_versions: DataFrame, bits: int = 14) -> DataFrame:
    """Estimated distinct traces per service and UTC day of start, from all rows.

    HyperLogLog sketches merge across tasks.  They list the ids of small groups, so those
    counts are exact; with 2**14 registers large ones have a standard error of 0.8%.
    """
    day = F.to_date(epoch_to_timestamp("start_time"))
    return (
        span_versions.withColumn("day", day)
        .groupBy("service_name", "day")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("trace_id", bits)).alias("traces_approx"),
            F.count(F.lit(1)).alias("span_rows"),
        )
    )
