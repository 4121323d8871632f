"""Rolling current spans up into one summary per trace.

One hash-partitioned aggregate on ``trace_id`` computes every total at once.
Spark aggregates partially inside each map task first, so even a trace holding a
large share of all spans reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantide.functions import array_size0, epoch_to_ms_timestamp, month_key, span_cost_decimal, span_tokens
from spantide.functions.columns import COST_TYPE

TRACE_SUMMARY_COLUMNS = [
    "trace_id",
    "service_name",
    "root_span_id",
    "start_time",
    "end_time",
    "duration_ms",
    "span_count",
    "error_count",
    "total_tokens",
    "total_cost",
    "total_tool_calls",
    "total_llm_calls",
    "status",
]


def trace_status(any_error: F.Column, all_ok: F.Column) -> F.Column:
    """``error`` if any span failed, else ``ok`` if every span is ok, else ``unset``."""
    return F.when(any_error, F.lit("error")).when(all_ok, F.lit("ok")).otherwise(F.lit("unset"))


def rollup_aggregates(has_calls: bool = True) -> list[F.Column]:
    """Aggregate expressions of a trace summary over span rows.

    Expects columns ``trace_id, span_id, parent_span_id, service_name, status,
    start_time, end_time`` (epoch seconds) and, with ``has_calls``, ``_tokens``,
    ``_cost``, ``_tools`` and ``_llms`` per span.
    """
    root_order = F.when(F.col("parent_span_id").isNull(), F.struct("start_time", "span_id"))
    aggs = [
        F.min("start_time").alias("_start_s"),
        F.max("end_time").alias("_end_s"),
        F.count(F.lit(1)).alias("span_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.bool_or(F.col("status") == "error").alias("_any_error"),
        F.bool_and(F.col("status") == "ok").alias("_all_ok"),
        F.min_by(F.struct("service_name", "span_id"), root_order).alias("_root"),
        F.min_by("service_name", F.struct("start_time", "span_id", "service_name")).alias("_first_service"),
    ]
    if has_calls:
        aggs += [
            F.sum("_tokens").alias("total_tokens"),
            F.sum("_cost").alias("_cost_sum"),
            F.sum("_tools").alias("total_tool_calls"),
            F.sum("_llms").alias("total_llm_calls"),
        ]
    return aggs


def with_call_measures(spans: DataFrame, *extra: str) -> DataFrame:
    """Per span: tokens, exact cost, tool and LLM call counts from the call arrays;
    ``extra`` columns stay."""
    return spans.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "service_name",
        "status",
        "start_time",
        "end_time",
        span_tokens("llm_calls").alias("_tokens"),
        span_cost_decimal("llm_calls").alias("_cost"),
        array_size0("tool_calls").cast("long").alias("_tools"),
        array_size0("llm_calls").cast("long").alias("_llms"),
        *extra,
    )


def finish_rollup(agg: DataFrame, *extra: str) -> DataFrame:
    """Turn the aggregate buffer columns into a trace summary row; ``extra`` columns stay."""
    return agg.select(
        "trace_id",
        F.coalesce(F.col("_root.service_name"), F.col("_first_service")).alias("service_name"),
        F.col("_root.span_id").alias("root_span_id"),
        epoch_to_ms_timestamp("_start_s").alias("start_time"),
        epoch_to_ms_timestamp("_end_s").alias("end_time"),
        F.coalesce((F.col("_end_s") - F.col("_start_s")) * F.lit(1000.0), F.lit(0.0)).alias("duration_ms"),
        "span_count",
        "error_count",
        F.coalesce("total_tokens", F.lit(0).cast("long")).alias("total_tokens"),
        F.coalesce(F.col("_cost_sum").cast(COST_TYPE), F.lit(0).cast(COST_TYPE)).cast("double").alias("total_cost"),
        "total_tool_calls",
        "total_llm_calls",
        trace_status(F.col("_any_error"), F.col("_all_ok")).alias("status"),
        *extra,
    )


def rollup_traces(current_spans: DataFrame) -> DataFrame:
    """One summary per ``trace_id`` of current spans.

    Start is the earliest start, end the latest non-NULL end, duration their
    difference on the given seconds (0 if no span ended).  The service and root
    are those of the earliest span with no parent (ties by span_id); a trace
    without such a span takes the earliest span's service and has no root.
    """
    agg = with_call_measures(current_spans).groupBy("trace_id").agg(*rollup_aggregates())
    return finish_rollup(agg)


def with_month(traces: DataFrame, ts: str = "start_time") -> DataFrame:
    return traces.withColumn("month", month_key(ts))
