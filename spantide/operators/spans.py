"""Per-span derivations: stored rows, status resolution and scalar measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantide.functions import (
    clamp_unit,
    context_utilization,
    duration_ms,
    empty_if_null,
    epoch_to_ms_timestamp,
    hour_bucket,
    month_key,
    span_cost,
    span_tokens,
)


def normalize_spans(spans: DataFrame) -> DataFrame:
    """Turn received span rows into stored rows.

    Text NULLs become '', times become UTC timestamps cut to milliseconds,
    duration, tokens and cost are derived, and the month and hour buckets added.
    All other columns are kept.
    """
    start = epoch_to_ms_timestamp("start_time")
    derived = {
        "duration_ms": duration_ms("start_time", "end_time"),
        "total_tokens": span_tokens("llm_calls"),
        "total_cost": span_cost("llm_calls"),
        "input": empty_if_null("input"),
        "output": empty_if_null("output"),
        "reasoning": empty_if_null("reasoning"),
        "start_time": start,
        "end_time": epoch_to_ms_timestamp("end_time"),
    }
    out = spans.withColumns(derived)
    return out.withColumns({"month": month_key("start_time"), "hour": hour_bucket("start_time")})


def resolve_span_status(spans: DataFrame) -> DataFrame:
    """Final status of a span: a recorded exception makes it an error, a closed
    ``unset`` span becomes ``ok``, an explicit status stays.  Error details are
    kept only on errors."""
    resolved = (
        F.when((F.col("status") == "error") | F.col("error_type").isNotNull(), F.lit("error"))
        .when((F.col("status") == "unset") & F.col("end_time").isNotNull(), F.lit("ok"))
        .otherwise(F.col("status"))
    )
    is_error = resolved == "error"
    return spans.withColumn("resolved_status", resolved).withColumns(
        {
            "error_type": F.when(is_error, F.col("error_type")),
            "error_message": F.when(is_error, F.col("error_message")),
            "stack_trace": F.when(is_error, F.col("stack_trace")),
        }
    )


def with_context_utilization(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "context_utilization", context_utilization("context_tokens_used", "context_tokens_limit")
    )


def with_clamped_confidence(spans: DataFrame) -> DataFrame:
    return spans.withColumn("confidence", clamp_unit("confidence"))
