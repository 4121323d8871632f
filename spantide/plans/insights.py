"""Insight jobs: similar failures, anomalous runs, root-cause summaries and
OpenTelemetry export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.operators import insights
from spantide.plans.common import current_spans


def similar_failure_search(
    spark: SparkSession, base: str, trace_id: str | None = None, span_id: str | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` earlier failures most similar to a failed span (by default the
    most recent failure in the store)."""
    spans = current_spans(spark, base)
    failed = spans.where(F.col("status") == "error")
    if span_id is not None:
        failed = failed.where(F.col("span_id") == F.lit(span_id))
        if trace_id is not None:
            failed = failed.where(F.col("trace_id") == F.lit(trace_id))
    query = failed.select(insights.failure_key().alias("key"), "start_ms").orderBy(
        F.col("start_ms").desc(), F.col("key").desc()
    ).first()
    if query is None:
        return insights.similar_failures(spans.limit(0), "", None, k)
    return insights.similar_failures(spans, query["key"], query["start_ms"], k)


def anomaly_detection_ml(spark: SparkSession, base: str) -> DataFrame:
    """Runs scored against their service's normal behaviour; high scores flagged."""
    return insights.anomaly_scores(current_spans(spark, base))


def auto_root_cause(spark: SparkSession, base: str) -> DataFrame:
    """A short prose summary of the likely root cause of each failed trace."""
    return insights.root_cause_summaries(current_spans(spark, base))


def otel_export(spark: SparkSession, base: str) -> DataFrame:
    """Current spans as OpenTelemetry span records (OTLP JSON)."""
    return insights.otel_spans(current_spans(spark, base))
