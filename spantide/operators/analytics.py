"""Analytics over current spans and traces: cost, tools, failures, versions,
experiments, service levels, degradation, context pressure, models, steps, and
the quality of the receipt log itself.

Each report is a single grouped aggregate (or two joined on a small key), so
partial aggregation runs inside the map tasks and only one row per group and
task crosses the shuffle, whatever the skew of traces or services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.functions import (
    call_cost,
    call_tokens,
    clamp_unit,
    closed_duration_ms,
    context_utilization,
    span_cost_decimal,
    span_tokens,
)
from spantide.functions.columns import COST_TYPE
from spantide.operators.quantiles import with_percentiles
from spantide.operators.rollup import rollup_traces
from spantide.operators.stats import hourly_service_stats
from spantide.operators.versions import SPAN_IDENTITY, latest_by_trace_id, with_start_ms
from spantide.session import stored


def _decimal_sum_as_double(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast(COST_TYPE)).cast("double")


def cost_by_model(current_spans: DataFrame, by_day: bool = False) -> DataFrame:
    """Calls, failures, tokens and estimated cost per service, provider and model
    (and UTC day of the span's start with ``by_day``)."""
    extra = [F.to_date("start_ms").alias("day")] if by_day else []
    calls = current_spans.select("service_name", *extra, F.explode("llm_calls").alias("c"))
    usage = F.col("c.token_usage")
    per_call = calls.select(
        "service_name",
        *(["day"] if by_day else []),
        F.coalesce(F.col("c.provider"), F.lit("")).alias("provider"),
        F.coalesce(F.col("c.model"), F.lit("unknown")).alias("model"),
        F.col("c.error").isNotNull().alias("_failed"),
        F.coalesce(usage["prompt_tokens"], F.lit(0).cast("long")).alias("_prompt"),
        F.coalesce(usage["completion_tokens"], F.lit(0).cast("long")).alias("_completion"),
        call_tokens(F.col("c")).alias("_total"),
        call_cost(F.col("c")).alias("_cost"),
    )
    keys = ["service_name", *(["day"] if by_day else []), "provider", "model"]
    return per_call.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("_failed").alias("failed_calls"),
        F.sum("_prompt").alias("prompt_tokens"),
        F.sum("_completion").alias("completion_tokens"),
        F.sum("_total").alias("total_tokens"),
        _decimal_sum_as_double("_cost").alias("cost"),
    )


def tool_latency_stats(current_spans: DataFrame) -> DataFrame:
    """Per tool name: calls, failures, failure rate and latency mean/p50/p95."""
    calls = current_spans.select(F.explode("tool_calls").alias("c")).select(
        F.coalesce(F.col("c.name"), F.lit("")).alias("tool_name"),
        F.col("c.error").isNotNull().alias("_failed"),
        F.col("c.duration_ms").alias("_ms"),
    )
    calls = stored(calls)
    totals = calls.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("_failed").alias("failed"),
        F.avg("_ms").alias("avg_ms"),
    )
    out = with_percentiles(totals, calls, ["tool_name"], "_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return out.select(
        "tool_name",
        "calls",
        "failed",
        (F.col("failed") / F.col("calls")).alias("failure_rate"),
        "avg_ms",
        "p50_ms",
        "p95_ms",
    )


def failure_patterns(current_spans: DataFrame) -> DataFrame:
    """Failed spans grouped by service, error type and message (NULL its own group)."""
    failed = current_spans.where(F.col("status") == "error")
    return failed.groupBy("service_name", "error_type", "error_message").agg(
        F.count(F.lit(1)).alias("spans"),
        F.countDistinct("trace_id").alias("traces"),
        F.min("start_ms").alias("first_seen"),
        F.max("start_ms").alias("last_seen"),
    )


def version_comparison(current_spans: DataFrame) -> DataFrame:
    """Span error rate, p95 duration, tokens and cost per service and version."""
    df = current_spans.select(
        "service_name",
        F.coalesce(F.col("service_version"), F.lit("")).alias("service_version"),
        "status",
        closed_duration_ms("start_time", "end_time").alias("_ms"),
        span_tokens("llm_calls").alias("_tokens"),
        span_cost_decimal("llm_calls").alias("_cost"),
    )
    df = stored(df)
    totals = df.groupBy("service_name", "service_version").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("status") == "error").alias("error_spans"),
        F.sum("_tokens").alias("total_tokens"),
        _decimal_sum_as_double("_cost").alias("total_cost"),
    )
    out = with_percentiles(totals, df, ["service_name", "service_version"], "_ms", {"p95_duration_ms": 0.95})
    return out.select(
        "service_name",
        "service_version",
        "spans",
        "error_spans",
        (F.col("error_spans") / F.col("spans")).alias("error_rate"),
        "p95_duration_ms",
        "total_tokens",
        "total_cost",
    )


def experiment_comparison(current_traces: DataFrame) -> DataFrame:
    """Outcome, latency and cost per service and value of the ``experiment`` tag."""
    tagged = current_traces.where(F.map_contains_key("tags", F.lit("experiment"))).select(
        "service_name", F.col("tags")["experiment"].alias("experiment"), "status", "total_duration_ms", "total_tokens", "total_cost"
    )
    tagged = stored(tagged)
    totals = tagged.groupBy("service_name", "experiment").agg(
        F.count(F.lit(1)).alias("traces"),
        F.avg(F.when(F.col("status") == "error", 1.0).otherwise(0.0)).alias("error_rate"),
        F.avg("total_duration_ms").alias("avg_duration_ms"),
        F.avg("total_tokens").alias("avg_tokens"),
        F.avg("total_cost").alias("avg_cost"),
    )
    out = with_percentiles(totals, tagged, ["service_name", "experiment"], "total_duration_ms", {"p95_duration_ms": 0.95})
    return out.select(
        "service_name",
        "experiment",
        "traces",
        "error_rate",
        "avg_duration_ms",
        "p95_duration_ms",
        "avg_tokens",
        "avg_cost",
    )


def sla_attainment(current_traces: DataFrame, threshold_ms: float) -> DataFrame:
    """Per service and UTC day: share of traces that succeeded within ``threshold_ms``."""
    if threshold_ms is None or not threshold_ms > 0:
        raise ValueError("threshold_ms must be positive")
    within = (F.col("status") != "error") & (F.col("total_duration_ms") <= F.lit(float(threshold_ms)))
    out = current_traces.withColumn("day", F.to_date("start_ms")).groupBy("service_name", "day").agg(
        F.count(F.lit(1)).alias("traces"), F.count_if(within).alias("within_sla")
    )
    return out.withColumn("attainment", F.col("within_sla") / F.col("traces"))


def degradation_alerts(current_traces: DataFrame, z_threshold: float = 3.0, min_baseline: int = 3) -> DataFrame:
    """Service hours whose mean duration is far above the previous 24 hours.

    The window runs over the hourly series (one row per service and hour), so a
    partition holds at most one row per hour of a service.
    """
    series = hourly_service_stats(current_traces).select(
        "service_name", "hour", (F.col("total_duration_ms") / F.col("trace_count")).alias("avg_ms")
    )
    secs = F.unix_seconds("hour")
    w = Window.partitionBy("service_name").orderBy(secs).rangeBetween(-24 * 3600, -1)
    n = F.count("avg_ms").over(w)
    enough = n >= F.lit(min_baseline)
    with_base = series.select(
        "service_name",
        "hour",
        "avg_ms",
        n.cast("int").alias("baseline_hours"),
        F.when(enough, F.avg("avg_ms").over(w)).alias("baseline_mean"),
        F.when(enough, F.stddev_pop("avg_ms").over(w)).alias("baseline_std"),
    )
    z = F.when(
        F.col("baseline_std").isNotNull() & (F.col("baseline_std") != 0),
        (F.col("avg_ms") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    return with_base.withColumn("z", z).withColumn("alert", F.coalesce(F.col("z") > F.lit(z_threshold), F.lit(False)))


def context_pressure(current_spans: DataFrame) -> DataFrame:
    """Per service: spans with a known context window, share at or above 90%, the
    highest utilisation and spans over the limit."""
    measured = current_spans.where(F.col("context_tokens_limit") > 0).withColumn(
        "_u", context_utilization("context_tokens_used", "context_tokens_limit")
    )
    out = measured.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("_u") >= 0.9).alias("over_90"),
        F.max("_u").alias("max_utilization"),
        F.count_if(F.col("_u") > 1).alias("over_limit"),
    )
    return out.select(
        "service_name",
        "spans",
        "over_90",
        (F.col("over_90") / F.col("spans")).alias("share_over_90"),
        "max_utilization",
        "over_limit",
    )


def model_comparison(current_spans: DataFrame) -> DataFrame:
    """Per provider and model: spans that called it, their error rate and latency,
    and tokens per call."""
    calls = current_spans.select(
        *SPAN_IDENTITY,
        "status",
        closed_duration_ms("start_time", "end_time").alias("_ms"),
        F.explode("llm_calls").alias("c"),
    ).select(
        *SPAN_IDENTITY,
        "status",
        "_ms",
        F.coalesce(F.col("c.provider"), F.lit("")).alias("provider"),
        F.coalesce(F.col("c.model"), F.lit("unknown")).alias("model"),
        call_tokens(F.col("c")).alias("_tokens"),
    )
    per_span = calls.groupBy(*SPAN_IDENTITY, "status", "_ms", "provider", "model").agg(
        F.count(F.lit(1)).alias("_calls"), F.sum("_tokens").alias("_tokens")
    )
    per_span = stored(per_span)
    totals = per_span.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("spans"),
        F.avg(F.when(F.col("status") == "error", 1.0).otherwise(0.0)).alias("error_rate"),
        (F.sum("_tokens") / F.sum("_calls")).alias("tokens_per_call"),
    )
    out = with_percentiles(totals, per_span, ["provider", "model"], "_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return out.select("provider", "model", "spans", "error_rate", "p50_ms", "p95_ms", "tokens_per_call")


def step_profile(current_spans: DataFrame) -> DataFrame:
    """Per service, kind and step name: runs, errors, open spans, time and p95."""
    df = current_spans.select(
        "service_name", "kind", "name", "status", "end_time", closed_duration_ms("start_time", "end_time").alias("_ms")
    )
    df = stored(df)
    totals = df.groupBy("service_name", "kind", "name").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("end_time").isNull()).alias("open"),
        F.coalesce(F.sum("_ms"), F.lit(0.0)).alias("total_ms"),
    )
    out = with_percentiles(totals, df, ["service_name", "kind", "name"], "_ms", {"p95_ms": 0.95})
    return out.select("service_name", "kind", "name", "spans", "errors", "open", "total_ms", "p95_ms")


def ingest_lag(span_rows: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Receipt delay per service and UTC day of receipt, over distinct receipts."""
    lag = F.unix_micros("created_at") / F.lit(1_000_000.0) - F.coalesce(F.col("end_time"), F.col("start_time"))
    df = span_rows.select("service_name", F.to_date("created_at").alias("day"), lag.alias("_lag"))
    df = stored(df)
    totals = df.groupBy("service_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > F.lit(late_after_s)).alias("late_rows"),
    )
    out = with_percentiles(totals, df, ["service_name", "day"], "_lag", {"p50_lag_s": 0.5, "p95_lag_s": 0.95})
    return out.select(
        "service_name",
        "day",
        "rows",
        "p50_lag_s",
        "p95_lag_s",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )


def version_audit(span_versions: DataFrame) -> DataFrame:
    """Per UTC day of receipt: rows, exact re-deliveries, superseded versions and
    identities whose current row arrived that day."""
    per_day = span_versions.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ingest_seq").alias("distinct_rows")
    )
    distinct = span_versions.select("ingest_seq", "created_at", "service_name", "trace_id", "span_id", "start_time")
    distinct = with_start_ms(distinct.dropDuplicates(["ingest_seq"]))
    w = Window.partitionBy(*SPAN_IDENTITY).orderBy(F.col("created_at").desc(), F.col("ingest_seq").desc())
    ranked = distinct.withColumn("_current", F.row_number().over(w) == 1)
    versions = ranked.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_if(~F.col("_current")).alias("superseded"),
        F.count_if("_current").alias("identities"),
    )
    return per_day.join(versions, "day", "left").select(
        "day",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("redelivered"),
        "distinct_rows",
        F.coalesce("superseded", F.lit(0).cast("long")).alias("superseded"),
        F.coalesce("identities", F.lit(0).cast("long")).alias("identities"),
    )


def reconcile_trace_totals(trace_versions: DataFrame, current_spans: DataFrame) -> DataFrame:
    """Supplied trace totals beside totals recomputed from current spans."""
    supplied = latest_by_trace_id(trace_versions).select(
        "trace_id",
        F.col("total_tokens").alias("supplied_tokens"),
        F.col("error_count").alias("supplied_errors"),
        F.col("status").alias("supplied_status"),
        F.lit(True).alias("has_summary"),
    )
    computed = rollup_traces(current_spans).select(
        "trace_id",
        F.col("total_tokens").alias("computed_tokens"),
        F.col("error_count").alias("computed_errors"),
        F.col("status").alias("computed_status"),
        F.lit(True).alias("has_spans"),
    )
    both = supplied.join(computed, "trace_id", "full_outer")
    return both.select(
        "trace_id",
        F.coalesce("has_summary", F.lit(False)).alias("has_summary"),
        F.coalesce("has_spans", F.lit(False)).alias("has_spans"),
        "supplied_tokens",
        "computed_tokens",
        (F.col("computed_tokens") - F.col("supplied_tokens")).alias("token_diff"),
        "supplied_errors",
        "computed_errors",
        (F.col("computed_errors") - F.col("supplied_errors")).alias("error_diff"),
        "supplied_status",
        "computed_status",
        (F.col("supplied_status") == F.col("computed_status")).alias("status_match"),
    )



def confidence_calibration(current_spans: DataFrame, bands: int = 10) -> DataFrame:
    """Stated confidence against the success rate, per service and confidence band.

    Only spans with a confidence and a final status count.  ``gap`` is positive where
    agents are overconfident.
    """
    stated = current_spans.where(
        F.col("confidence").isNotNull() & ~F.isnan("confidence") & F.col("status").isin("ok", "error")
    ).select("service_name", clamp_unit("confidence").alias("_c"), (F.col("status") == "ok").cast("int").alias("_ok"))
    # Comparing with each lower border avoids the rounding of a product.
    band = sum(((F.col("_c") >= F.lit(b / bands)).cast("int") for b in range(1, bands)), F.lit(0))
    rates = stated.groupBy("service_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("spans"), F.avg("_c").alias("mean_confidence"), F.avg("_ok").alias("success_rate")
    )
    return rates.withColumn("gap", F.col("mean_confidence") - F.col("success_rate"))
