"""Exploring traces: filters, pages, lookups, span summaries and timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantide.functions import (
    array_size0,
    duration_ms,
    empty_if_null,
    epoch_to_ms_timestamp,
    span_tokens,
)
from spantide.operators.skew import DEFAULT_HOT_ROWS, numbered

# A page or id list at most this long is broadcast to the span table; longer
# lists fall back to a shuffled join.
BROADCAST_ID_ROWS = 100_000


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v == "")


def filter_traces(
    current_traces: DataFrame,
    service_name: str | None = None,
    status: str | None = None,
    start_from=None,
    start_to=None,
) -> DataFrame:
    """Keep current traces matching every given filter (empty means no filter).

    Bounds are inclusive and both test the start.  Filters run on current
    versions only, so a stale version never qualifies a trace.
    """
    df = current_traces
    if not _blank(service_name):
        df = df.where(F.col("service_name") == F.lit(service_name))
    if not _blank(status):
        df = df.where(F.col("status") == F.lit(status))
    if not _blank(start_from):
        df = df.where(F.col("start_ms") >= F.to_timestamp(F.lit(str(start_from))))
    if not _blank(start_to):
        df = df.where(F.col("start_ms") <= F.to_timestamp(F.lit(str(start_to))))
    return df


def span_counts(current_spans: DataFrame) -> DataFrame:
    """Current spans per trace_id (partially aggregated before the shuffle)."""
    return current_spans.groupBy("trace_id").agg(F.count(F.lit(1)).alias("span_count"))


def root_names(current_spans: DataFrame) -> DataFrame:
    """Per trace_id, the name of the earliest span with no parent (ties by span_id)."""
    roots = current_spans.where(F.col("parent_span_id").isNull())
    return roots.groupBy("trace_id").agg(
        F.min_by("name", F.struct("start_time", "span_id")).alias("root_span_name")
    )


def trace_span_counts(current_traces: DataFrame, current_spans: DataFrame) -> DataFrame:
    """Every current trace with the number of current spans sharing its trace_id."""
    return current_traces.join(span_counts(current_spans), "trace_id", "left").select(
        "service_name", "start_ms", "trace_id", F.coalesce("span_count", F.lit(0).cast("long")).alias("span_count")
    )


def trace_root_names(current_traces: DataFrame, current_spans: DataFrame) -> DataFrame:
    """Every current trace with the name of its root span, found by a NULL parent."""
    return current_traces.join(root_names(current_spans), "trace_id", "left").select(
        "service_name", "start_ms", "trace_id", "root_span_name"
    )


def _ids_frame(ids: DataFrame, bound: int) -> DataFrame:
    return F.broadcast(ids) if bound <= BROADCAST_ID_ROWS else ids


def spans_of(span_versions: DataFrame, ids: DataFrame, bound: int) -> DataFrame:
    """Span versions of the given trace ids, selected before version resolution.

    The identity includes trace_id, so narrowing first gives the same current rows
    while shuffling only the spans of these traces.
    """
    return span_versions.join(_ids_frame(ids.select("trace_id").distinct(), bound), "trace_id", "left_semi")


TRACE_LIST_COLUMNS = [
    "position",
    "trace_id",
    "service_name",
    "start_time",
    "end_time",
    "duration_ms",
    "span_count",
    "status",
    "error_count",
    "total_tokens",
    "total_cost",
    "root_span_name",
]


def hours_of_page(traces: DataFrame, offset: int, limit: int) -> tuple[DataFrame, int, int]:
    """The traces of the hours that rows ``offset + 1 .. offset + limit`` of the newest-first
    list lie in, the number of traces in later hours, and the total.

    Counts per hour, a row for each hour that has traces, tell where a page lies.
    """
    counts = traces.groupBy(F.date_trunc("hour", "start_ms").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    before, skipped, touched = 0, 0, []
    for row in sorted(counts.collect(), key=lambda r: r.hour, reverse=True):
        if before + row.n <= offset:
            skipped = before + row.n
        elif before < offset + limit:
            touched.append(row.hour)
        before += row.n
    if not touched:
        return traces.limit(0), skipped, before
    first, last = F.lit(touched[-1]), F.lit(touched[0])
    return traces.where((F.col("start_ms") >= first) & (F.col("start_ms") < last + F.expr("interval 1 hour"))), skipped, before


def trace_page(filtered: DataFrame, current_spans_of, offset: int, limit: int) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the newest-first trace list, with
    span counts and root names for just those rows, and ``total``, the length of the list.

    Only the traces of the page's hours are sorted, however deep the page."""
    order = [F.col("start_ms").desc(), F.col("trace_id").asc()]
    near, skipped, total = hours_of_page(filtered, offset, limit)
    page = near.orderBy(*order).offset(offset - skipped).limit(limit)
    page = page.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    spans = current_spans_of(page, limit)
    joined = page.join(span_counts(spans), "trace_id", "left").join(root_names(spans), "trace_id", "left")
    listed = joined.select(
        F.col("position").cast("long").alias("position"),
        "trace_id",
        "service_name",
        F.col("start_ms").alias("start_time"),
        epoch_to_ms_timestamp("end_time").alias("end_time"),
        F.col("total_duration_ms").alias("duration_ms"),
        F.coalesce("span_count", F.lit(0).cast("long")).alias("span_count"),
        "status",
        "error_count",
        "total_tokens",
        "total_cost",
        "root_span_name",
    )
    return listed.withColumn("total", F.lit(total).cast("long"))


def span_summaries(current_spans: DataFrame, *extra: Column) -> DataFrame:
    """Current spans projected to their 17 summary fields, call arrays as counts, and ``extra`` columns."""
    return current_spans.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        "kind",
        "status",
        F.col("start_ms").alias("start_time"),
        epoch_to_ms_timestamp("end_time").alias("end_time"),
        duration_ms("start_time", "end_time").alias("duration_ms"),
        "service_name",
        empty_if_null("input").alias("input"),
        empty_if_null("output").alias("output"),
        empty_if_null("reasoning").alias("reasoning"),
        "confidence",
        array_size0("tool_calls").alias("tool_calls_count"),
        array_size0("llm_calls").alias("llm_calls_count"),
        span_tokens("llm_calls").alias("total_tokens"),
        *extra,
    )


def trace_timeline(
    current_spans: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, received: DataFrame | None = None
) -> DataFrame:
    """Each trace's current spans in start order: step number and offset from the
    trace's first start.  Very large traces are numbered in cells; ``received``, the span
    versions, tells cheaply that there are none."""
    base = current_spans.select("trace_id", "span_id", "service_name", "start_ms", "start_time", "end_time", "kind", "name")
    steps = numbered(base, ["trace_id"], ["start_time", "span_id", "service_name"], "step", hot_rows, None if received is None else received.select("trace_id"))
    return steps.select(
        "trace_id",
        "span_id",
        "service_name",
        "start_ms",
        "step",
        ((F.col("start_time") - F.col("_group_min")) * F.lit(1000.0)).alias("offset_ms"),
        duration_ms("start_time", "end_time").alias("duration_ms"),
        "kind",
        "name",
    )


def first_roots(current_spans: DataFrame) -> DataFrame:
    """Per trace_id, the earliest span with no parent (ties by span_id), whole row."""
    roots = current_spans.where(F.col("parent_span_id").isNull())
    w = Window.partitionBy("trace_id").orderBy("start_time", "span_id")
    return roots.withColumn("_root_rank", F.row_number().over(w)).where("_root_rank = 1").drop("_root_rank")


def late_spans(current_spans: DataFrame) -> DataFrame:
    """Non-root spans that ended after their trace's root span ended."""
    roots = first_roots(current_spans).where(F.col("end_time").isNotNull()).select(
        "trace_id", F.col("end_time").alias("_root_end")
    )
    children = current_spans.where(F.col("parent_span_id").isNotNull() & F.col("end_time").isNotNull())
    late = children.join(roots, "trace_id", "inner").where(F.col("end_time") > F.col("_root_end"))
    return late.select(
        "trace_id",
        "span_id",
        "service_name",
        F.col("start_ms").alias("start_time"),
        ((F.col("end_time") - F.col("_root_end")) * F.lit(1000.0)).alias("lateness_ms"),
    )


def open_traces(current_spans: DataFrame, as_of, min_age_hours: float = 1.0) -> DataFrame:
    """Traces whose first root is still open ``min_age_hours`` after it started."""
    cutoff = F.to_timestamp(F.lit(str(as_of))) - F.make_interval(secs=F.lit(float(min_age_hours) * 3600.0))
    roots = first_roots(current_spans).where(F.col("end_time").isNull() & (F.col("start_ms") <= cutoff))
    activity = current_spans.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("status") == "error").alias("error_spans"),
        F.greatest(F.max("start_ms"), F.max(epoch_to_ms_timestamp("end_time"))).alias("last_activity"),
    )
    return roots.join(activity, "trace_id", "inner").select(
        "trace_id",
        "service_name",
        F.col("span_id").alias("root_span_id"),
        F.col("start_ms").alias("root_start"),
        "spans",
        "error_spans",
        "last_activity",
    )
