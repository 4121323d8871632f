"""How steps call one another: failures passed on to callers, and steps that hang.

Both reports join spans to their parents on ``(trace_id, span_id)``.  The parent side is
unique on that key, so a step with very many children only makes the child side skewed,
which adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantide.operators.versions import epoch_seconds, newest_per_key

STEP = ["trace_id", "span_id"]
GRAPH_EDGE = ["service_name", "parent_kind", "parent_name", "kind", "name"]


def newest_steps(span_versions: DataFrame) -> DataFrame:
    """The newest version per ``(trace_id, span_id)``, whatever its start or service."""
    return newest_per_key(span_versions, STEP)


def workflow_graph(steps: DataFrame) -> DataFrame:
    """Calls between kinds and names of steps, and how often a failure reached the caller.

    A span whose parent is in the same trace is one call; a span that names itself as
    parent counts as a call too.  ``spread_rate`` is NULL where no call failed.
    """
    callers = steps.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.col("kind").alias("parent_kind"),
        F.col("name").alias("parent_name"),
        (F.col("status") == "error").alias("_caller_failed"),
    )
    called = steps.select(
        "trace_id", "parent_span_id", "service_name", "kind", "name", (F.col("status") == "error").alias("_failed")
    ).where(F.col("parent_span_id").isNotNull())
    # Counting per trace first makes distinct traces a plain count.
    per_trace = (
        called.join(callers, ["trace_id", "parent_span_id"])
        .groupBy(*GRAPH_EDGE, "trace_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if("_failed").alias("failed"),
            F.count_if(F.col("_failed") & F.col("_caller_failed")).alias("spread"),
        )
    )
    edges = per_trace.groupBy(*GRAPH_EDGE).agg(
        F.sum("calls").alias("calls"),
        F.count(F.lit(1)).alias("traces"),
        F.sum("failed").alias("failed"),
        F.sum("spread").alias("spread"),
    )
    return edges.withColumn("spread_rate", F.try_divide("spread", "failed"))


def stuck_steps(steps: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The innermost open spans at ``as_of`` (UTC), with the time elapsed so far.

    A span is open if it has no end and had started by then.  Open spans that another
    open span names as its parent are only waiting and are left out.
    """
    now = F.lit(epoch_seconds(as_of))
    running = steps.where(F.col("end_time").isNull() & (F.col("start_time") <= now))
    waiting = (
        running.where(F.col("parent_span_id") != F.col("span_id"))
        .select("trace_id", F.col("parent_span_id").alias("span_id"))
        .distinct()
    )
    innermost = running.join(waiting, STEP, "left_anti").select(
        *STEP, "parent_span_id", "service_name", "kind", "name", ((now - F.col("start_time")) * 1000).alias("elapsed_ms")
    )
    parents = steps.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("name").alias("parent_name"))
    return innermost.join(parents, ["trace_id", "parent_span_id"], "left").select(
        *STEP, "service_name", "kind", "name", "parent_name", "elapsed_ms"
    )
