"""Call trees: roots, depths and paths from parent links; root causes, self time
and the critical path.

Chains are resolved by pointer jumping: every unresolved node repeatedly jumps
to its current ancestor's ancestor, so a chain of length L resolves in about
log2(L) rounds of equi-joins on (trace_id, span_id), whatever the depth.  A
chain that meets a missing parent marks its nodes as orphans, and so does a cycle: after
about log2 of its length rounds each of its nodes finds itself among its ancestors.  Each round's state
is checkpointed, which cuts the lineage of the growing plan.  Joins are on span
keys; many children of one parent are a skewed key that adaptive execution
splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.functions import closed_duration_ms, epoch_to_ms_timestamp
from spantide.operators.skew import DEFAULT_HOT_ROWS, split_groups, with_cells
from spantide.session import checkpoint_dir


def tree_nodes(current_spans: DataFrame) -> DataFrame:
    """Distinct (trace_id, span_id) nodes; the parent is that of the node's newest
    current row (greatest created_at, ingest_seq)."""
    order = F.struct("created_at", "ingest_seq")
    return current_spans.groupBy("trace_id", "span_id").agg(
        F.max_by("parent_span_id", order).alias("parent_span_id"),
        F.max_by("status", order).alias("status"),
        F.max_by(F.struct("name", "error_type", "error_message", "start_time"), order).alias("_row"),
    )


def resolve_chains(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root, depth and path of every node from ``(trace_id, span_id, parent_span_id)``.

    Returns ``trace_id, span_id, root_span_id, depth, path, orphan``.  Each round
    joins the still unresolved nodes with the state of their current ancestors;
    only unresolved nodes are rewritten (and checkpointed), resolved ones are kept
    as they are.  A node among its own ancestors is part of a cycle.
    """
    checkpoint_dir(nodes.sparkSession)
    base = nodes.select("trace_id", "span_id", "parent_span_id")
    is_root = F.col("parent_span_id").isNull()
    start = (
        base.select(
            "trace_id",
            "span_id",
            F.col("parent_span_id").alias("anc"),
            F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            F.array("span_id").alias("seg"),
            F.when(is_root, F.col("span_id")).alias("root_span_id"),
            F.when(is_root, F.lit(0)).alias("depth"),
            F.when(is_root, F.array("span_id")).alias("path"),
            is_root.alias("done"),
            F.lit(False).alias("orphan"),
        )
        .checkpoint()
    )
    resolved = [start.where("done")]
    pending = start.where(~F.col("done"))
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        state = pending
        for part in resolved:
            state = state.unionByName(part)
        a = state.select(
            "trace_id",
            F.col("span_id").alias("anc"),
            F.col("anc").alias("a_anc"),
            F.col("dist").alias("a_dist"),
            F.col("seg").alias("a_seg"),
            F.col("root_span_id").alias("a_root"),
            F.col("depth").alias("a_depth"),
            F.col("path").alias("a_path"),
            F.col("done").alias("a_done"),
            F.col("orphan").alias("a_orphan"),
            F.lit(True).alias("a_found"),
        )
        stepped = pending.join(a, ["trace_id", "anc"], "left")
        missing = F.col("a_found").isNull()
        resolved_now = ~missing & F.col("a_done") & ~F.col("a_orphan")
        jump = ~missing & ~F.col("a_done")
        dist = F.when(jump, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist"))
        looped = jump & ((F.col("a_anc") == F.col("span_id")) | F.array_contains("a_seg", F.col("span_id")))
        broken = missing | (F.col("a_done") & F.col("a_orphan")) | looped
        stepped = stepped.select(
            "trace_id",
            "span_id",
            F.when(jump, F.col("a_anc")).alias("anc"),
            dist.alias("dist"),
            F.when(jump, F.concat("a_seg", "seg")).otherwise(F.col("seg")).alias("seg"),
            F.when(resolved_now, F.col("a_root")).alias("root_span_id"),
            F.when(resolved_now, F.col("a_depth") + F.col("dist")).alias("depth"),
            F.when(resolved_now, F.concat("a_path", "seg")).alias("path"),
            (resolved_now | broken).alias("done"),
            broken.alias("orphan"),
        ).checkpoint()
        resolved.append(stepped.where("done"))
        pending = stepped.where(~F.col("done"))
    state = pending
    for part in resolved:
        state = state.unionByName(part)
    return state.select(
        "trace_id",
        "span_id",
        F.when(F.col("done") & ~F.col("orphan"), F.col("root_span_id")).alias("root_span_id"),
        F.when(F.col("done") & ~F.col("orphan"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done") & ~F.col("orphan"), F.col("path")).alias("path"),
        (~F.col("done") | F.col("orphan")).alias("orphan"),
    )


def span_tree(current_spans: DataFrame) -> DataFrame:
    """Root, depth and path of every node of the current spans; broken or looping
    chains are orphans."""
    return resolve_chains(tree_nodes(current_spans))


def root_cause_spans(current_spans: DataFrame) -> DataFrame:
    """Per trace with failures: the deepest failed node that reaches a root."""
    nodes = tree_nodes(current_spans)
    tree = resolve_chains(nodes)
    joined = nodes.join(tree, ["trace_id", "span_id"])
    failed = joined.where(F.col("status") == "error")
    pick = F.when(~F.col("orphan"), F.struct((-F.col("depth")).alias("d"), F.col("_row.start_time"), F.col("span_id")))
    out = failed.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("failed_spans"),
        F.min_by(F.struct("span_id", "depth", "_row"), pick).alias("_pick"),
    )
    return out.where(F.col("_pick").isNotNull()).select(
        "trace_id",
        F.col("_pick.span_id").alias("span_id"),
        F.col("_pick.depth").alias("depth"),
        F.col("_pick._row.name").alias("name"),
        F.col("_pick._row.error_type").alias("error_type"),
        F.col("_pick._row.error_message").alias("error_message"),
        "failed_spans",
    )


def span_self_time(current_spans: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per current span: time not covered by any of its children.

    The union of the children's intervals (clipped to the parent) is measured in
    one ordered pass: sorted by start, each interval adds the part of it beyond the
    furthest end seen before it.  The running maximum is computed in time cells
    for very large families, with the maxima of earlier cells carried over.
    """
    spans = current_spans.select(*["trace_id", "span_id", "service_name", "start_ms", "start_time", "end_time", "parent_span_id"])
    parents = spans.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.col("service_name").alias("p_service"),
        F.col("start_ms").alias("p_start_ms"),
        F.col("start_time").alias("p_start"),
        F.col("end_time").alias("p_end"),
    )
    children = spans.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", "parent_span_id", F.col("span_id").alias("c_id"), F.col("start_time").alias("c_start"),
        F.col("end_time").alias("c_end"),
    )
    pairs = parents.join(children, ["trace_id", "parent_span_id"])
    counts = pairs.groupBy("trace_id", "parent_span_id", "p_service", "p_start_ms").agg(
        F.count(F.lit(1)).alias("children")
    )
    clipped = pairs.where(F.col("c_end").isNotNull() & F.col("p_end").isNotNull()).select(
        "trace_id",
        "parent_span_id",
        "p_service",
        "p_start_ms",
        "c_id",
        F.greatest("c_start", "p_start").alias("s"),
        F.least("c_end", "p_end").alias("e"),
    ).where(F.col("e") > F.col("s"))
    family = ["trace_id", "parent_span_id", "p_service", "p_start_ms"]
    by_start = ["s", "e", "c_id"]
    hot = split_groups(clipped, family, by_start, hot_rows)
    cells = with_cells(clipped, family, by_start, hot)
    if hot is None:
        cells = cells.withColumn("_carry", F.lit(None).cast("double"))
    else:
        cell_max = cells.where(F.col("_g_min").isNotNull()).groupBy(*family, "_cell").agg(F.max("e").alias("_cell_max"))
        earlier = Window.partitionBy(*family).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
        # Only very large families have cells: a bounded table, broadcast.
        carry = cell_max.select(*family, "_cell", F.max("_cell_max").over(earlier).alias("_carry"))
        cells = cells.join(F.broadcast(carry), [*family, "_cell"], "left")
    before = Window.partitionBy(*family, "_cell").orderBy(*by_start).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.max("e").over(before), F.col("_carry"))
    added = F.greatest(F.lit(0.0), F.col("e") - F.greatest(F.col("s"), F.coalesce(reach, F.col("s"))))
    covered = cells.select(*family, added.alias("_added")).groupBy(*family).agg(
        (F.sum("_added") * F.lit(1000.0)).alias("child_ms")
    )
    out = (
        spans.join(
            counts.withColumnRenamed("parent_span_id", "span_id")
            .withColumnRenamed("p_service", "service_name")
            .withColumnRenamed("p_start_ms", "start_ms"),
            ["trace_id", "span_id", "service_name", "start_ms"],
            "left",
        )
        .join(
            covered.withColumnRenamed("parent_span_id", "span_id")
            .withColumnRenamed("p_service", "service_name")
            .withColumnRenamed("p_start_ms", "start_ms"),
            ["trace_id", "span_id", "service_name", "start_ms"],
            "left",
        )
    )
    dur = closed_duration_ms("start_time", "end_time")
    child_ms = F.when(F.col("end_time").isNotNull(), F.coalesce("child_ms", F.lit(0.0)))
    return out.select(
        "trace_id",
        "span_id",
        "service_name",
        "start_ms",
        F.coalesce("children", F.lit(0).cast("long")).alias("children"),
        dur.alias("duration_ms"),
        child_ms.alias("child_ms"),
        (dur - child_ms).alias("self_ms"),
    )


def critical_path(current_spans: DataFrame) -> DataFrame:
    """The chain of spans that set each trace's end: from the first root, step to
    the child that ended last, and so on.

    Each node keeps only the link to its parent if it is that parent's last-ending
    child; chains of such links that reach the trace's first root form the path.
    """
    nodes = tree_nodes(current_spans)
    ends = current_spans.groupBy("trace_id", "span_id").agg(
        F.max_by("end_time", F.struct("created_at", "ingest_seq")).alias("end_time"),
        F.max_by("start_time", F.struct("created_at", "ingest_seq")).alias("start_time"),
        F.max_by("kind", F.struct("created_at", "ingest_seq")).alias("kind"),
    )
    info = nodes.join(ends, ["trace_id", "span_id"])
    children = info.where(F.col("parent_span_id").isNotNull() & F.col("end_time").isNotNull())
    last_child = children.groupBy("trace_id", "parent_span_id").agg(
        F.max_by("span_id", F.struct("end_time", F.col("span_id"))).alias("span_id")
    ).withColumn("_critical", F.lit(True))
    links = info.join(last_child, ["trace_id", "parent_span_id", "span_id"], "left").select(
        "trace_id",
        "span_id",
        F.when(F.col("parent_span_id").isNull() | F.col("_critical"), F.col("parent_span_id"))
        .otherwise(F.lit("\u0000broken"))
        .alias("parent_span_id"),
    )
    chains = resolve_chains(links)
    roots = info.where(F.col("parent_span_id").isNull()).groupBy("trace_id").agg(
        F.min_by("span_id", F.struct("start_time", "span_id")).alias("root_span_id")
    )
    on_path = chains.where(~F.col("orphan")).join(roots, ["trace_id", "root_span_id"])
    return on_path.join(info, ["trace_id", "span_id"]).select(
        "trace_id",
        "root_span_id",
        F.col("depth").alias("step"),
        "span_id",
        F.col("_row.name").alias("name"),
        "kind",
        epoch_to_ms_timestamp("start_time").alias("start_time"),
        epoch_to_ms_timestamp("end_time").alias("end_time"),
        closed_duration_ms("start_time", "end_time").alias("duration_ms"),
    )
