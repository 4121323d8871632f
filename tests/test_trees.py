"""Call trees, root causes, self time, critical paths and span records against
plain-Python walks over the current spans, plus hand-made broken trees."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spantide.operators import tree
from spantide.operators.versions import latest_spans
from spantide.plans import trees
from spantide.schemas import SPAN_RECORDS, SPAN_VERSIONS
from spantide.tables import read_table


@pytest.fixture(scope="module")
def current(spark, sf01):
    return latest_spans(read_table(spark, sf01, "span_versions")).toPandas()


def _nodes(current):
    ordered = current.sort_values(["created_at", "ingest_seq"])
    last = ordered.groupby(["trace_id", "span_id"]).last()
    return {k: (None if pd.isna(v) else v) for k, v in last["parent_span_id"].items()}, last


def _walk(parents, node):
    path, seen = [node[1]], {node}
    cur = node
    while True:
        parent = parents[cur]
        if parent is None:
            return path[::-1]
        nxt = (cur[0], parent)
        if nxt not in parents or nxt in seen:
            return None
        seen.add(nxt)
        path.append(parent)
        cur = nxt


def test_span_tree_matches_walk(spark, sf01, current):
    parents, _ = _nodes(current)
    got = {(r.trace_id, r.span_id): r for r in trees.span_tree(spark, sf01).collect()}
    assert set(got) == set(parents)
    for node in parents:
        path = _walk(parents, node)
        r = got[node]
        if path is None:
            assert r.orphan and r.root_span_id is None and r.depth is None
        else:
            assert not r.orphan and list(r.path) == path and r.depth == len(path) - 1 and r.root_span_id == path[0]


def _span_rows(spark, rows):
    # Spans made up for the test: (trace, span, parent, status, start, end).
    data = []
    for i, (t, s, p, status, start, end) in enumerate(rows):
        data.append((i, pd.Timestamp("2026-03-01", tz="UTC").to_pydatetime(), t, s, p, s, "agent", status, start, end,
                     "svc", "", "", "", "", None, [], [], [], 0, 0, "boom" if status == "error" else None,
                     "E" if status == "error" else None, None, "{}", []))
    return latest_spans(spark.createDataFrame(data, SPAN_VERSIONS))


def test_missing_parent_and_cycle_are_orphans(spark):
    spans = _span_rows(
        spark,
        [
            ("t", "root", None, "ok", 1.0, 9.0),
            ("t", "child", "root", "error", 2.0, 3.0),
            ("t", "lost", "nowhere", "error", 2.0, 3.0),
            ("t", "a", "b", "ok", 2.0, 3.0),
            ("t", "b", "a", "ok", 2.0, 3.0),
            ("t", "below_cycle", "a", "ok", 2.0, 3.0),
        ],
    )
    got = {r.span_id: r for r in tree.span_tree(spans).collect()}
    assert not got["child"].orphan and got["child"].depth == 1 and list(got["child"].path) == ["root", "child"]
    assert all(got[s].orphan for s in ["lost", "a", "b", "below_cycle"])
    causes = tree.root_cause_spans(spans).collect()
    assert [(c.span_id, c.failed_spans) for c in causes] == [("child", 2)]


def test_self_time_matches_interval_union(spark, sf01, current):
    got = {(r.trace_id, r.span_id, r.service_name, r.start_ms): r for r in trees.span_self_time(spark, sf01).collect()}
    kids = current.groupby(["trace_id", "parent_span_id"])
    for r in current.itertuples():
        g = got[(r.trace_id, r.span_id, r.service_name, r.start_ms.to_pydatetime())]
        key = (r.trace_id, r.span_id)
        children = kids.get_group(key) if key in kids.groups else current.iloc[0:0]
        assert g.children == len(children)
        if pd.isna(r.end_time):
            assert g.duration_ms is None and g.self_ms is None
            continue
        spans = sorted(
            (max(c.start_time, r.start_time), min(c.end_time, r.end_time))
            for c in children.itertuples()
            if not pd.isna(c.end_time)
        )
        covered, reach = 0.0, None
        for s, e in spans:
            if e <= s:
                continue
            base = s if reach is None else max(s, reach)
            covered += max(0.0, e - base)
            reach = e if reach is None else max(reach, e)
        assert g.child_ms == pytest.approx(covered * 1000, abs=1e-6)
        assert g.self_ms == pytest.approx((r.end_time - r.start_time) * 1000 - covered * 1000, abs=1e-6)


def test_self_time_cells_equal_single_pass(spark, sf01):
    spans = latest_spans(read_table(spark, sf01, "span_versions"))
    plain = tree.span_self_time(spans).orderBy("trace_id", "span_id", "service_name", "start_ms").collect()
    celled = tree.span_self_time(spans, hot_rows=3).orderBy("trace_id", "span_id", "service_name", "start_ms").collect()
    assert len(plain) == len(celled)
    for a, b in zip(plain, celled):
        assert a.children == b.children
        assert (a.child_ms is None) == (b.child_ms is None)
        if a.child_ms is not None:
            assert a.child_ms == pytest.approx(b.child_ms, abs=1e-6)


def test_critical_path_follows_last_ending_child(spark):
    spans = _span_rows(
        spark,
        [
            ("t", "root", None, "ok", 1.0, 10.0),
            ("t", "early", "root", "ok", 1.5, 4.0),
            ("t", "late", "root", "ok", 2.0, 9.0),
            ("t", "late_kid", "late", "ok", 3.0, 8.5),
            ("t", "early_kid", "early", "ok", 2.0, 3.9),
        ],
    )
    path = [r.span_id for r in tree.critical_path(spans).orderBy("step").collect()]
    assert path == ["root", "late", "late_kid"]


def test_attach_span_records(spark, sf01, current):
    got = {(r.trace_id, r.span_id, r.service_name, r.start_ms): r for r in trees.attach_span_records(spark, sf01).collect()}
    records = pd.read_parquet(os.path.join(sf01, "span_records.parquet")).drop_duplicates(["trace_id", "span_id", "seq"])
    by_span = {k: g.sort_values("seq") for k, g in records.groupby(["trace_id", "span_id"])}
    expected_keys = 0
    for r in current.itertuples():
        recs = by_span.get((r.trace_id, r.span_id))
        if recs is None:
            continue
        expected_keys += 1
        g = got[(r.trace_id, r.span_id, r.service_name, r.start_ms.to_pydatetime())]
        types = recs.record_type.value_counts()
        assert g.llm_calls_count == len(r.llm_calls) + types.get("llm_call", 0)
        assert g.tool_calls_count == len(r.tool_calls) + types.get("tool_call", 0)
        alts = list(r.alternatives) + [json.loads(p).get("value") for p in recs[recs.record_type == "alternative"].payload]
        assert list(g.alternatives) == alts
        reasoning = recs[recs.record_type == "reasoning"]
        if len(reasoning):
            assert g.reasoning == (json.loads(reasoning.payload.iloc[-1]).get("text") or "")
        confidence = recs[recs.record_type == "confidence"]
        if len(confidence):
            value = json.loads(confidence.payload.iloc[-1]).get("value")
            assert g.confidence == (None if value is None else min(1.0, max(0.0, value)))
    assert len(got) == expected_keys


def test_logged_calls_are_on_their_spans_and_count(spark, tmp_path):
    # A span and its records, made up for the test: one sent twice, some with broken payloads.
    span = {"ingest_seq": 1, "created_at": dt.datetime(2026, 3, 1), "trace_id": "t", "span_id": "s", "name": "run",
            "kind": "agent", "status": "ok", "start_time": 1772323200.0, "service_name": "svc",
            "alternatives": ["a"], "tool_calls": [], "llm_calls": [], "events": []}
    call = '{"model": "m", "response": "yes", "token_usage": {"prompt_tokens": 100, "total_tokens": 120, "completion_tokens": "20"}}'
    logged = [("llm_call", call), ("llm_call", "not json"), ("alternative", '{"value": "b"}'), ("event", '{"name": "tick"}')]
    rows = [("t", "s", 10 - i, kind, payload) for i, (kind, payload) in enumerate(logged)]
    folder, store = str(tmp_path), str(tmp_path / "store")
    spark.createDataFrame([span], SPAN_VERSIONS).write.parquet(f"{folder}/span_versions.parquet")
    spark.createDataFrame(rows + rows[:1], SPAN_RECORDS).write.parquet(f"{folder}/span_records.parquet")
    trace = trees.records_to_traces(spark, folder, out=store).collect()[0]
    assert (trace.attached_records, trace.total_llm_calls, trace.total_tool_calls, trace.total_tokens) == (4, 2, 0, 120)
    assert abs(trace.total_cost - 0.003) < 1e-12
    done = read_table(spark, store, "span_versions").collect()[0]
    assert [c.response for c in done.llm_calls] == [None, "yes"]
    assert done.alternatives == ["a", "b"] and [e.name for e in done.events] == ["tick"]


def test_cycles_end_within_a_few_rounds(spark):
    """Cycles of two and three spans, with spans that hang from them, in a large trace."""
    child = F.when(F.col("id") == 0, None).when(F.col("id").isin(1, 2), 3 - F.col("id")).when(F.col("id").isin(3, 4, 5), 3 + (F.col("id") - 2) % 3)
    parent = F.when(F.col("id") < 6, child).when(F.col("id") < 9, F.col("id") - 5).otherwise(0)
    nodes = spark.range(200_000).select(F.lit("t").alias("trace_id"), F.col("id").cast("string").alias("span_id"), parent.cast("string").alias("parent_span_id"))
    found = tree.resolve_chains(nodes, max_rounds=5)
    assert sorted(int(r.span_id) for r in found.where("orphan").collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    unfinished = tree.resolve_chains(nodes, max_rounds=4).where("orphan").count()
    assert unfinished == 8 and found.agg(F.max("depth")).first()[0] == 1
