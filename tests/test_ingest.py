"""Ingest envelopes and validation against a plain-Python reading of the rules,
plus hand-made envelopes with broken parts."""

import json
import os

import pandas as pd

from spantide.plans import analytics, dashboard, explore
from spantide.plans import ingest as ingest_jobs
from spantide.schemas import SPAN_BATCHES
from spantide.sources import ingest

KINDS = {"agent", "thought", "tool_call", "llm", "decision", "action", "retrieval"}
STATUSES = {"unset", "ok", "error"}


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _iso(v):
    if not isinstance(v, str):
        return False
    import re

    return bool(re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$", v))


def expected_reasons(route, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return [(None, ["bad_body"])]
    if not isinstance(doc, dict) or not isinstance(doc.get("spans"), list):
        return [(None, ["bad_body"])]
    out = []
    for i, span in enumerate(doc["spans"]):
        reasons = set()
        obj = isinstance(span, dict)
        if not obj:
            reasons.add("not_object")
        s = span if obj else {}
        for f in ["trace_id", "span_id", "name", "start_time"]:
            if s.get(f) is None:
                reasons.add(f"missing:{f}")
        for f in ["start_time", "end_time"]:
            v = s.get(f)
            if v is not None:
                ok = _is_number(v) if route == "/v1/ingest" else (_is_number(v) or _iso(v))
                if not ok:
                    reasons.add(f"type:{f}")
        if route == "/v1/ingest":
            for f, allowed in (("kind", KINDS), ("status", STATUSES)):
                v = s.get(f)
                if v is not None and v not in allowed:
                    reasons.add(f"enum:{f}")
        if reasons:
            out.append((i, sorted(reasons)))
    return out


def test_validate_records_matches_python(spark, sf01):
    batches = pd.read_parquet(os.path.join(sf01, "span_batches.parquet"))
    want = set()
    for r in batches.itertuples():
        for idx, reasons in expected_reasons(r.route, r.body):
            want.add((r.batch_id, idx, tuple(reasons)))
    got = {
        (r["batch_id"], None if pd.isna(r["span_index"]) else int(r["span_index"]), tuple(r["reasons"]))
        for r in ingest_jobs.validate_records(spark, sf01).toPandas().to_dict("records")
    }
    assert got == want


def test_accepted_counts_match_python(spark, sf01):
    batches = pd.read_parquet(os.path.join(sf01, "span_batches.parquet"))
    want = {"/v1/ingest": 0, "/ingest": 0}
    for r in batches.itertuples():
        rejected = expected_reasons(r.route, r.body)
        if rejected and rejected[0][0] is None:
            continue
        want[r.route] += len(json.loads(r.body)["spans"]) - len(rejected)
    assert ingest_jobs.ingest_span_batches(spark, sf01).count() == want["/v1/ingest"]
    assert ingest_jobs.ingest_flat_spans(spark, sf01).count() == want["/ingest"]


def _batches(spark, rows):
    # Envelopes made up for the test.
    return spark.createDataFrame(
        [(i, pd.Timestamp("2026-03-01", tz="UTC").to_pydatetime(), route, body) for i, (route, body) in enumerate(rows)],
        SPAN_BATCHES,
    )


def test_broken_parts_are_quarantined_and_good_span_kept(spark):
    good = {"trace_id": "t1", "span_id": "s1", "name": "step", "start_time": 1772323200.1234567, "end_time": 1772323201.5}
    body = json.dumps(
        {
            "spans": [
                good,
                {"trace_id": "t1", "name": "x", "start_time": 1.0},
                {"trace_id": "t1", "span_id": "s3", "name": "x", "start_time": 1.0, "kind": "Tool"},
                {"trace_id": "t1", "span_id": "s4", "name": "x", "start_time": "soon"},
            ],
            "service_name": "svc",
        }
    )
    df = _batches(spark, [("/v1/ingest", body), ("/v1/ingest", '{"spans": [{"trace_id": "t"')])
    reasons = {(r.span_index, tuple(r.reasons)) for r in ingest.validate_records(df).collect()}
    assert reasons == {
        (None, ("bad_body",)),
        (1, ("missing:span_id",)),
        (2, ("enum:kind",)),
        (3, ("type:start_time",)),
    }
    kept = ingest.ingest_nested(df).collect()
    assert len(kept) == 1
    row = kept[0]
    assert (row.span_id, row.kind, row.status, row.service_name, row.service_version) == ("s1", "agent", "unset", "svc", "")
    assert row.start_time.isoformat().endswith("00:00:00.123000")
    assert abs(row.duration_ms - (1772323201.5 - 1772323200.1234567) * 1000) < 1e-6
    assert row.input == "" and row.month == 202603


def test_flat_span_folds_model_and_tokens(spark):
    span = {
        "trace_id": "t",
        "span_id": "s",
        "name": "llm_step",
        "start_time": "2026-03-01T00:00:00.5+00:00",
        "end_time": 1772323201.0,
        "model": None,
        "input_tokens": 1000,
        "output_tokens": 500,
        "tools_called": ["search", "fetch"],
        "metadata": {"env": "prod"},
    }
    df = _batches(spark, [("/ingest", json.dumps({"spans": [span]}))])
    row = ingest.ingest_flat(df).collect()[0]
    assert row.service_name == "default" and row.status == "ok" and row.kind == "agent"
    assert row.total_tokens == 1500
    assert abs(row.total_cost - 0.06) < 1e-12
    assert row.llm_calls[0].model == "unknown"
    assert [t.name for t in row.tool_calls] == ["search", "fetch"]
    assert row.duration_ms == 500.0
    assert json.loads(row.attributes) == {"env": "prod"}


def test_batch_report_counts(spark, sf01):
    batches = pd.read_parquet(os.path.join(sf01, "span_batches.parquet"))
    got = {r.batch_id: (r.received, r.accepted, r.rejected) for r in ingest_jobs.batch_report(spark, sf01).collect()}
    assert len(got) == len(batches)
    for r in batches.itertuples():
        rejected = expected_reasons(r.route, r.body)
        if rejected and rejected[0][0] is None:
            assert got[r.batch_id] == (None, 0, 0)
            continue
        n = len(json.loads(r.body)["spans"])
        assert got[r.batch_id] == (n, n - len(rejected), len(rejected))


def _store_of(spark, tmp_path, name, batches):
    folder = str(tmp_path / name)
    batches.write.parquet(f"{folder}/span_batches.parquet")
    store = f"{folder}/store"
    stats = ingest_jobs.ingest_to_service_stats(spark, folder, out=store)
    return store, sorted(tuple(r) for r in stats.collect())


def test_ingested_spans_are_read_by_every_query(spark, tmp_path):
    # Spans made up for the test: a root and a failed step, then the step sent again as ok.
    root = {"trace_id": "t1", "span_id": "a", "name": "run", "start_time": 1772323200.0, "end_time": 1772323204.0, "status": "ok"}
    step = {**root, "span_id": "b", "parent_span_id": "a", "name": "search", "end_time": 1772323202.0, "status": "error"}
    requests = [
        ("/v1/ingest", json.dumps({"spans": [root, step, {"name": "no ids"}], "service_name": "svc"})),
        ("/v1/ingest", json.dumps({"spans": [{**step, "status": "ok"}], "service_name": "svc"})),
    ]
    store, stats = _store_of(spark, tmp_path, "once", _batches(spark, requests))
    assert [(r[0], r[1], r[2], r[3], r[5]) for r in stats] == [("svc", 1, 2, 0, 4000.0)]
    assert sorted(tuple(r) for r in dashboard.service_stats(spark, store).collect()) == stats
    page = explore.page_traces(spark, store).collect()
    assert [(r.trace_id, r.span_count, r.root_span_name) for r in page] == [("t1", 2, "run")]
    assert [(r.parent_name, r.name, r.calls) for r in analytics.workflow_graph(spark, store).collect()] == [("run", "search", 1)]
    assert spark.read.parquet(f"{store}/quarantine").count() == 1

    _, again = _store_of(spark, tmp_path, "twice", _batches(spark, requests + requests))
    assert again == stats


def test_requests_with_any_batch_id_are_stored_in_their_order(spark, tmp_path):
    # Requests made up for the test, received at one instant: the greatest batch id and position win.
    step = {"trace_id": "t1", "span_id": "a", "name": "run", "start_time": 1772323200.0, "end_time": 1772323204.0}
    body = lambda *states: json.dumps({"spans": [{**step, "status": s} for s in states], "service_name": "svc"})
    rows = _batches(spark, [("/v1/ingest", body("error", "ok")), ("/v1/ingest", body("error")), ("/v1/ingest", body("ok", "error"))]).collect()
    batches = spark.createDataFrame([(i, *r[1:]) for i, r in zip((2**62, -5, 2**40), rows)], SPAN_BATCHES)
    store, stats = _store_of(spark, tmp_path, "far", batches)
    assert [r[:4] for r in stats] == [("svc", 1, 1, 0)]
    versions = spark.read.parquet(f"{store}/span_versions.parquet").orderBy("ingest_seq").collect()
    assert [r.status for r in versions] == ["error", "ok", "error", "error", "ok"]
