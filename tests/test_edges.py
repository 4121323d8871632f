"""Hand-made edge cases: versions, roll-up status, percentiles, search terms,
paging, limiter windows, clamping, truncation and the split of very large groups."""

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spantide.functions import clamp_unit, context_utilization, search_snippet, span_cost, truncate_with_ellipsis
from spantide.operators import access, explore, search, stats, tree
from spantide.operators.insights import anomaly_scores, otel_spans, root_cause_summaries, similar_failures
from spantide.operators.rollup import rollup_traces
from spantide.operators.skew import numbered
from spantide.operators.versions import latest_spans
from spantide.schemas import API_KEYS, REQUEST_LOG, SPAN_VERSIONS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def span_rows(spark, rows):
    """Spans made up for the test: dicts overriding a plain ok span."""
    data = []
    for i, r in enumerate(rows):
        base = {
            "ingest_seq": i, "created_at": T0 + dt.timedelta(seconds=i), "trace_id": "t", "span_id": f"s{i}",
            "parent_span_id": None, "name": "step", "kind": "agent", "status": "ok", "start_time": 1772323200.0,
            "end_time": 1772323201.0, "service_name": "svc", "service_version": "1", "input": "", "output": "",
            "reasoning": "", "confidence": None, "alternatives": [], "tool_calls": [], "llm_calls": [],
            "context_tokens_used": 0, "context_tokens_limit": 0, "error_message": None, "error_type": None,
            "stack_trace": None, "attributes": "{}", "events": [],
        }
        base.update(r)
        data.append(tuple(base[f.name] for f in SPAN_VERSIONS.fields))
    return spark.createDataFrame(data, SPAN_VERSIONS)


def call(prompt, completion, total=None):
    return {"model": "m", "provider": "p", "messages": [], "response": None,
            "token_usage": {"prompt_tokens": prompt, "completion_tokens": completion, "total_tokens": total},
            "temperature": 1.0, "error": None}


def test_cost_formula(spark):
    df = span_rows(spark, [{"llm_calls": [call(1000, 500)]}, {"llm_calls": []}])
    costs = [r[0] for r in df.select(span_cost("llm_calls")).collect()]
    assert costs == [pytest.approx(0.06, abs=1e-12), 0.0]
    assert Decimal("0.06") == Decimal(str(round(costs[0], 10)))


def test_newer_version_hides_old_search_hit(spark):
    df = span_rows(spark, [{"span_id": "a", "output": "needle here"}, {"span_id": "a", "output": "nothing"}])
    current = latest_spans(df)
    assert search.search_spans(current, "needle").count() == 0
    assert latest_spans(span_rows(spark, [{"span_id": "a"}, {"span_id": "a", "start_time": 1772323200.002}])).count() == 2


def test_rollup_status_and_open_traces(spark):
    mixed = span_rows(spark, [{"span_id": "a", "status": "ok"}, {"span_id": "b", "status": "unset", "parent_span_id": "a"}])
    assert rollup_traces(mixed).first().status == "unset"
    open_only = span_rows(spark, [{"end_time": None, "status": "unset"}])
    r = rollup_traces(open_only).first()
    assert r.end_time is None and r.duration_ms == 0.0


def test_percentiles_interpolate(spark):
    traces = spark.createDataFrame([("s", float(v)) for v in (100, 200, 300, 400)], "service_name string, total_duration_ms double")
    row = stats.latency_profile(traces).orderBy("percentile").collect()
    assert [r.duration_ms for r in row] == [pytest.approx(250.0), pytest.approx(385.0), pytest.approx(397.0)]


def test_search_terms_are_literal(spark):
    df = span_rows(
        spark,
        [
            {"span_id": "a", "input": "abc"},
            {"span_id": "b", "input": "a_c"},
            {"span_id": "c", "input": "100% done"},
            {"span_id": "d", "input": "it's"},
            {"span_id": "e", "input": "Élan"},
        ],
    )
    current = latest_spans(df)

    def ids(q):
        return sorted(r.span_id for r in search.search_spans(current, q).collect())

    assert ids("   ") == [] and ids(None) == []
    assert ids("a_c") == ["b"]
    assert ids("100%") == ["c"]
    assert ids("'") == ["d"]
    assert ids("élan") == ["e"] and ids("ÉLAN") == ["e"]


def test_snippet_prefers_error_then_reasoning(spark):
    df = span_rows(spark, [{"error_message": "", "reasoning": "because", "output": "out"}])
    assert df.select(search_snippet("error_message", "reasoning", "output", "input")).first()[0] == "because"


def test_paging_has_more(spark):
    traces = spark.createDataFrame(
        [(f"t{i:02d}", "svc", T0 + dt.timedelta(minutes=i), None, 1.0, 0, 0, 0.0, "ok") for i in range(40)],
        "trace_id string, service_name string, start_ms timestamp, end_time double, total_duration_ms double, "
        "total_tokens long, error_count long, total_cost double, status string",
    )

    def spans_of(ids, bound):
        return latest_spans(span_rows(spark, [{"trace_id": "t39"}]))

    pages = []
    for page in (1, 2, 3):
        rows = explore.trace_page(traces, spans_of, (page - 1) * 20, 20).orderBy("position").collect()
        pages.append(rows)
    assert [len(p) for p in pages] == [20, 20, 0]
    assert pages[0][0].trace_id == "t39" and pages[0][0].span_count == 1 and pages[1][-1].trace_id == "t00"


def test_limiter_window_edges(spark):
    # The raw key and its hash are made up for the test.
    import hashlib

    raw = "test-key"
    keys = spark.createDataFrame([(hashlib.sha256(raw.encode()).hexdigest(), "key", 0.0, 2, ["ingest"])], API_KEYS)
    minute = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    reqs = [
        (f"r{i}", minute + dt.timedelta(seconds=s), "/v1/ingest", "ingest", "10.0.0.1", raw, None, None)
        for i, s in enumerate([0, 1, 59.5, 60])
    ]
    out = access.rate_limit_replay(spark.createDataFrame(reqs, REQUEST_LOG), keys).orderBy("request_id").collect()
    assert [(r.allowed, r.remaining, r.reset) for r in out] == [(True, 1, 60), (True, 0, 59), (False, 0, 0), (True, 1, 60)]
    hot = access.rate_limit_replay(spark.createDataFrame(reqs, REQUEST_LOG), keys, hot_rows=1).orderBy("request_id")
    assert [(r.allowed, r.remaining, r.reset) for r in hot.collect()] == [(r.allowed, r.remaining, r.reset) for r in out]


def test_clamp_and_utilization(spark):
    df = spark.createDataFrame([(0.85, 10, 0), (1.5, 10, 5), (-0.5, 10, 20), (None, 0, 0)], "c double, used long, lim long")
    got = df.select(clamp_unit("c"), context_utilization("used", "lim")).collect()
    assert [r[0] for r in got] == [0.85, 1.0, 0.0, None]
    assert [r[1] for r in got] == [0.0, 2.0, 0.5, 0.0]


def test_truncation(spark):
    df = spark.createDataFrame([("x" * 1000,), ("x" * 1001,)], "s string")
    out = [r[0] for r in df.select(truncate_with_ellipsis("s", 1000)).collect()]
    assert out[0] == "x" * 1000 and out[1] == "x" * 997 + "..."


def test_numbering_with_hot_groups_equals_plain_window(spark, sf01):
    from spantide.tables import read_table

    spans = latest_spans(read_table(spark, sf01, "span_versions")).select("trace_id", "span_id", "service_name", "start_time")
    order = ["start_time", "span_id", "service_name"]
    plain = numbered(spans, ["trace_id"], order, "step").select("trace_id", "span_id", "service_name", "step")
    split = numbered(spans, ["trace_id"], order, "step", hot_rows=5).select("trace_id", "span_id", "service_name", "step")
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_rows_of_one_instant_are_spread_and_numbered(spark):
    from spantide.operators.skew import split_groups, with_cells

    rows = spark.range(20_000).select(F.lit("t").alias("g"), F.lit(5.0).alias("at"), F.col("id").cast("string").alias("name"))
    rows = rows.union(spark.createDataFrame([("t", 1.0, None), ("t", 5.0, None), ("small", 2.0, "x"), (None, 3.0, "y")], "g string, at double, name string"))
    order = ["at", "name"]
    cells = with_cells(rows, ["g"], order, split_groups(rows, ["g"], order, 1000)).where("g = 't'").groupBy("_cell").count()
    assert cells.agg(F.max("count")).first()[0] < 1500
    plain = numbered(rows, ["g"], order, "n")
    split = numbered(rows, ["g"], order, "n", hot_rows=1000, source=rows.select("g"))
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_stored_rows_tell_that_no_group_is_large(spark):
    from spantide.operators.skew import may_be_hot

    rows = spark.range(100).select((F.col("id") % 10).alias("g"))
    assert [may_be_hot(rows, n) for n in (9, 10, 100)] == [True, False, False]


def test_similar_failure_ranks_identical_text_first(spark):
    rows = [
        {"span_id": "q", "status": "error", "error_type": "Timeout", "error_message": "upstream search timed out",
         "start_time": 1772323300.0},
        {"span_id": "same", "status": "error", "error_type": "Timeout", "error_message": "upstream search timed out"},
        {"span_id": "other", "status": "error", "error_type": "KeyError", "error_message": "missing customer id"},
        {"span_id": "later", "status": "error", "error_type": "Timeout", "error_message": "upstream search timed out",
         "start_time": 1772323400.0},
    ]
    current = latest_spans(span_rows(spark, rows))
    q = current.where("span_id = 'q'").select(
        F.concat_ws("\u0001", "service_name", "trace_id", F.col("start_ms").cast("string"), "span_id").alias("k"), "start_ms"
    ).first()
    got = similar_failures(current, q["k"], q["start_ms"], k=5).collect()
    assert [r.span_id for r in got][0] == "same" and got[0].score == pytest.approx(1.0)
    assert "later" not in [r.span_id for r in got] and "q" not in [r.span_id for r in got]


def test_anomaly_flags_outlier(spark):
    rows = [{"trace_id": f"t{i}", "span_id": "r", "end_time": 1772323201.0 + (i % 3) * 0.1} for i in range(30)]
    rows.append({"trace_id": "slow", "span_id": "r", "end_time": 1772326800.0})
    scored = anomaly_scores(latest_spans(span_rows(spark, rows)))
    flagged = [r.trace_id for r in scored.where("anomalous").collect()]
    assert flagged == ["slow"]


def test_otel_and_root_cause_summary(spark):
    rows = [
        {"span_id": "root", "name": "agent.run", "reasoning": "plan the refund"},
        {"span_id": "tool", "parent_span_id": "root", "name": "tool_refund", "kind": "tool_call", "status": "error",
         "error_type": "ValueError", "error_message": "amount must be positive", "llm_calls": [call(10, 5, 15)]},
    ]
    current = latest_spans(span_rows(spark, rows))
    summary = root_cause_summaries(current).first()
    assert summary.span_id == "tool" and "ValueError" in summary.summary and "plan the refund" in summary.summary
    records = {r.span_id: json.loads(r.otlp_span) for r in otel_spans(current).collect()}
    assert records["tool"]["parentSpanId"] == "root" and records["tool"]["status"]["code"] == 2
    assert (records["root"]["kind"], records["tool"]["kind"]) == (1, 3)
    failure = {a["key"]: a["value"]["stringValue"] for a in records["tool"]["events"][-1]["attributes"]}
    assert failure == {"exception.type": "ValueError", "exception.message": "amount must be positive"}
    assert {"key": "agent.reasoning", "value": {"stringValue": "plan the refund"}} in records["root"]["attributes"]
    attrs = {a["key"]: a["value"] for a in records["tool"]["attributes"]}
    assert attrs["gen_ai.usage.input_tokens"] == {"intValue": "10"}
    assert tree.span_tree(current).where("orphan").count() == 0


def test_percentiles_of_large_groups_equal_exact_aggregate(spark, sf01):
    from spantide.operators.quantiles import exact_percentiles, percentiles_by_group
    from spantide.operators.versions import latest_traces
    from spantide.tables import read_table

    traces = latest_traces(read_table(spark, sf01, "trace_versions"))
    ps = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    want = {r.service_name: r for r in exact_percentiles(traces, ["service_name"], "total_duration_ms", ps).collect()}
    got = percentiles_by_group(traces, ["service_name"], "total_duration_ms", ps, small=0).collect()
    assert len(got) == len(want)
    for r in got:
        for name in ps:
            assert r[name] == pytest.approx(want[r.service_name][name], rel=1e-12), name


def test_percentiles_of_odd_values_equal_exact_aggregate(spark):
    from spantide.operators.quantiles import exact_percentiles, percentiles_by_group

    values = {"a": [None, None], "b": [5.0], None: [-1e300, -2.5, -0.0, 0.0, 1e-9, 1e300, None], "c": [1.0, 1.0, 1.0, 2.0], "d": [float(i % 97) - 40 for i in range(900)]}
    rows = spark.createDataFrame([(g, v) for g, some in values.items() for v in some], "g string, v double")
    ps = {"low": 0.0, "x": 0.33, "mid": 0.5, "high": 0.95, "top": 1.0}
    want = {r.g: r for r in exact_percentiles(rows, ["g"], "v", ps).collect()}
    got = {r.g: r for r in percentiles_by_group(rows, ["g"], "v", ps, small=0).collect()}
    assert got.keys() == want.keys()
    assert tuple(got.pop("a")) == tuple(want.pop("a")) == ("a", *[None] * len(ps))
    for g in want:
        assert [got[g][name] for name in ps] == pytest.approx([want[g][name] for name in ps], rel=1e-12)


def test_approximate_figures_stay_within_their_bounds(spark, sf01):
    from spantide.plans import dashboard
    from spantide.operators.versions import latest_traces
    from spantide.tables import read_table

    spans = read_table(spark, sf01, "span_versions").toPandas()
    spans["day"] = pd.to_datetime((spans.start_time * 1e6).round().astype("int64"), unit="us").dt.date
    exact = spans.groupby(["service_name", "day"]).trace_id.nunique()
    for r in dashboard.approx_distinct_traces(spark, sf01).collect():
        want = exact[(r.service_name, r.day)]
        assert abs(r.traces_approx - want) <= 0.05 * want

    traces = latest_traces(read_table(spark, sf01, "trace_versions")).toPandas()
    for r in dashboard.approx_latency_percentiles(spark, sf01).collect():
        values = sorted(traces[traces.service_name == r.service_name].total_duration_ms)
        n = len(values)
        assert r.traces == n
        for p, got in ((0.5, r.p50_duration_ms), (0.95, r.p95_duration_ms), (0.99, r.p99_duration_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "an approximate percentile is one of the values"
            slack = max(1.0, 0.01 * n)
            assert any(abs(k - p * n) <= slack + 1 for k in ranks)


def test_rollup_of_small_traces(spark):
    # Traces made up for the test, shaped like small agent runs.
    tool = {"name": "search", "arguments": "{}", "result": "[1, 2]", "error": None, "duration_ms": 5.0}
    rows = [
        {"trace_id": "a", "span_id": "root", "llm_calls": [call(None, None, 100)], "tool_calls": [tool]},
        {"trace_id": "a", "span_id": "bad", "parent_span_id": "root", "status": "error", "error_type": "ValueError"},
        {"trace_id": "b", "span_id": "only", "llm_calls": [call(None, None, 100), call(None, None, 200)]},
        {"trace_id": "c", "span_id": "agent"},
        {"trace_id": "c", "span_id": "thought", "parent_span_id": "agent", "llm_calls": [call(50, 20, 70)]},
        {"trace_id": "c", "span_id": "tool", "parent_span_id": "agent", "kind": "tool_call", "tool_calls": [tool]},
    ]
    got = {r.trace_id: r for r in rollup_traces(latest_spans(span_rows(spark, rows))).collect()}
    a = got["a"]
    assert (a.total_tokens, a.total_tool_calls, a.total_llm_calls, a.error_count, a.status) == (100, 1, 1, 1, "error")
    assert a.root_span_id == "root" and a.span_count == 2
    b = got["b"]
    assert (b.total_tokens, b.total_cost, b.status) == (300, 0.0, "ok")
    c = got["c"]
    assert (c.span_count, c.total_tool_calls, c.total_llm_calls, c.total_tokens) == (3, 1, 1, 70)
    assert c.total_cost == pytest.approx(0.0027, abs=1e-12)


def test_root_names_and_counts_with_two_roots_or_none(spark):
    spans = latest_spans(
        span_rows(
            spark,
            [
                {"trace_id": "two", "span_id": "late_root", "name": "second", "start_time": 1772323205.0},
                {"trace_id": "two", "span_id": "early_root", "name": "first", "start_time": 1772323201.0},
            ],
        )
    )
    traces = spark.createDataFrame(
        [("svc", T0, "two"), ("svc", T0, "empty")], "service_name string, start_ms timestamp, trace_id string"
    )
    names = {r.trace_id: r.root_span_name for r in explore.trace_root_names(traces, spans).collect()}
    counts = {r.trace_id: r.span_count for r in explore.trace_span_counts(traces, spans).collect()}
    assert names == {"two": "first", "empty": None}
    assert counts == {"two": 2, "empty": 0}


def test_start_bounds_are_inclusive_across_months(spark):
    from spantide.operators.versions import latest_traces, prefilter_identity

    schema = "ingest_seq long, created_at timestamp, trace_id string, service_name string, start_time double, status string"
    feb_end = dt.datetime(2026, 2, 28, 23, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp()
    mar_start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp()
    rows = [(1, T0, "a", "s", feb_end, "ok"), (2, T0, "b", "s", mar_start, "ok"), (3, T0, "c", "s", mar_start + 1, "ok")]
    versions = spark.createDataFrame(rows, schema)
    lo, hi = "2026-02-28 23:59:59.999", "2026-03-01 00:00:00"
    narrowed = latest_traces(prefilter_identity(versions, None, lo, hi))
    kept = explore.filter_traces(narrowed, start_from=lo, start_to=hi)
    assert sorted(r.trace_id for r in kept.collect()) == ["a", "b"]


def test_text_layout_keeps_text_that_is_not_json(spark):
    from spantide.functions.json_columns import tool_calls_json

    tools = [{"name": "t", "arguments": '{"a": [1, 2]}', "result": "not json", "error": None, "duration_ms": 1.0}]
    df = span_rows(spark, [{"tool_calls": tools}])
    parsed = json.loads(df.select(tool_calls_json("tool_calls")).first()[0])
    assert parsed == [{"name": "t", "arguments": {"a": [1, 2]}, "result": "not json", "error": None, "duration_ms": 1.0}]


def test_large_groups_are_cut_evenly_whatever_their_values(spark):
    from spantide.operators.quantiles import exact_percentiles, percentiles_by_group
    from spantide.operators.skew import split_groups, with_cells

    # One extreme value, and a quarter of all values equal.
    value = F.when(F.col("id") == 7, 1e12).when(F.col("id") % 4 == 0, 0.0).otherwise(F.col("id") / 7)
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, "big").alias("g"), value.alias("v"))
    ps = {"low": 0.1, "mid": 0.5, "high": 0.99, "top": 1.0}
    want = {r.g: r for r in exact_percentiles(rows, ["g"], "v", ps).collect()}
    assert {r.g: r for r in percentiles_by_group(rows, ["g"], "v", ps, small=0).collect()} == want
    distinct = rows.where("g = 'big'").distinct()
    cells = with_cells(distinct, ["g"], ["v"], split_groups(distinct, ["g"], ["v"], 500)).groupBy("_cell").count()
    assert cells.agg(F.max("count")).first()[0] < 700


def test_deep_pages_follow_the_whole_list(spark):
    from spantide.operators.explore import hours_of_page

    start = F.timestamp_seconds(F.lit(1772323200) + F.floor(F.col("id") / 7) * 1700)
    traces = spark.range(100).select(start.alias("start_ms"), F.col("id").alias("trace_id"))
    order = [F.desc("start_ms"), "trace_id"]
    whole = [r.trace_id for r in traces.orderBy(*order).collect()]
    for offset, limit in ((0, 5), (3, 40), (50, 1), (95, 20), (100, 5), (0, 1000)):
        near, skipped, total = hours_of_page(traces, offset, limit)
        page = [r.trace_id for r in near.orderBy(*order).offset(offset - skipped).limit(limit).collect()]
        assert (page, total) == (whole[offset : offset + limit], 100)
    assert hours_of_page(traces, 50, 1)[0].count() < 25
