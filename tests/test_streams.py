"""Streaming jobs: the drained result equals the batch job, across a stop and a
restart from the checkpoint, with input arriving in several files."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from spantide.operators import access
from spantide.operators.stats import hourly_service_stats
from spantide.operators.versions import latest_spans, latest_traces
from spantide.operators.rollup import rollup_traces
from spantide.plans import streams
from spantide.sources import ingest
from spantide.streaming import jobs, traces
from spantide.streaming.runner import run_available
from spantide.tables import read_table


def _split(sf01, name, order, parts):
    """Write the table as ``parts`` files in arrival order; return (folder, files)."""
    table = pq.read_table(os.path.join(sf01, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    size = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{i:03d}.parquet.tmp")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    source = os.path.join(folder, "source")
    os.makedirs(source)
    return source, staged


def _release(source, staged, upto):
    for path in staged[:upto]:
        final = os.path.join(source, os.path.basename(path).replace(".tmp", ""))
        if not os.path.exists(final):
            os.link(path, final)


def _same(a, b, cols):
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_stream_ingest_restart_equals_batch(spark, sf01):
    source, staged = _split(sf01, "span_batches", ["received_at", "batch_id"], 4)
    run = tempfile.mkdtemp(prefix="run-")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    _release(source, staged, 2)
    run_available(jobs.start_ingest(spark, source, out, ckpt, max_files_per_trigger=1))
    _release(source, staged, 4)
    run_available(jobs.start_ingest(spark, source, out, ckpt, max_files_per_trigger=1))
    got = jobs.ingested_spans(spark, out)
    want = ingest.ingest_all(read_table(spark, sf01, "span_batches"))
    cols = ["batch_id", "span_index", "trace_id", "span_id", "service_name", "status", "start_time", "duration_ms",
            "total_tokens", "total_cost", "month"]
    _same(got, want, cols)


def test_stream_latest_spans_restart_equals_batch(spark, sf01):
    source, staged = _split(sf01, "span_versions", ["ingest_seq"], 3)
    run = tempfile.mkdtemp(prefix="run-")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    _release(source, staged, 1)
    run_available(jobs.start_span_versions(spark, source, out, ckpt))
    _release(source, staged, 3)
    run_available(jobs.start_span_versions(spark, source, out, ckpt))
    cols = ["service_name", "trace_id", "start_ms", "span_id", "ingest_seq", "created_at", "status", "output"]
    _same(jobs.current_span_view(spark, out), latest_spans(read_table(spark, sf01, "span_versions")), cols)


def test_stream_traces_drained_equals_rollup(spark, sf01):
    source, staged = _split(sf01, "span_versions", ["ingest_seq"], 3)
    run = tempfile.mkdtemp(prefix="run-")
    control, out, ckpt = (os.path.join(run, n) for n in ("control", "out", "ckpt"))
    traces.init_control(spark, control)
    _release(source, staged, 2)
    run_available(traces.start_traces(spark, source, control, out, ckpt, max_files_per_trigger=1))
    _release(source, staged, 3)
    run_available(traces.start_traces(spark, source, control, out, ckpt, max_files_per_trigger=1))
    traces.drain_traces(spark, control)
    run_available(traces.start_traces(spark, source, control, out, ckpt))
    got = traces.emitted_traces(spark, out)
    want = rollup_traces(latest_spans(read_table(spark, sf01, "span_versions")))
    _same(got, want, want.columns)
    assert got.groupBy("trace_id").count().where("count > 1").count() == 0


def test_stream_traces_emits_on_watermark_and_skips_late_versions(spark, sf01):
    source, staged = _split(sf01, "span_versions", ["ingest_seq"], 2)
    run = tempfile.mkdtemp(prefix="run-")
    control, out, ckpt = (os.path.join(run, n) for n in ("control", "out", "ckpt"))
    traces.init_control(spark, control)
    _release(source, staged, 2)
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute", max_files_per_trigger=1))
    traces.drain_traces(spark, control)
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute"))
    got = traces.emitted_traces(spark, out)
    assert got.groupBy("trace_id").count().where("count > 1").count() == 0
    versions = read_table(spark, sf01, "span_versions")
    assert got.count() == rollup_traces(latest_spans(versions)).count()
    # every version was known when its trace was summarised, or is listed as late
    late = traces.late_stream_spans(spark, out)
    known = versions.join(late, ["trace_id", "ingest_seq"], "left_anti")
    assert late.count() > 0
    _same(got.drop("complete"), rollup_traces(latest_spans(known)), got.drop("complete").columns)


def test_stream_hourly_restart_equals_batch(spark, sf01):
    source, staged = _split(sf01, "trace_versions", ["ingest_seq"], 3)
    run = tempfile.mkdtemp(prefix="run-")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    _release(source, staged, 1)
    run_available(jobs.start_hourly_stats(spark, source, out, ckpt, max_files_per_trigger=1))
    _release(source, staged, 3)
    run_available(jobs.start_hourly_stats(spark, source, out, ckpt, max_files_per_trigger=1))
    got = jobs.current_hourly_stats(spark, out)
    want = hourly_service_stats(latest_traces(read_table(spark, sf01, "trace_versions")))
    cols = ["service_name", "hour", "trace_count", "error_count", "total_tokens"]
    _same(got, want, cols)
    g = got.groupBy().agg(F.sum("total_duration_ms"), F.sum("total_cost")).first()
    w = want.groupBy().agg(F.sum("total_duration_ms"), F.sum("total_cost")).first()
    assert g[0] == pytest.approx(w[0]) and g[1] == pytest.approx(w[1])


def test_stream_rate_limit_restart_equals_batch(spark, sf01):
    source, staged = _split(sf01, "request_log", ["ts", "request_id"], 3)
    run = tempfile.mkdtemp(prefix="run-")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    keys = read_table(spark, sf01, "api_keys")
    _release(source, staged, 2)
    run_available(jobs.start_rate_limit(spark, source, keys, out, ckpt, delay="3650 days", max_files_per_trigger=1))
    _release(source, staged, 3)
    run_available(jobs.start_rate_limit(spark, source, keys, out, ckpt, delay="3650 days", max_files_per_trigger=1))
    got = jobs.current_rate_limits(spark, out)
    want = access.minute_counts(access.limited_requests(read_table(spark, sf01, "request_log"), keys))
    _same(got, want, ["client", "minute", "requests", "allowed", "rejected"])


def test_stream_traces_lists_versions_that_arrive_after_emission(spark):
    import datetime as dt
    import glob

    from spantide.schemas import SPAN_VERSIONS

    def rows(items):
        # Spans made up for the test: (seq, trace, span, parent, start, end).
        out = []
        for seq, trace, span, parent, start, end in items:
            out.append((seq, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), trace, span, parent, "step", "agent", "ok",
                        start, end, "svc", "", "", "", "", None, [], [], [], 0, 0, None, None, None, "{}", []))
        return spark.createDataFrame(out, SPAN_VERSIONS)

    t0 = 1772323200.0
    files = [
        rows([(1, "a", "root", None, t0, t0 + 10), (2, "a", "kid", "root", t0 + 1, t0 + 5), (3, "b", "r", None, t0 + 1000, t0 + 1001)]),
        rows([(4, "c", "r", None, t0 + 1100, t0 + 1101)]),
        rows([(5, "a", "late", "root", t0 + 2, t0 + 2000)]),
    ]
    run = tempfile.mkdtemp(prefix="run-")
    source, control, out, ckpt = (os.path.join(run, n) for n in ("source", "control", "out", "ckpt"))
    os.makedirs(source)
    traces.init_control(spark, control)

    def add(df, name):
        staged = os.path.join(run, f"staged-{name}")
        df.coalesce(1).write.parquet(staged)
        os.link(glob.glob(os.path.join(staged, "part-*.parquet"))[0], os.path.join(source, f"{name}.parquet"))

    for i, df in enumerate(files):
        add(df, f"f{i}")
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute", max_files_per_trigger=1))
    summaries = {r.trace_id: r for r in traces.emitted_traces(spark, out).collect()}
    assert summaries["a"].span_count == 2
    late = [(r.trace_id, r.span_id) for r in traces.late_stream_spans(spark, out).collect()]
    assert late == [("a", "late")]
    traces.drain_traces(spark, control)
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute"))
    # after a drain, new traces are assembled and old ones stay as they are
    add(rows([(6, "d", "r", None, t0 + 3000, t0 + 3001), (7, "c", "late", "r", t0 + 3000, None)]), "after")
    add(rows([(8, "e", "r", None, t0 + 9000, t0 + 9001)]), "later")
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute", max_files_per_trigger=1))
    assert sorted(r.trace_id for r in traces.emitted_traces(spark, out).collect()) == ["a", "b", "c", "d"]
    traces.drain_traces(spark, control, "again")
    run_available(traces.start_traces(spark, source, control, out, ckpt, delay="1 minute"))
    assert sorted(r.trace_id for r in traces.emitted_traces(spark, out).collect()) == ["a", "b", "c", "d", "e"]
    assert sorted((r.trace_id, r.span_id) for r in traces.late_stream_spans(spark, out).collect()) == [("a", "late"), ("c", "late")]


def test_request_hours_do_not_depend_on_batches_or_stops(spark, sf001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf001, "span_batches.parquet"))
    source, out, progress = str(tmp_path / "requests"), str(tmp_path / "out"), str(tmp_path / "progress")
    for part in range(3):
        # Every third request arrives after a stop; the series must go on from there.
        requests.where(F.col("batch_id") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        run_available(jobs.start_request_hours(spark, source, out, progress, max_files_per_trigger=1))
    expected = streams.stream_ingest_to_hourly_stats(spark, sf001).toPandas()
    assert_same_rows(jobs.current_request_hours(spark, out), expected)


def test_request_hours_take_any_batch_id(spark, sf001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf001, "span_batches.parquet"))
    source, out, progress = str(tmp_path / "requests"), str(tmp_path / "out"), str(tmp_path / "progress")
    requests.withColumn("batch_id", F.col("batch_id") + 2**60).write.parquet(source)
    run_available(jobs.start_request_hours(spark, source, out, progress))
    assert_same_rows(jobs.current_request_hours(spark, out), streams.stream_ingest_to_hourly_stats(spark, sf001).toPandas())


def test_a_single_file_is_streamed_from_any_store(spark, sf001):
    # A path with a scheme is known to Spark only, as those of remote stores are.
    remote = streams.stream_ingest_to_hourly_stats(spark, f"file://{os.path.abspath(sf001)}")
    assert_same_rows(remote, streams.stream_ingest_to_hourly_stats(spark, sf001).toPandas())
