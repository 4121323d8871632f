"""Every job that writes tables or files: what it writes reads back, partitioned
as documented, and re-running a replacing write gives the same table."""

import os
import tempfile

from pyspark.sql import functions as F

from spantide.plans import dashboard, ingest, store


def _month_folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("month="))


def test_store_tables(spark, sf01):
    out = tempfile.mkdtemp(prefix="store-")
    spans = store.latest_spans(spark, sf01, out=os.path.join(out, "spans"))
    traces = store.latest_traces(spark, sf01, out=os.path.join(out, "traces"))
    first = sorted(store.build_traces(spark, sf01, out=os.path.join(out, "built")).collect())
    again = sorted(store.build_traces(spark, sf01, out=os.path.join(out, "built")).collect())
    assert spans.count() == store.latest_spans(spark, sf01).count()
    assert traces.count() == store.latest_traces(spark, sf01).count()
    assert first == again and len(first) == store.build_traces(spark, sf01).count()
    assert _month_folders(os.path.join(out, "built"))
    hourly = dashboard.hourly_service_stats(spark, sf01, out=os.path.join(out, "hourly"))
    assert hourly.count() == dashboard.hourly_service_stats(spark, sf01).count()
    assert _month_folders(os.path.join(out, "hourly"))


def test_ingest_writes_spans_and_quarantine(spark, sf01):
    out = tempfile.mkdtemp(prefix="ingest-")
    nested = ingest.ingest_span_batches(spark, sf01, out=os.path.join(out, "spans"), quarantine=os.path.join(out, "q"))
    flat = ingest.ingest_flat_spans(spark, sf01, out=os.path.join(out, "spans"))
    stored = spark.read.parquet(os.path.join(out, "spans"))
    assert stored.count() == nested.count() + flat.count()
    assert set(stored.columns) >= {"input", "output", "reasoning", "tool_calls", "llm_calls", "events", "attributes"}
    assert stored.where(F.col("input").isNull()).count() == 0
    rejects = spark.read.parquet(os.path.join(out, "q"))
    assert rejects.where(F.col("raw").isNull()).count() == 0 and rejects.count() > 0
    validated = ingest.validate_records(spark, sf01, quarantine=os.path.join(out, "v"))
    assert spark.read.parquet(os.path.join(out, "v")).count() == validated.count()
