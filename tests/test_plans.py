"""Physical plans: filters reach the Parquet scan, partitions are pruned, top-k
stays a bounded sort, and losing versions are dropped before the shuffle."""

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from spantide.operators.versions import latest_spans
from spantide.plans import dashboard, explore, store
from spantide.tables import read_table


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_service_and_start_filters_reach_the_scan(spark, sf01):
    plan = plan_of(
        explore.page_traces(spark, sf01, service_name="support-router", start_from="2026-03-01", start_to="2026-03-31")
    )
    assert "EqualTo(service_name,support-router)" in plan
    assert "GreaterThanOrEqual(start_time" in plan and "LessThanOrEqual(start_time" in plan


def test_version_resolution_limits_before_the_shuffle(spark, sf01):
    plan = plan_of(latest_spans(read_table(spark, sf01, "span_versions")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_needed_columns_are_read(spark, sf01):
    plan = plan_of(dashboard.table_counts(spark, sf01))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("input" not in line and "llm_calls" not in line for line in scans)


def test_top_k_is_a_bounded_sort(spark, sf01):
    plan = plan_of(explore.search_top_k(spark, sf01, q="timeout", limit=20))
    assert "TakeOrderedAndProject" in plan


def test_month_partitions_are_pruned(spark, sf01):
    out = tempfile.mkdtemp(prefix="traces-")
    store.build_traces(spark, sf01, out=out + "/t")
    df = spark.read.parquet(out + "/t").where(F.col("month") == 202603)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    assert df.count() > 0
    assert df.where(F.month("start_time") != 3).count() == 0
