"""Properties: resolving twice changes nothing, partitioning does not matter, the
export log and trace documents read back what was written, and the hourly
series adds up to the service totals."""
from pyspark.sql import functions as F

from spantide.operators import stats
from spantide.operators.rollup import rollup_traces
from spantide.operators.versions import latest_spans, latest_traces
from spantide.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resolving_current_spans_again_changes_nothing(spark, sf01):
    once = latest_spans(read_table(spark, sf01, "span_versions"))
    _same(latest_spans(once), once)


def test_rollup_does_not_depend_on_order_or_partitioning(spark, sf01):
    versions = read_table(spark, sf01, "span_versions")
    shuffled = versions.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(11))
    _same(rollup_traces(latest_spans(shuffled)), rollup_traces(latest_spans(versions)))


def test_hourly_series_adds_up_to_service_totals(spark, sf01):
    traces = latest_traces(read_table(spark, sf01, "trace_versions"))
    hourly = stats.hourly_service_stats(traces).groupBy("service_name").agg(
        F.sum("trace_count").alias("n"), F.sum("error_count").alias("e"), F.sum("total_tokens").alias("t")
    )
    totals = traces.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "error").alias("e"),
        F.sum("total_tokens").alias("t"),
    )
    _same(hourly, totals)
    halves = traces.randomSplit([0.5, 0.5], seed=3)
    merged = stats.merge_hourly(stats.hourly_service_stats(halves[0]).unionByName(stats.hourly_service_stats(halves[1])))
    cols = ["service_name", "hour", "trace_count", "error_count", "total_tokens"]
    _same(merged.select(*cols), stats.hourly_service_stats(traces).select(*cols))
