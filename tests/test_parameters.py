"""Job parameters: explicit ids and filters, and rejected values."""

import pytest
from pyspark.sql import functions as F

from spantide.operators.versions import latest_spans
from spantide.plans import analytics, dashboard, explore
from spantide.tables import read_table


def test_lookup_and_detail_of_a_given_trace(spark, sf01):
    traces = read_table(spark, sf01, "trace_versions")
    some = traces.orderBy("trace_id").first()["trace_id"]
    row = explore.lookup_trace(spark, sf01, trace_id=some).collect()
    assert len(row) == 1 and row[0].trace_id == some
    assert explore.lookup_trace(spark, sf01, trace_id="no-such-trace").count() == 0
    detail = explore.trace_detail(spark, sf01, trace_id=some).orderBy("position").collect()
    spans = latest_spans(read_table(spark, sf01, "span_versions")).where(F.col("trace_id") == some).count()
    assert len(detail) == max(spans, 1)
    if spans:
        assert [r.position for r in detail] == list(range(1, spans + 1))


def test_filtered_search_applies_every_filter(spark, sf01):
    rows = explore.search_spans_filtered(
        spark, sf01, q="window timed", status="error", min_duration_ms=10.0, max_duration_ms=50000.0, limit=1000
    ).collect()
    assert rows and all(r.status == "error" and 10.0 <= r.duration_ms <= 50000.0 for r in rows)
    assert len({r.total for r in rows}) == 1 and rows[0].total == len(rows)


def test_rejected_values(spark, sf01):
    with pytest.raises(ValueError):
        explore.list_traces(spark, sf01, limit=0)
    with pytest.raises(ValueError):
        explore.list_traces(spark, sf01, limit=1001)
    with pytest.raises(ValueError):
        explore.page_traces(spark, sf01, page=0)
    with pytest.raises(ValueError):
        dashboard.service_stats_window(spark, sf01, hours=721)
    with pytest.raises(ValueError):
        explore.search_top_k(spark, sf01, limit=0)
    with pytest.raises(ValueError):
        analytics.sla_attainment(spark, sf01, threshold_ms=0)


def test_window_hours_narrow_the_traces(spark, sf01):
    day = dashboard.service_stats_window(spark, sf01, hours=24).agg(F.sum("trace_count")).first()[0] or 0
    month = dashboard.service_stats_window(spark, sf01, hours=720).agg(F.sum("trace_count")).first()[0] or 0
    assert month >= day and month > 0


def test_empty_key_table_allows_everything(spark, sf01):
    from spantide.operators import access
    from spantide.schemas import API_KEYS

    requests = read_table(spark, sf01, "request_log")
    no_keys = spark.createDataFrame([], API_KEYS)
    verdicts = access.audit_access(requests, no_keys)
    assert verdicts.where(F.col("verdict") != "allowed").count() == 0
    assert verdicts.where(F.col("status_code") != 200).count() == 0
    assert verdicts.count() == requests.count()
    clients = access.rate_limit_replay(requests, no_keys).select("client").distinct().collect()
    assert all(r.client.startswith("ip:") for r in clients)
