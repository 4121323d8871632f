"""Input that is nearly right is rejected, and input that is merely large is not.

All bodies and lines are made up for the tests.
"""

import datetime
import json

from pyspark.sql import functions as F

from spantide.operators.stats import approx_distinct_traces
from spantide.sources import ingest

SPAN = {"trace_id": "t", "span_id": "s", "name": "n", "kind": "llm", "status": "ok", "start_time": 1772323200.0}


def batches(spark, bodies):
    at = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, at, "/v1/ingest", b) for i, b in enumerate(bodies)], "batch_id long, received_at timestamp, route string, body string")


def test_text_holding_a_span_is_not_a_span(spark):
    found = ingest.validate_records(batches(spark, [json.dumps({"spans": [SPAN, json.dumps(SPAN), None, [SPAN]]})])).collect()
    assert {(r.span_index, "not_object" in r.reasons) for r in found} == {(1, True), (2, True), (3, True)}


def test_text_behind_a_body_rejects_it(spark):
    body = json.dumps({"spans": [SPAN]})
    found = ingest.validate_records(batches(spark, [body, body + " xyz", body + body, "\t" + body + "\n", body + "," + body])).collect()
    assert {(r.batch_id, *r.reasons) for r in found} == {(1, "bad_body"), (2, "bad_body"), (4, "bad_body")}


def test_small_groups_of_traces_are_counted_exactly(spark):
    rows = spark.range(3000).select((F.col("id") % 250).cast("string").alias("service_name"), F.col("id").cast("string").alias("trace_id"), F.lit(1772323200.0).alias("start_time"))
    assert {r.traces_approx for r in approx_distinct_traces(rows).collect()} == {12}
