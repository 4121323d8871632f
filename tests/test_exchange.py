"""Export logs, trace documents, envelopes, text layout and ids: round trips and
laws checked against the input tables."""

import json
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from spantide.operators.versions import latest_spans, latest_traces
from spantide.tables import read_table


def _lines(sf01):
    return pd.read_parquet(os.path.join(sf01, "export_lines.parquet"))


def _parse(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def test_export_span_batches_split_large_services(spark, sf01):
    from spantide.sources.envelopes import export_span_batches

    current = latest_spans(read_table(spark, sf01, "span_versions"))
    small_shards = export_span_batches(current, batch_size=7, shard_rows=50).toPandas()
    assert small_shards.span_count.max() <= 7
    assert small_shards.span_count.sum() == current.count()


def test_assigned_ids_avoid_supplied_and_each_other(spark):
    from spantide.functions.ids import assign_ids, drawn_id

    missing = "batch_id long, span_index int, trace_id string, span_id string"
    elements = spark.createDataFrame([(2**62, 0, None, None), (-5, 1, "t" * 32, None), (5, 7, None, "s")], missing)
    first_choice = {r.batch_id: r.id for r in elements.select("batch_id", drawn_id("span", 16).alias("id")).collect()}
    # A supplied id made up for the test that equals the first one drawn.
    given = spark.createDataFrame([(first_choice[2**62],), ("t" * 32,), ("s",)], "id string")
    rows = {r.batch_id: r for r in assign_ids(elements, given).collect()}
    assert rows[2**62].span_id != first_choice[2**62] and len(rows[2**62].span_id) == 16 and len(rows[2**62].trace_id) == 32
    assert rows[-5].trace_id == "t" * 32 and rows[-5].span_id == first_choice[-5]
    assert {b: r.assigned for b, r in rows.items()} == {2**62: "trace_id,span_id", -5: "span_id", 5: "trace_id"}

    # Ids so short that most records have to draw again.
    many = spark.range(200).select(F.col("id").alias("batch_id"), F.lit(0).alias("span_index"), F.lit(None).cast("string").alias("trace_id"), F.lit(None).cast("string").alias("span_id"))
    short = lambda kind, digits, draw: drawn_id(kind, 3, draw)
    got = assign_ids(many, given, short).collect()
    assert len({r.span_id for r in got}) == len({r.trace_id for r in got}) == 200


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
