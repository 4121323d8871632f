"""Packing spans into ingest envelopes for a downstream collector.

Spans are grouped by (service_name, service_version) and cut into envelopes of
at most ``batch_size`` spans.  Large services are first split into salted
shards of bounded size, so the numbering window never holds more than about
``shard_rows`` rows, and each envelope gathers at most ``batch_size`` spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.operators.skew import salted
from spantide.sources.export_log import span_object

DEFAULT_BATCH_SIZE = 100
DEFAULT_SHARD_ROWS = 200_000


def export_span_batches(
    current_spans: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, shard_rows: int = DEFAULT_SHARD_ROWS
) -> DataFrame:
    """One row per envelope: service, version, span count and the JSON body."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    df = current_spans.withColumn("_version", F.coalesce(F.col("service_version"), F.lit("")))
    group = ["service_name", "_version"]
    df = salted(df, group, shard_rows, ["trace_id", "span_id", "start_ms"])
    w = Window.partitionBy(*group, "_salt").orderBy("trace_id", "start_ms", "span_id")
    df = df.withColumn("_envelope", F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)))
    items = df.select(*group, "_salt", "_envelope", span_object().alias("_span"))
    grouped = items.groupBy(*group, "_salt", "_envelope").agg(F.collect_list("_span").alias("spans"))
    body = F.to_json(
        F.struct(
            F.col("service_name").alias("service_name"),
            F.col("_version").alias("service_version"),
            F.col("spans").alias("spans"),
        ),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(
        "service_name",
        F.col("_version").alias("service_version"),
        F.size("spans").cast("int").alias("span_count"),
        body.alias("body"),
    )
