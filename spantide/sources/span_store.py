"""Storing spans and traces where every query can read them.

Ingested spans and logged calls become rows of ``span_versions``, and the traces built from
them rows of ``trace_versions``, under one folder.  Any job then runs on that folder.  Span
rows keep two further columns, ``total_tokens`` and ``total_cost``, because senders of flat
spans may state them without listing calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.functions import array_size0, epoch_to_ms_timestamp, month_key, span_cost, span_tokens, to_epoch_seconds
from spantide.operators.rollup import finish_rollup, rollup_aggregates
from spantide.operators.versions import SPAN_IDENTITY, latest_spans
from spantide.schemas import SPAN_COLUMNS, SPAN_VERSIONS, TRACE_COLUMNS
from spantide.session import stored
from spantide.sources.sinks import append_partitioned
from spantide.tables import table_path

STATED_TOTALS = ["total_tokens", "total_cost"]

# A body is a string of under 2**31 bytes and an accepted span takes over 32 of them, so
# 26 bits hold every position in a body.
INDEX_BITS = 26

# Bits that a row's place in its partition takes in ``monotonically_increasing_id``.
PLACE_BITS = 33


def ingested_versions(accepted: DataFrame) -> DataFrame:
    """Accepted spans in the layout of ``span_versions``, but with an ``ingest_seq`` that holds
    ``batch_id`` and ``span_index``, which orders spans by request, then by position in its body."""
    times = {c: to_epoch_seconds(c).alias(c) for c in ("start_time", "end_time")}
    return accepted.select(
        F.struct("batch_id", "span_index").alias("ingest_seq"),
        "created_at",
        *[times.get(c, F.col(c)) for c in SPAN_COLUMNS],
        *STATED_TOTALS,
        "month",
    )


def request_places(requests: DataFrame) -> DataFrame:
    """Every distinct ``batch_id`` with its ``place`` in their order, from 0."""
    ordered = requests.select("batch_id").distinct().repartitionByRange("batch_id").sortWithinPartitions("batch_id")
    rows = stored(ordered.select("batch_id", F.monotonically_increasing_id().alias("_row")))
    rows = rows.select("batch_id", F.shiftright("_row", PLACE_BITS).alias("_part"), F.col("_row").bitwiseAND(F.lit(2**PLACE_BITS - 1)).alias("_row"))
    # one row per partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(before), "_part").select("batch_id", (F.col("_before") + F.col("_row")).alias("place"))


def numbered_versions(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """:func:`ingested_versions` with a number for ``ingest_seq`` that keeps its order, whatever the batch ids.

    ``requests`` has the ``batch_id`` of every request of the store.
    """
    places = request_places(requests).withColumnRenamed("batch_id", "_request")
    number = F.shiftleft("place", INDEX_BITS) + F.col("ingest_seq.span_index")
    joined = versions.join(places, F.col("ingest_seq.batch_id").eqNullSafe(F.col("_request")))
    return joined.withColumn("ingest_seq", number).select(*versions.columns)


def with_totals(spans: DataFrame) -> DataFrame:
    """Spans in the layout of ``span_versions`` with totals from their calls, and their month."""
    return spans.withColumns(
        {
            "total_tokens": span_tokens("llm_calls"),
            "total_cost": span_cost("llm_calls"),
            "month": month_key(epoch_to_ms_timestamp("start_time")),
        }
    )


def append_spans(versions: DataFrame, folder: str) -> None:
    """Append rows of ``span_versions`` with their month; a repeated append adds only
    exact copies, which every query counts once."""
    append_partitioned(versions, table_path(folder, "span_versions"), ["service_name", "trace_id", "start_time", "span_id"])


def stored_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Received versions with the totals that their senders stated."""
    totals = [T.StructField("total_tokens", T.LongType()), T.StructField("total_cost", T.DoubleType())]
    schema = T.StructType(SPAN_VERSIONS.fields + totals)
    return spark.read.schema(schema).parquet(table_path(folder, "span_versions")).select(*schema.fieldNames())


def trace_summaries(versions: DataFrame) -> DataFrame:
    """One row of ``trace_versions`` per trace of the current spans, with stated totals.

    Times are whole milliseconds, and so are durations.
    """
    measured = latest_spans(versions).select(
        *SPAN_IDENTITY,
        "parent_span_id",
        "status",
        "start_time",
        "end_time",
        "created_at",
        "ingest_seq",
        F.col("total_tokens").alias("_tokens"),
        F.col("total_cost").alias("_cost"),
        array_size0("tool_calls").cast("long").alias("_tools"),
        array_size0("llm_calls").cast("long").alias("_llms"),
    )
    newest = F.max(F.struct("created_at", "ingest_seq")).alias("_newest")
    traces = finish_rollup(measured.groupBy("trace_id").agg(*rollup_aggregates(), newest), "_newest")
    length = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1000.0)
    return traces.select(
        F.col("_newest.ingest_seq").alias("ingest_seq"),
        F.col("_newest.created_at").alias("created_at"),
        *[
            {
                "start_time": to_epoch_seconds("start_time"),
                "end_time": to_epoch_seconds("end_time"),
                "total_duration_ms": F.coalesce(length, F.lit(0.0)),
                "tags": F.create_map().cast("map<string,string>"),
            }
            .get(c, F.col(c))
            .alias(c)
            for c in TRACE_COLUMNS
        ],
        month_key("start_time").alias("month"),
    )


def write_traces(traces: DataFrame, folder: str) -> None:
    """Write the trace table of a new store; an existing one is an error."""
    traces.write.partitionBy("month").option("compression", "zstd").parquet(table_path(folder, "trace_versions"))
