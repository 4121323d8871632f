"""Shared loading steps of the jobs: current spans and traces from a store folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spantide.operators.versions import latest_spans, latest_traces
from spantide.session import checkpoint_dir, use_utc
from spantide.tables import read_table, spread


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def raw_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of raw JSON text to be parsed, spread over the task slots."""
    return spread(table(spark, base, name))


def current_spans(spark: SparkSession, base: str) -> DataFrame:
    return latest_spans(table(spark, base, "span_versions"))


def current_traces(spark: SparkSession, base: str) -> DataFrame:
    return latest_traces(table(spark, base, "trace_versions"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables under the session's shared checkpoint folder.

    It is removed when the driver's JVM ends.
    """
    use_utc(spark)
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


# DuckDB common table expressions for current traces and spans, used by the
# statements that state what each job returns.

CURRENT_TRACES_SQL = """
trace_rows AS (
  SELECT *, make_timestamp(CAST(round(start_time * 1e6) AS BIGINT)
                           - CAST(round(start_time * 1e6) AS BIGINT) % 1000) AS start_ms
  FROM trace_versions
),
current_traces AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_name, start_ms, trace_id
                                 ORDER BY created_at DESC, ingest_seq DESC) AS rn
    FROM trace_rows) WHERE rn = 1
)"""

CURRENT_SPANS_SQL = """
span_rows AS (
  SELECT *, make_timestamp(CAST(round(start_time * 1e6) AS BIGINT)
                           - CAST(round(start_time * 1e6) AS BIGINT) % 1000) AS start_ms
  FROM span_versions
),
current_spans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_name, trace_id, start_ms, span_id
                                 ORDER BY created_at DESC, ingest_seq DESC) AS rn
    FROM span_rows) WHERE rn = 1
)"""
