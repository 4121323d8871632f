"""Running streaming queries to completion and writing micro-batches idempotently.

Micro-batch sinks here write each batch into its own folder ``batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it.  Readers take the union of the batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spantide.tables import TABLES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB (required by map state, and spills to disk)."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch to ``path/batch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(path, f"batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch folders under ``path``, with their ``batch`` number."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def remove_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Remove a micro-batch's folder; only for one that this run of the stream has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"batch={batch_id}"))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_marker(spark: SparkSession, folder: str, name: str, row: dict, table: str) -> None:
    """Drop one control row (a drain marker) into a stream's control folder."""
    schema = TABLES[table]
    values = [row.get(f.name) for f in schema.fields]
    spark.createDataFrame([tuple(values)], schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )
