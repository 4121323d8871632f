"""Reading the store's tables by name from a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spantide.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The declared column order is applied with a projection, so later column pruning
    still reaches the Parquet scan.
    """
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*schema.fieldNames())


class TraceTables:
    """Binds the operators' inputs to one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, path: str, name: str | None = None, max_files_per_trigger: int | None = None):
    """A streaming read of a Parquet table with its declared schema.

    ``path`` is a folder that new files arrive in, or a single Parquet file, in any store
    that Spark reads; files are taken in the order they appear, ``max_files_per_trigger``
    at a time.
    """
    schema = TABLES[name] if name else None
    reader = spark.readStream
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(source) and files.getFileStatus(source).isFile():
        # A file stream source watches a folder or a glob; a one-character class
        # turns a single file's path into a glob that matches just that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy parsing.

    A large input already arrives in many splits and is left alone; a small one
    (fewer splits than the cluster has task slots, e.g. a single row group of raw
    JSON bodies) is dealt round-robin so parsing runs in parallel.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
