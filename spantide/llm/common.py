"""Helpers shared by the operators: tables, words and stored intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.session import checkpoint_dir

#: ASCII white space; everything else belongs to a word.
WORD_BREAKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_BREAKS[1:], " " * (len(WORD_BREAKS) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def send_small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let this session send texts to Python in batches of ``size`` bytes at most.

    By default a batch holds up to 64 MB of documents, which the executor and its Python
    workers hold several times over.  A limit that the user has set stays.
    """
    if spark.conf.get(BATCH_BYTES) == "67108864b":
        spark.conf.set(BATCH_BYTES, size)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result once and read it back.

    The table lies under the session's shared checkpoint folder, so it survives the
    loss of executors, and is removed when the driver's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
