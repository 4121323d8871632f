"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``.  All but the last return the columns of
``documents``; the mix adds ``training_position``, by which the last one packs, in place
of a column that has this name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.llm import curriculum, language_id, packing, secret_scan, simhash
from spantide.llm.common import send_small_batches, stored, table

POSITION = "training_position"


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those far from every language that the labels name."""
    send_small_batches(spark)
    model = language_id.fit_languages(docs)
    return docs.where(~language_id.predicted_language(F.col("text"), model)["rejected"])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    send_small_batches(spark)
    return simhash.keep_one_per_group(docs, shingle=4, radius=4)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    send_small_batches(spark)
    clean = secret_scan.redacted(F.col("text"))
    length = F.when(clean != F.col("text"), F.length(clean).cast("long")).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": clean, "n_chars": length})


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order the documents so that sources meet their weights through training."""
    return curriculum.mixed_documents(docs.drop(POSITION), position_col=POSITION)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 1,024 tokens, numbered in training order."""
    send_small_batches(spark)
    return packing.pack_documents(docs, packing.Capacity(tokens=1024), order_col=POSITION if POSITION in docs.columns else None)


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("without secrets", without_secrets),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
