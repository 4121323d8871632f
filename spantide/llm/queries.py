"""One job per operator over a folder of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.llm import curriculum, language_id, packing, personal_data, quality_rules, secret_scan, simhash, url_filter, vector_search, window_dedup
from spantide.llm.common import table

URL_RULES = [
    url_filter.UrlRule("net", "/", allow=False),
    url_filter.UrlRule("example.net", "/en/", allow=True),
    url_filter.UrlRule("example.com", "/de/", allow=False),
    url_filter.UrlRule("org", "/fr/", allow=True),
]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's URL, and the rule or score behind it."""
    judged = url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), packing.Capacity(tokens=1024))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, searched among all."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, model, keep=("held_out",))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and when."""
    return curriculum.curriculum(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeated, and the digest of the rest."""
    cleaned = window_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the known kinds, and all spans."""
    found = personal_data.scan_personal_data(table(spark, folder, "documents"))
    known = F.filter("found", lambda s: s["kind"].isin(*personal_data.KNOWN))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KNOWN), F.sha2(personal_data.named_spans(known), 256).alias("base_sha256"), personal_data.named_spans(F.col("found")).alias("spans"))
