"""The whole run from documents to packed sequences, on small rows built here.

All texts and credentials are made up for the test.
"""

import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from spantide.llm import tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position double, length_before long, document string, training_position string"
VOCABULARY = {"en": "the house river stands under green hills and water runs along old stones while people walk home", "de": "das haus steht unter dem grünen hügel und wasser fließt über alte steine während leute heimgehen"}


def text(lang: str, seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY[lang].split()) for _ in range(n))


def test_whole_run_with_odd_rows(spark):
    texts = [(i, text("en" if i % 2 else "de", i), "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    copies = [(100, texts[3][1], "en", "s1"), (101, texts[3][1], None, None), (5, texts[5][1], "en", "s2")]
    secret = text("en", 900) + " password: hunter2secret " + text("en", 901)
    odd = [(200, None, None, None), (201, "", "en", "s0"), (202, "12 34 !", "de", "s0"), (203, secret, "en", "s0"), (204, text("en", 7, 3000), "en", "s0"), (None, text("de", 777), None, "s1")]
    rows = [(i, t, lang, source, len(t or ""), 0.5, 7, "clash", "x") for i, t, lang, source in texts + copies + odd]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept, columns = docs, docs.columns
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        kept.write.parquet(f"{folder}/{name.replace(' ', '-')}")
        kept = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        after[name] = kept
        if name != "packed sequences":
            assert set(kept.columns) == set(columns)
    ids = lambda name: sorted((r.doc_id for r in after[name].select("doc_id").collect()), key=str)
    assert ids("known languages") == sorted([i for i, *_ in texts + copies + odd if i not in (200, 201, 202)], key=str)
    assert ids("distinct documents") == sorted([i for i, *_ in texts + odd if i not in (200, 201, 202)], key=str)
    masked = after["without secrets"].where("doc_id = 203").first()
    assert "hunter2" not in masked.text and "[removed]" in masked.text and masked.n_chars == len(masked.text)
    assert after["without secrets"].where("doc_id <> 203 and n_chars <> length(text)").count() == 0
    # every document that the mix uses is packed whole, once for each use
    ranks = tokens.vocabulary()
    expected = {}
    for r in after["mixed sources"].select("doc_id", "text").collect():
        expected[r.doc_id] = expected.get(r.doc_id, 0) + len(tokens.token_ids(r.text, ranks)) + 1
    packed = after["packed sequences"]
    assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == expected
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
