"""Language identification by nearest centroid over character n-grams.

A text is the normalised TF-IDF vector of its letter n-grams.  Each language has several
centroids, clustered from sample texts, so that capitals, short notes and long prose can
lie apart.  A text whose nearest centroid is farther away than texts of that language and
length usually are is rejected.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: n-grams of one to three letters share this many slots.
SLOTS = 8192
#: Classes of text length; each holds texts up to twice as long as the one before.
LENGTHS = 24
#: A class with fewer texts of a language says too little about the others.
LEAST_TEXTS = 20


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter n-grams over the whole text; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    # one blank stands for everything between words
    codes = np.where(letter, codes, 32)[letter | np.concatenate([[True], letter[:-1]])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    counts = np.zeros(SLOTS, np.int64)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(3):
        grams = grams[: len(codes) - n] * np.uint32(1_000_003) + codes[n:] + np.uint32(1)
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount((mixed >> np.uint32(12)) % SLOTS, minlength=SLOTS)
    return counts


def length_class(counts: np.ndarray) -> int:
    """The class of a text's length, by its number of n-grams."""
    return min(LENGTHS - 1, int(counts.sum()).bit_length() - 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # unit vectors
    weights: np.ndarray  # inverse document frequency of each slot
    least: np.ndarray  # per centroid and class of length, the cosine below which a text is rejected; the same within a language

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / (np.linalg.norm(v) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too far."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < self.least[best, length_class(counts)])


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from mutually distant seeds."""
    seeds = [vectors.mean(axis=0)]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(vectors[np.argmin((vectors @ np.array(seeds).T).max(axis=1))])
    centres = np.array(seeds)
    for _ in range(10):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def usual_cosines(known: DataFrame, model: LanguageModel) -> np.ndarray:
    """The model's rejection thresholds, from all texts of known language.

    Within a language and class of length, the threshold lies twice as far below the cosine
    that 99 % of the texts reach as that lies below the median, but not below half of it.
    Rare odd texts don't move it, and it leaves room for texts not seen.  A class with few
    texts takes the threshold of the next shorter one; without one, that of the whole language.
    """

    @F.pandas_udf("struct<length:int,cosine:double>")
    def reached(langs: pd.Series, texts: pd.Series) -> pd.DataFrame:
        own = {lang: model.centroids[[name == lang for name in model.languages]] for lang in set(model.languages)}
        rows = []
        for lang, text in zip(langs, texts):
            counts = gram_counts(text)
            rows.append((None, None) if counts is None or lang not in own else (length_class(counts), float((own[lang] @ model.vector(counts)).max())))
        return pd.DataFrame({"length": pd.array([n for n, _ in rows], "Int32"), "cosine": [c for _, c in rows]})

    found = known.select("lang", reached("lang", "text").alias("found")).select("lang", "found.*").where("length is not null")
    # the rows of rollup without a length stand for whole languages
    levels = found.rollup("lang", "length").agg(F.percentile_approx("cosine", [0.01, 0.5], 1000).alias("levels"), F.count("*").alias("n")).where("lang is not null").collect()
    by_class = {(r.lang, r.length): max(r.levels[0] / 2, 3 * r.levels[0] - 2 * r.levels[1]) for r in levels if r.length is None or r.n >= LEAST_TEXTS}
    least = np.zeros((len(model.languages), LENGTHS))
    for i, lang in enumerate(model.languages):
        level = by_class.get((lang, None), 0.0)
        for n in range(LENGTHS):
            least[i, n] = level = by_class.get((lang, n), level)
    return least


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 1500, clusters: int = 3) -> LanguageModel:
    """Fit centroids on at most ``sample`` texts in all, as many of each language.

    The sample is drawn by a hash of the id.  Rows without a language or text are left
    out.  All others set the distances at which a text is rejected (``usual_cosines``).
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    languages = max(1, known.select("lang").distinct().count())
    order = F.expr("row_number() over (partition by lang order by xxhash64(id), id)")
    chosen = known.select("id", "lang").withColumn("n", order).where(F.col("n") <= max(1, sample // languages)).select("id").distinct()

    @F.pandas_udf("struct<slots:array<int>,counts:array<int>>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = gram_counts(text)
            slots = np.flatnonzero(counts) if counts is not None else np.array([], int)
            rows.append((slots, counts[slots] if len(slots) else slots))
        return pd.DataFrame(rows, columns=["slots", "counts"])

    rows = known.join(F.broadcast(chosen), "id", "left_semi").orderBy("lang", F.xxhash64("id"), "id").limit(2 * sample)
    rows = rows.select("lang", sparse("text").alias("grams")).select("lang", "grams.*").where("size(slots) > 0").toPandas()
    dense = np.zeros((len(rows), SLOTS), np.float32)
    for out, slots, counts in zip(dense, rows["slots"], rows["counts"]):
        out[slots] = np.log1p(counts)
    weights = np.log((1 + len(rows)) / (1 + (dense > 0).sum(axis=0))) + 1
    dense *= weights.astype(np.float32)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    names, centroids = [], []
    for lang in sorted(rows["lang"].unique()):
        for centre in _clusters(dense[(rows["lang"] == lang).to_numpy()], clusters):
            names.append(lang)
            centroids.append(centre)
    if not names:
        return LanguageModel([], np.empty((0, SLOTS), np.float32), weights, np.empty((0, LENGTHS)))
    model = LanguageModel(names, np.array(centroids, np.float32), weights, np.zeros((len(names), LENGTHS)))
    return replace(model, least=usual_cosines(known, model))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``rejected``."""

    @F.pandas_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score", "rejected"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The id, the columns in ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every row.

    A text that is null or has no letter is ``und``, scores 0 and is rejected.
    """
    return docs.select(id_col, *keep, predicted_language(F.col(text_col), model).alias("found")).select(id_col, *keep, "found.*")
