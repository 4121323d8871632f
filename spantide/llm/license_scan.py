"""Find the licence of every file: from its own notices, else from the nearest directory above.

The header comment of a file, or the whole text of a licence file, is compared with
templates by the cosine of sparse TF-IDF vectors, and so are its paragraphs and sentences.
A licence found in a file such as LICENSE holds for its directory and all
those below that have none of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantide.llm.license_texts import TEMPLATES

#: Every template holds one of these, and so does every part of a text that is compared.
HINT = r"(?i)licen[cs]e|permission|redistribut|public\W+domain|rights\W+reserved"
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Comment signs at the start of a line.
COMMENT = r"(?m)^[ \t]*+(?:#++|//++|/?\*++/?|--++|;++|%++|<!--)"
#: The lines before the first that is neither blank nor a comment.
LINE_COMMENTS = r"^(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+(?:\n|$)|[ \t\r]*+\n)*+"
#: Signs around a comment of several lines.
BLOCK_COMMENTS = [("/*", "*/"), ("<!--", "-->"), ('"""', '"""')]


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def header(text: Column) -> Column:
    """The comment that a file begins with; empty if there is none."""
    start = F.ltrim(text)
    found = F.regexp_extract(text, LINE_COMMENTS, 0)
    for opening, closing in BLOCK_COMMENTS:
        found = F.when(start.startswith(opening), F.substring_index(F.substr(start, F.lit(len(opening) + 1)), closing, 1)).otherwise(found)
    return found


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Further templates from a folder with one file per licence, named by it (``GPL-3.0.txt``)."""
    name = F.regexp_extract("_metadata.file_name", r"^(.*?)(\.txt)?$", 1)
    return [tuple(row) for row in spark.read.text(folder, wholetext=True).select(name, "value").collect()]


def _parts(files: DataFrame) -> DataFrame:
    """What is compared: ``path``, ``level`` (2: header or licence file, 1: paragraph, 0: sentence) and ``part``."""
    plain = lambda text: F.regexp_replace(text, COMMENT, "")
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.col("text")).otherwise(header(F.col("text")))
    # a paragraph of one line is a sentence or several, which are compared anyway
    paragraphs = F.filter(F.split("plain", r"\n[ \t\r]*+\n"), lambda p: F.trim(p).contains("\n"))
    sentences = F.split("plain", r"\n|(?<=\w[.;:?])\s+")
    levels = [F.array(plain(whole)), paragraphs, sentences]
    parts = F.flatten(F.array(*[
        F.transform(F.filter(texts, lambda t: t.rlike(HINT)), lambda t: F.struct(F.lit(level).alias("level"), t.alias("part")))
        for level, texts in zip((2, 1, 0), levels)
    ]))
    return files.where(F.col("text").rlike(HINT)).select("path", "text", plain("text").alias("plain")).select("path", F.inline(parts))


def license_notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """The best match in each file that has one: ``path``, ``license`` and ``score``.

    A match of the header or the whole licence file comes before one of a paragraph, and that before
    one of a sentence, since licences share sentences.  Whole texts are searched.  Inverse document
    frequencies come from all parts compared; a word of no template weighs as much as the commonest.
    Only the templates' own words are broadcast.  Rows of one path count as one file.
    """
    spark = files.sparkSession
    words = (
        _parts(files).select("path", "level", F.xxhash64("part").alias("of"), F.explode(_terms(F.col("part"))).alias("term"))
        .groupBy("path", "level", "of", "term").agg(F.count("*").alias("n"))
    )
    given = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, text string")
    given = given.select("template", "license", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "license", "term").agg(F.count("*").alias("times"))
    known = given.select("term").distinct()
    seen = words.join(F.broadcast(known), "term").groupBy("term").agg(F.count("*").alias("seen"))
    most = seen.agg(F.max("seen").alias("most"))
    # rarity relative to the commonest template word, so that the weights need no count of sentences
    rarity = known.join(seen, "term", "left").join(F.broadcast(most)).select("term", (1 + F.log((1 + F.coalesce("most", F.lit(0))) / (1 + F.coalesce("seen", F.lit(0))))).alias("weight"))
    weighed = given.join(rarity, "term").withColumn("part", F.col("times") * F.col("weight"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("template_norm"))
    by_template = F.map_from_entries(F.collect_list(F.struct("template", (F.col("part") / F.col("template_norm")).alias("part"))))
    every = F.sequence(F.lit(0), F.lit(len(templates) - 1))
    vectors = weighed.join(norms, "template").groupBy("term", "weight").agg(by_template.alias("parts"))
    vectors = vectors.select("term", "weight", F.transform(every, lambda i: F.coalesce(F.element_at("parts", i), F.lit(0.0))).alias("parts"))
    matched = words.join(F.broadcast(vectors), "term", "left").withColumn("own", F.col("n") * F.coalesce("weight", F.lit(1.0)))
    dots = F.array(*[F.coalesce(F.sum(F.col("own") * F.get("parts", F.lit(i))), F.lit(0.0)) for i in range(len(templates))])
    compared = matched.groupBy("path", "level", "of").agg(dots.alias("dots"), F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("size"))
    closest = F.array_max("dots")
    names = F.array(*[F.lit(name) for name, _ in templates])
    found = compared.select(
        "path", "level", (closest / F.col("size")).alias("score"), F.get(names, (F.array_position("dots", closest) - 1).cast("int")).alias("license")
    )
    best = found.where(F.col("score") >= least).groupBy("path").agg(F.max(F.struct("level", "score", "license")).alias("best"))
    return best.select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """``path``, ``license``, ``score`` and ``found_in`` (the file or directory it comes from) of every file.

    ``files`` has ``path`` and ``text``.  A file without a notice takes the licence of the
    nearest directory above it, its own first; if two licence files of a directory differ,
    the better match holds.  All three are null where there is none, and for null paths.
    """
    notices = license_notices(files, templates, least)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    by_folder = notices.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(F.max(F.struct("score", "license")).alias("held"))
    plain = files.select("path", folder.alias("folder"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    nearest = (
        plain.select("folder").where("folder is not null").distinct().select("folder", F.inline(above)).join(by_folder, "above")
        .groupBy("folder").agg(F.max(F.struct("depth", "above", "held")).alias("near"))
    )
    found = plain.join(notices, "path", "left").join(nearest, "folder", "left")
    own = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "near.held.license").alias("license"), F.coalesce("score", "near.held.score").alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("near.above")).alias("found_in"),
    )
