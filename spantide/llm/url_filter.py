"""Judge URLs: explicit host and path rules first, a character language model for the rest.

The model is a pair of smoothed variable-order Markov chains over characters, one
for accepted and one for rejected URLs.  A URL's score is the mean log-likelihood
difference per character, and the threshold is calibrated on hosts that the chains
have not seen.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest n-gram of the chains: three characters of context and the next one.
ORDER = 4


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of the longest fitting rule's name and verdict, else null; a block wins a tie."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: (len(r.name), not r.allow)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.allow).alias("allow"))).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Overlapping n-grams of the URL without its scheme, over a folded alphabet of 40 characters."""
    text = F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:]*://", ""), UPPER + "123456789", LOWER + "0" * 9)
    text = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(text, r"[^a-z0./_?=&%#:-]", "~"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - (ORDER - 1)), lambda i: F.substring(text, i, F.lit(ORDER)))


def fit_chains(labelled: DataFrame, min_count: int = 2) -> DataFrame:
    """Log-likelihood ratio of every n-gram's last character after the others.

    ``labelled`` has ``url`` and ``accepted``.  Each order is smoothed with the next
    shorter one (Witten-Bell).  N-grams of two and more characters that were seen fewer than
    ``min_count`` times fall back to a shorter context.  The model grows with the input up to
    what the folded alphabet allows: 40 ** 4 n-grams, nearly all of them of four characters.
    """
    good = F.col("accepted").cast("long")
    full = stored(
        labelled.where("accepted is not null")
        .select("accepted", F.explode(_grams(F.col("url"))).alias("gram"))
        .groupBy("gram")
        .agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad"))
    )
    shorter = None
    levels = []
    for n in range(1, ORDER + 1):
        counts = full.groupBy(F.substring("gram", ORDER - n + 1, n).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = F.substring("gram", 1, n - 1)
        seen = lambda side: F.count(F.when(F.col(side) > 0, 1)).alias(f"{side}_kinds")
        totals = counts.groupBy(context.alias("context")).agg(F.sum("good").alias("good_all"), F.sum("bad").alias("bad_all"), seen("good"), seen("bad"))
        level = counts.withColumn("context", context).join(totals, "context").withColumn("tail", F.substring("gram", 2, n - 1))
        if shorter is None:
            level = level.withColumns({f"{s}_below": F.lit(1 / 41) for s in ("good", "bad")})
        else:
            level = level.join(shorter.select(F.col("gram").alias("tail"), F.col("good_p").alias("good_below"), F.col("bad_p").alias("bad_below")), "tail")
        for s in ("good", "bad"):
            # a context that one side never saw leaves that side's estimate to the shorter context
            weight = F.greatest(F.col(f"{s}_kinds"), F.lit(1))
            level = level.withColumn(f"{s}_p", (F.col(s) + weight * F.col(f"{s}_below")) / (F.col(f"{s}_all") + weight))
        shorter = level.select("gram", "good", "bad", "good_p", "bad_p")
        levels.append(shorter if n == 1 else shorter.where((F.col("good") + F.col("bad")) >= min_count))
    model = levels[0]
    for level in levels[1:]:
        model = model.unionByName(level)
    return stored(model.select("gram", (F.log("good_p") - F.log("bad_p")).alias("ratio")).coalesce(1))


def score_urls(urls: DataFrame, chains: DataFrame, keys: list[str]) -> DataFrame:
    """Mean log-likelihood ratio per character; above 0 the URL looks accepted.

    Returns ``keys`` and ``score``, one row per input row.  ``keys`` must hold ``url``.
    Characters are scored and averaged where the row is read; only one partial sum per
    row is shuffled.
    """
    at = urls.select(*keys, F.posexplode(_grams(F.col("url"))).alias("at", "gram"))
    best = F.lit(0.0)
    for n in range(1, ORDER + 1):
        at = at.withColumn(f"tail{n}", F.substring("gram", ORDER - n + 1, n))
        at = at.join(F.broadcast(chains.select(F.col("gram").alias(f"tail{n}"), F.col("ratio").alias(f"ratio{n}"))), f"tail{n}", "left")
        best = F.coalesce(F.col(f"ratio{n}"), best)
    scored = at.groupBy(*keys).agg(F.avg(best).alias("score"), F.sum((F.col("at") == 0).cast("int")).alias("copies"))
    # rows that are equal in every key have been averaged together
    return scored.select(*keys, "score", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates ``accepted`` rows from the others, both counted equally.

    Works on a histogram of at most 4,001 bins.  Without rows of both kinds it is 0.
    """
    edge = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))) * 200).alias("bin")
    bins = scored.groupBy(edge).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("bin").collect()
    good, bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not good or not bad:
        return 0.0
    best, threshold, lost, caught = -1.0, 0.0, 0, 0
    for b in bins:
        if (gain := caught / bad - lost / good) > best:
            best, threshold = gain, (b.bin - 0.5) / 200
        lost, caught = lost + b.good, caught + b.bad
    return threshold


def filter_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """Judge every URL: the longest fitting rule decides, else the character model.

    ``labelled`` (``url``, ``accepted``) trains the model; by default the URLs that the
    rules decide do.  Four fifths of their hosts fit the chains and the others set the
    threshold.  Returns the id, ``url``, ``host``, ``path``, ``rule`` (null where the model
    decided), ``score`` (null where a rule decided) and ``verdict`` (allow or block), one
    row per input row.  A null URL is scored as an empty one; without any labelled URL
    the model allows everything.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    host, path = url_parts(F.col("url"))
    judged = urls.select(id_col, "url", host.alias("host"), path.alias("path")).withColumn("match", matched_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = judged.where("match is not null").select("url", "host", F.col("match.allow").alias("accepted"))
    else:
        labelled = labelled.select("url", url_parts(F.col("url"))[0].alias("host"), "accepted").where("accepted is not null")
    held_out = F.crc32(F.col("host")) % 5 == 0
    chains = fit_chains(labelled.where(~held_out))
    threshold = calibrated_threshold(score_urls(labelled.where(held_out), chains, ["url", "accepted"]))
    verdict = lambda allow: F.when(allow, "allow").otherwise("block").alias("verdict")
    ruled = judged.where("match is not null").select(id_col, "url", "host", "path", "match.rule", F.lit(None).cast(T.DoubleType()).alias("score"), verdict(F.col("match.allow")))
    rest = score_urls(judged.where("match is null"), chains, [id_col, "url", "host", "path"])
    return ruled.unionByName(rest.select(id_col, "url", "host", "path", F.lit(None).cast("string").alias("rule"), "score", verdict(F.col("score") >= threshold)))
