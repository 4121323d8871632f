"""Quality filter: fixed limits first, then a decision list learned from labelled texts.

Sequential covering learns one rule after another.  A rule is a conjunction of thresholds on text
statistics that singles out poor texts; it is grown on part of the labelled rows,
pruned on the others, and the rows it covers are set aside before the next one.  The
result is an ordered conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm.common import WORD_BREAKS, stored, words

SYMBOLS = "#*$%&|<>"
#: Quantiles of good and of poor texts at which a rule may cut a statistic.
CUTS = (0.02, 0.1, 0.9, 0.98)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(text_words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more, the first included."""

    def windows(w: Column) -> Column:
        at = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("window"), i.alias("at"))
        return F.when(F.size(w) > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), at)))

    def starts(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i - 1)["window"] == x["window"]) | (F.get(s, i + 1)["window"] == x["window"])
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda total, at: F.struct(at.alias("last"), (total["n"] + F.least(F.lit(3), at - total["last"])).alias("n"))
    repeated = _let(_let(text_words, windows), starts)
    return F.coalesce(F.aggregate(repeated, zero, step)["n"], F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the whole text's counts, one row per input row; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    # size and repeats in one expression, so that the text is split once
    counts = _let(words(F.col(text_col)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(id_col), counts.alias("counts"), without(WORD_BREAKS).alias("word_chars"), (F.length(text) - without(SYMBOLS)).alias("n_symbols"), duplicates.cast("long").alias("n_dup_lines"),
        (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"), (F.length(text) - without("!?.,;:")).alias("n_marks"),
    ).select(id_col, "counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words", "n_capitals", "n_marks")


def features() -> dict[str, Column]:
    """What rules may test, by name."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # at or above the threshold, else below it
    threshold: float
    cut: int  # the threshold's place among the feature's cuts

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, names: list[str], bins: tuple[int, ...]) -> bool:
    return all((bins[names.index(c.feature)] > c.cut) == c.above for c in rule)


def _grow(cells: list, names: list[str], cuts: list[list[float]], longest: int) -> Rule:
    """Add the condition with the largest information gain until the rule covers no good text."""
    rule: Rule = ()
    while len(rule) < longest:
        good, bad = sum(c.good_grow for c in cells), sum(c.bad_grow for c in cells)
        if not good or not bad:
            break
        best, chosen = 0.0, None
        for f, name in enumerate(names):
            tally = [[0, 0] for _ in range(len(cuts[f]) + 1)]
            for c in cells:
                tally[c.bins[f]][0] += c.good_grow
                tally[c.bins[f]][1] += c.bad_grow
            below_good = below_bad = 0
            for cut, threshold in enumerate(cuts[f]):
                below_good, below_bad = below_good + tally[cut][0], below_bad + tally[cut][1]
                for above, g, b in ((False, below_good, below_bad), (True, good - below_good, bad - below_bad)):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(name, above, threshold, cut)
        if chosen is None:
            break
        rule, cells = (*rule, chosen), [c for c in cells if _covers((chosen,), names, c.bins)]
    return rule


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", precision: float = 0.9, most: int = 12, longest: int = 4) -> list[Rule]:
    """Rules that single out texts labelled 0, from all labelled rows.

    The rows are counted by the cell of thresholds into which their statistics fall, at
    most ``9 ** 6`` cells, and the rules are learned from those counts.  Two thirds of the
    ids grow rules and the others prune them; a rule must be right on ``precision`` of those.
    Null labels are left out; without labels of both kinds there are no rules.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).alias("good"))
    tests = features()
    names = list(tests)
    rows = stored(statistics.join(known, F.col(id_col) == F.col("_id")).select("_id", "good", *[c.alias(n) for n, c in tests.items()]))
    quantiles = rows.groupBy("good").agg(*[F.percentile_approx(n, list(CUTS), 10_000).alias(n) for n in names]).collect()
    cuts = [sorted({value for side in quantiles for value in side[n] or ()}) for n in names]
    place = lambda n, c: sum(((F.col(n) >= t).cast("int") for t in c), F.lit(0))
    grow = F.crc32(F.col("_id").cast("string")) % 3 > 0
    count = lambda good, growing: F.count_if((F.col("good") == good) & (grow == growing))
    cells = (
        rows.groupBy(F.array(*[place(n, c) for n, c in zip(names, cuts)]).alias("bins"))
        .agg(count(True, True).alias("good_grow"), count(False, True).alias("bad_grow"), count(True, False).alias("good_prune"), count(False, False).alias("bad_prune"))
        .orderBy("bins").collect()
    )
    rules: list[Rule] = []
    while len(rules) < most:
        rule = _grow(cells, names, cuts, longest)

        def worth(r: Rule) -> tuple[float, int]:
            covered = [c for c in cells if _covers(r, names, c.bins)]
            good, bad = sum(c.good_prune for c in covered), sum(c.bad_prune for c in covered)
            return (bad + 1) / (good + bad + 2), bad

        shorter = [rule[:n] for n in range(len(rule), 0, -1)]
        right = [r for r in shorter if worth(r)[0] >= precision]
        if not right:
            break
        rule = max(right, key=lambda r: worth(r)[1])  # of the precise ones, that which catches most
        rules.append(rule)
        cells = [c for c in cells if not _covers(rule, names, c.bins)]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that holds, else null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        found = F.when(holds, " and ".join(map(str, rule))).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` holds for fewer than ``least_words`` words or more than
    ``most_repeated`` percent of repeated ones.  ``rule`` is the learned rule that rejects
    the text, and ``kept`` tells whether it passes both.
    """
    counted = stored(text_statistics(docs, id_col, text_col))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rules = learn_rules(counted.where(~failed), labels, id_col)  # what the fixed limits catch needs no rule
    judged = counted.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
