"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule: a line from its value at the start of training to that
at the end.  Its integral is the source's cumulative demand for tokens.  The source's
documents follow one another in a shuffled stream that repeats when it ends; inverting
the demand at a document's place in the stream gives its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm.common import stored, word_count

#: A source's stream is cut into this many runs, so that a very large source is summed in parallel.
RUNS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """Tokens to take from each source: shares of the total by weight, none above ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``.  Sources take the weights in turn, by code
    point with null last.  What exceeds a source's limit goes to the others by weight.
    With sources in order of limit per weight, those before the first whose fair share
    lies below its limit get their limit, and the others share the rest.
    """
    turn = F.expr("row_number() over (order by source nulls last) - 1")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(most)
    ordered = weighed.withColumn("limit", limit).withColumns(
        {
            "before": F.expr("coalesce(sum(limit) over (order by limit / weight, source nulls last rows between unbounded preceding and 1 preceding), 0)"),
            "open_weight": F.expr("sum(weight) over (order by limit / weight, source nulls last rows between current row and unbounded following)"),
            "total": F.expr("cast(sum(source_size) over () as double)"),
        }
    )
    share = (F.col("total") - F.col("before")) / F.col("open_weight")
    fair = ordered.withColumn("share", F.when(share * F.col("weight") <= F.col("limit"), share))
    # the first fair share holds for every source from there on
    level = F.expr("min_by(share, if(share is null, null, limit / weight)) over ()")
    return fair.withColumn("target", F.least(level * F.col("weight"), "limit")).select("source", "source_size", "weight", "target")


def training_position(part: Column, slope: Column) -> Column:
    """The time at which a source has met ``part`` (0 to 1) of its demand.

    Its weight runs from ``1 - slope`` to ``1 + slope`` times its mean, so by time t it has
    demanded ``(1 - slope) t + slope t^2``.
    """
    start = 1 - slope
    root = F.sqrt(start * start + 4 * slope * part)
    return F.when(start + root > 0, F.least(F.lit(1.0), 2 * part / (start + root))).otherwise(0.0)


def curriculum(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), slopes: tuple[float, ...] = (-0.5, 0.0, 0.5), most: float = 3.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", carry: tuple[str, ...] = (), ordered: bool = True) -> DataFrame:
    """Training positions of every document, in order of first use unless ``ordered`` is false.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (the source's), ``taken``
    (words taken, repeats counted), ``positions`` (one from 0 to 1 for each time that the
    document is used) and the columns named in ``carry``.  A document is used where the middle of its place in
    the repeated stream lies below the target, so a source misses its target by half a
    document at most, and none is used more than ``most`` times, rounded up.  Documents
    without a word have no positions.  ``slopes`` go with ``weights``: by default, sources
    of small weight come early and those of large weight late.
    """
    key = F.xxhash64(F.col(id_col), F.col(source_col))
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), *[F.col(c) for c in carry]).alias("row"),
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("key"), F.pmod(key, F.lit(RUNS)).alias("run"),
    )
    runs = stored(rows.groupBy("source", "run").agg(F.sum("size").alias("run_size")))
    targets = source_targets(runs.groupBy("source").agg(F.sum("run_size").alias("source_size")), weights, most)
    before = runs.withColumn("before", F.expr("coalesce(sum(run_size) over (partition by source order by run rows between unbounded preceding and 1 preceding), 0)"))
    slope = F.element_at(F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*map(F.lit, slopes))), F.col("weight"))
    known = before.join(targets, before["source"].eqNullSafe(targets["source"])).select(before["source"].alias("of"), F.col("run").alias("in"), "before", "source_size", "target", slope.alias("slope"))
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("in")))
    middle = F.expr("before + sum(size) over (partition by source, run order by key, row.id, size rows between unbounded preceding and current row) - size / 2")
    uses = F.sequence(F.lit(0), F.lit(int(most)))
    at = lambda i: F.col("middle") + i * F.col("source_size")
    positions = F.when(F.col("size") > 0, F.transform(F.filter(uses, lambda i: at(i) < F.col("target")), lambda i: training_position(at(i) / F.col("target"), F.col("slope"))))
    mixed = (
        placed.withColumn("middle", middle)
        .withColumn("positions", F.coalesce(positions, F.array().cast("array<double>")))
        .select(F.col("row.id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions", *[F.col(f"row.{c}") for c in carry])
    )
    # unused documents come last
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last()) if ordered else mixed


def mixed_documents(docs: DataFrame, position_col: str | None = None, **options) -> DataFrame:
    """The documents in training order, each as often as the mix uses it, with their columns unchanged.

    ``position_col`` names a further column for the position from 0 to 1, for steps that
    don't keep the order of rows.
    """
    everything = F.struct(*[F.col(c) for c in docs.columns]).alias("document")
    used = [options.get(name, default) for name, default in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))]
    whole = docs.select(*dict.fromkeys(used), everything)
    mixed = curriculum(whole, carry=("document",), ordered=False, **options)
    position = [F.col("position").alias(position_col)] if position_col else []
    return mixed.select("document", F.explode("positions").alias("position")).orderBy("position").select("document.*", *position)
