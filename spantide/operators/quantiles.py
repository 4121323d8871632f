"""Exact and approximate percentiles.

Exact percentiles interpolate linearly at the 0-based position ``p * (n - 1)`` of
the ascending values, as Spark's ``percentile`` does.  That aggregate holds every
distinct value of a group, so :func:`percentiles_by_group` narrows larger tables down: it
counts the values per narrow range, and ranks only the ranges that the positions fall in.
:func:`approx_percentile_agg` is the bounded-size sketch with a known rank error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows whose distinct values one task can hold.
SMALL = 2_000_000
# Ranges per unit of the logarithm, and the number of the last range: values up to 1e300 have one of their own.
RANGES, MOST = 64, 50_000

LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def percentile_agg(value: Column | str, ps: Mapping[str, float], alias: str = "_pct") -> Column:
    """One aggregate expression holding the exact percentiles ``ps`` as an array."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v.cast("double"), F.array(*[F.lit(float(p)) for p in ps.values()])).alias(alias)


def approx_percentile_agg(
    value: Column | str, ps: Mapping[str, float], accuracy: int = 10_000, alias: str = "_pct"
) -> Column:
    """Approximate percentiles as an array; the rank error is at most ``n / accuracy``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v.cast("double"), F.array(*[F.lit(float(p)) for p in ps.values()]), accuracy).alias(
        alias
    )


def unpack(ps: Mapping[str, str], alias: str = "_pct") -> list[Column]:
    """Columns named by ``ps`` (output name -> key) from the array made above."""
    return [F.col(alias)[i].alias(name) for i, name in enumerate(ps)]


def exact_percentiles(df: DataFrame, groups: list[str], value: str, ps: Mapping[str, float]) -> DataFrame:
    """Per group, the exact percentiles ``ps`` (output column name -> fraction)."""
    out = df.groupBy(*groups).agg(percentile_agg(value, ps))
    return out.select(*groups, *unpack({k: k for k in ps}))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else out


def _range(value: Column) -> Column:
    """The number of a value's range; larger values never have a smaller one.

    Ranges are about a sixtieth of the value wide, so a group has some thousand at most.
    """
    scaled = F.signum(value) * F.log1p(F.abs(value)) * RANGES
    return F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), scaled))).cast("int")


def percentiles_by_group(df: DataFrame, groups: list[str], value: str, ps: Mapping[str, float], small: int = SMALL) -> DataFrame:
    """Exact percentiles per group (linear interpolation at ``p * (n - 1)``).

    Returns ``groups`` plus one column per name in ``ps``, NULL for a group without a
    value.  ``df`` is read several times: :func:`spantide.session.stored` saves work if it is
    the result of others.  In a table of over ``small`` rows, a group is counted by all tasks
    and never sent to one; only the values of the few ranges that hold a result are sorted.
    """
    if df.count() <= small:
        return exact_percentiles(df, groups, value, ps)
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).withColumn("_range", _range(F.col("_v")))
    counts = values.groupBy(*groups, "_range").agg(F.count("_v").alias("_n"))
    group = Window.partitionBy(*groups)
    counts = counts.withColumns(
        {
            "_total": F.sum("_n").over(group),
            "_before": F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"),
        }
    )
    # Each percentile reads the values at the two ranks around its position.
    picks = []
    for name, p in ps.items():
        position = F.lit(float(p)) * (F.col("_total") - 1)
        low = F.floor(position)
        picks += [
            F.struct(F.lit(name).alias("name"), low.alias("rank"), (1 - (position - low)).alias("weight")),
            F.struct(F.lit(name).alias("name"), F.least(low + 1, F.col("_total") - 1).alias("rank"), (position - low).alias("weight")),
        ]
    inside = lambda t: (t["rank"] >= F.col("_before")) & (t["rank"] < F.col("_before") + F.col("_n"))
    targets = counts.withColumn("_picks", F.filter(F.array(*picks), inside))
    wanted = targets.where(F.size("_picks") > 0).select(*groups, "_range", "_before", "_picks")

    near = _null_safe_join(values, wanted, [*groups, "_range"], "inner")
    ranked = near.groupBy(*groups, "_range", "_before", "_picks", "_v").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*groups, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_before", F.col("_before") + F.sum("_n").over(upto) - F.col("_n"))
    found = ranked.select(*groups, "_v", F.explode(F.filter("_picks", inside)).alias("_t"))
    found = found.select(*groups, F.col("_t.name").alias("_name"), (F.col("_v") * F.col("_t.weight")).alias("_part"))
    without = counts.where("_total = 0").select(*groups, F.lit(None).cast("string").alias("_name"), F.lit(None).cast("double").alias("_part"))
    sums = [F.sum(F.when(F.col("_name") == name, F.col("_part"))).alias(name) for name in ps]
    return found.unionByName(without).groupBy(*groups).agg(*sums)


def with_percentiles(aggregated: DataFrame, df: DataFrame, groups: list[str], value: str, ps: Mapping[str, float]) -> DataFrame:
    """``aggregated`` (one row per group of ``df``) with exact percentiles of ``value`` added."""
    return _null_safe_join(aggregated, percentiles_by_group(df, groups, value, ps), groups, "left")
