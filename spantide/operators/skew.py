"""Ordered numbering within groups that may be very large.

A window partitioned by a group key sends the whole group to one task.  When one
trace or client holds a large share of all rows that task becomes the job.  Here
large groups ("hot" groups, more than ``hot_rows`` rows) are cut into contiguous
cells of the whole sort order, each cell is numbered in its own window partition, and
cell offsets (a running sum of cell sizes) make the numbering continuous.

The borders of the cells are rows of the group: an even choice from a sample that a hash of
the sort columns draws, so that they are the same on every run.  Since they hold all sort columns, rows
of a single instant are spread as well.

The table of hot groups has at most ``rows / hot_rows`` entries, and their borders are no
more, so both are safe to collect and broadcast.  They are computed first, and with no hot
group (the common case) the plain window is used.  A caller can name the stored rows that its
input comes from; if these hold no large group, the input is not computed for the question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000
#: Steps of a search among up to 2**30 borders.
SEARCH_STEPS = [2**i for i in range(29, -1, -1)]
#: Sampled rows from which the border of a cell is chosen.
CELL_SAMPLE = 100


def hot_groups(df: DataFrame, group: Sequence[str], value: str, hot_rows: int) -> DataFrame:
    """Groups with more than ``hot_rows`` rows, with their size and smallest ``value``.

    At most ``count(df) / hot_rows`` rows, so broadcasting it is bounded.
    """
    stats = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_g_rows"), F.min(value).alias("_g_min"))
    return stats.where(F.col("_g_rows") > F.lit(hot_rows))


def collected(table: DataFrame) -> DataFrame | None:
    """A small table materialised once as a local relation, or None when empty.

    Only used for tables with a proven size bound (hot groups, their cells)."""
    rows = table.collect()
    if not rows:
        return None
    return table.sparkSession.createDataFrame(rows, table.schema)


def may_be_hot(source: DataFrame, hot_rows: int) -> bool:
    """Whether rows that agree in all columns of ``source`` number more than ``hot_rows``."""
    if source.count() <= hot_rows:
        return False
    return not source.groupBy(*source.columns).count().where(F.col("count") > hot_rows).isEmpty()


def split_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], hot_rows: int, source: DataFrame | None = None
) -> DataFrame | None:
    """The hot groups with ``_g_borders``, which cut each into cells of about ``hot_rows``
    rows; None if there are none.

    ``source``, if given, has some columns of ``group`` and at least the rows of ``df``.
    """
    if source is not None and not may_be_hot(source, hot_rows):
        return None
    hot = collected(hot_groups(df, group, order[0], hot_rows))
    if hot is None:
        return None
    drawn = F.pmod(F.xxhash64(*order), F.lit(max(1, hot_rows // CELL_SAMPLE))) == 0
    sample = (
        df.where(drawn)
        .join(F.broadcast(hot), list(group))
        .groupBy(*group, "_g_min", "_g_rows")
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_sample"))
    )
    cells = F.ceil(F.col("_g_rows") / F.lit(hot_rows))
    borders = F.transform(
        F.sequence(F.lit(1), cells - 1), lambda i: F.get("_sample", F.floor(i * F.size("_sample") / cells).cast("int"))
    )
    return collected(sample.select(*group, "_g_min", borders.alias("_g_borders")))


def with_cells(df: DataFrame, group: Sequence[str], order: Sequence[str], hot: DataFrame | None) -> DataFrame:
    """Add ``_cell`` (0 for ordinary groups) and ``_g_min`` for hot groups.

    ``hot`` comes from :func:`split_groups`; a row's cell is the number of borders up to
    it, so cells follow the sort order.
    """
    if hot is None:
        return df.withColumn("_cell", F.lit(0)).withColumn("_g_min", F.lit(None).cast("double"))
    cell = F.aggregate(
        F.array(*[F.lit(step) for step in SEARCH_STEPS]),
        F.lit(0),
        lambda found, step: F.when(F.get("_g_borders", found + step - 1) <= F.struct(*order), found + step).otherwise(found),
    )
    return df.join(F.broadcast(hot), list(group), "left").withColumn("_cell", cell).drop("_g_borders")


def _with_offsets(cells: DataFrame, group: Sequence[str], size: Column) -> DataFrame:
    """Add ``_cell_offset``: the total ``size`` of the group's earlier cells."""
    sizes = cells.where(F.col("_g_min").isNotNull()).groupBy(*group, "_cell").agg(size.alias("_size"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_cell", F.sum("_size").over(before).alias("_cell_offset"))
    # Hot groups have about rows / hot_rows cells in all.
    joined = cells.join(F.broadcast(offsets), [*group, "_cell"], "left")
    return joined.withColumn("_cell_offset", F.coalesce("_cell_offset", F.lit(0)))


def numbered(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` by ``order``.

    ``order[0]`` must be numeric (a time) and not NULL.  Also adds ``_group_min``:
    the smallest ``order[0]`` of the group, which callers often need beside the
    position.  ``source`` is as in :func:`split_groups`.
    """
    value = order[0]
    hot = split_groups(df, group, order, hot_rows, source)
    if hot is None:
        w = Window.partitionBy(*group).orderBy(*[F.col(c) for c in order])
        return df.select(
            *df.columns,
            F.row_number().over(w).cast("long").alias(out),
            F.min(value).over(Window.partitionBy(*group)).alias("_group_min"),
        )
    cells = _with_offsets(with_cells(df, group, order, hot), group, F.count(F.lit(1)))
    w = Window.partitionBy(*group, "_cell").orderBy(*[F.col(c) for c in order])
    cell_min = F.min(value).over(Window.partitionBy(*group, "_cell"))
    return cells.select(
        *df.columns,
        (F.row_number().over(w) + F.col("_cell_offset")).cast("long").alias(out),
        F.coalesce(F.col("_g_min"), cell_min).alias("_group_min"),
    )


def salted(df: DataFrame, group: Sequence[str], target_rows: int, seed_cols: Sequence[str | Column]) -> DataFrame:
    """Add ``_salt`` so that each (group, salt) holds at most about ``target_rows`` rows.

    The number of salts of a group grows with its size; rows are spread by a hash
    of ``seed_cols``, so the split is the same on every run.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_g_rows"))
    # Only groups above target_rows are listed: at most rows / target_rows entries.
    big = collected(
        sizes.where(F.col("_g_rows") > F.lit(target_rows)).select(
            *group, F.ceil(F.col("_g_rows") / F.lit(target_rows)).cast("long").alias("_shards")
        )
    )
    if big is None:
        return df.withColumn("_salt", F.lit(0).cast("long"))
    joined = df.join(F.broadcast(big), list(group), "left")
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in seed_cols])
    salt = F.when(F.col("_shards").isNull(), F.lit(0).cast("long")).otherwise(F.pmod(h, F.col("_shards")))
    return joined.withColumn("_salt", salt).drop("_shards")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global count, a total) to every
    row of ``df``.  The aggregate has exactly one row by construction, so it is
    broadcast and joined on a constant key: no row of ``df`` is repeated."""
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "left").drop(key)
