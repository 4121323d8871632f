"""Stable ids for spans that arrive without them.

An id is a digest of the record's position, so a re-run gives the same ids.  A record whose
id is taken, by a sender or by an earlier record, draws again until its id is free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantide.session import stored


def drawn_id(kind: str, digits: int, draw: int = 0) -> Column:
    """The id that the record at ``batch_id, span_index`` draws, in hex digits."""
    position = F.concat_ws(":", F.lit(kind), F.lit(draw), "batch_id", "span_index")
    return F.left(F.sha2(position, 256), F.lit(digits))


def assign_ids(elements: DataFrame, given_ids: DataFrame, drawn=drawn_id) -> DataFrame:
    """Fill missing ``trace_id`` / ``span_id`` of ``elements``.

    ``elements`` has ``batch_id, span_index, trace_id, span_id`` (NULL where
    missing); ``given_ids`` has one column ``id`` of ids supplied anywhere in the
    input.  No assigned id equals a supplied one or that of another record.
    """
    position = ["batch_id", "span_index"]
    pending, taken, finished, draw = elements, given_ids.select("id"), None, 0
    while True:
        proposed = pending.select("*", drawn("trace", 32, draw).alias("_trace"), drawn("span", 16, draw).alias("_span"))
        for name in ("_trace", "_span"):
            ids = proposed.select(F.col(name).alias("id"))
            # The supplied ids are probed with the proposed ones, which are fewer.
            used = taken.join(ids, "id", "left_semi").distinct().select(F.col("id").alias(name), F.lit(True).alias(f"_used{name}"))
            first = F.row_number().over(Window.partitionBy(name).orderBy(*position)) == 1
            proposed = proposed.withColumn(f"_first{name}", first).join(used, name, "left")
        free = F.col("_first_trace") & F.col("_first_span") & F.col("_used_trace").isNull() & F.col("_used_span").isNull()
        proposed = stored(proposed.select(*elements.columns, "_trace", "_span", free.alias("_free")))
        done, pending = proposed.where("_free"), proposed.where("not _free").select(*elements.columns)
        finished = done if finished is None else finished.unionByName(done)
        if not pending.limit(1).count():
            break
        taken = taken.unionByName(done.select(F.explode(F.array("_trace", "_span")).alias("id")))
        draw += 1
    missing_trace, missing_span = F.col("trace_id").isNull(), F.col("span_id").isNull()
    return finished.select(
        *position,
        F.coalesce("trace_id", "_trace").alias("trace_id"),
        F.coalesce("span_id", "_span").alias("span_id"),
        F.when(missing_trace & missing_span, F.lit("trace_id,span_id"))
        .when(missing_trace, F.lit("trace_id"))
        .otherwise(F.lit("span_id"))
        .alias("assigned"),
    )
