"""Pack tokenized documents into sequences of fixed length by vector best fit.

Pieces of equal length are interchangeable, so the packing is planned on the counts per
length: a table of at most ``capacity`` rows, however many documents there are.  The plan
says which ranks of each length go to which sequences; Spark then numbers the pieces of
each length and looks their places up.  Documents in training order are packed step by step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantide.llm import tokens
from spantide.llm.common import stored


#: Documents with an order are packed in at most so many steps of training, each of so many sequences
#: or more: fine enough to follow a changing mix, large enough to fill the sequences.
STEPS, STEP_SEQUENCES = 100, 500


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, pieces, and attention cost (the sum of squared lengths).

    ``weights`` say how much each counts when a sequence is chosen; ``by`` is ``residual``
    (smallest norm of what is left after placing) or ``dot`` (largest product of demand
    and residual).  The defaults let nothing but the tokens bind.
    """

    tokens: int = 1024
    pieces: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    by: str = "residual"


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, end_id: int, ranks: bytes, order_col: str | None = None) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity``; a cut leaves the shorter piece first.

    ``position`` is the document's value of ``order_col``, else 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, position in zip(batch["id"], batch["text"], batch["position"]):
                ids = np.append(tokens.token_ids(text or "", ranks), end_id).astype("<u4")
                stop = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start:stop]), position))
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "position"])
            yield out.astype({"id": batch["id"].dtype}) if len(out) and not batch["id"].isna().any() else out

    position = F.coalesce(F.col(order_col).cast("double"), F.lit(0.0)) if order_col else F.lit(0.0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), position.alias("position"))
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, position double")


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Sequences with equal contents form one class, so a step places a whole run of pieces:
    each sequence of the best class takes as many as fit.  Returns rows (length, first rank,
    end rank, number of sequences, first sequence, offset): rank r of that run lies in
    sequence ``first + (r - first rank) % number``, behind ``(r - first rank) // number`` others.
    """
    whole = np.array([capacity.tokens, capacity.pieces, capacity.attention], float)
    weights = np.array(capacity.weights)
    left = np.empty((0, 3))  # per class, what its sequences still hold
    runs: list[tuple[int, int]] = []  # per class, its first sequence and how many it has
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        demand, rank, todo = np.array([length, 1, length * length], float), 0, counts[length]
        while todo:
            fits = np.flatnonzero((left >= demand).all(axis=1))
            if len(fits):
                if capacity.by == "dot":
                    score = -(left[fits] / whole * (demand / whole) * weights).sum(axis=1)
                else:
                    score = (((left[fits] - demand) / whole) ** 2 * weights).sum(axis=1)
                best = int(fits[np.argmin(score)])
                room, (first, size) = left[best], runs.pop(best)
                left = np.delete(left, best, axis=0)
            else:
                room, first, size = whole, used, todo
            each = int(min(room // demand))
            if not each:
                raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
            each, some = (each, todo // each) if todo >= each else (todo, 1)
            some = min(some, size)
            places.append((length, rank, rank + each * some, some, first, int(whole[0] - room[0])))
            rank, todo = rank + each * some, todo - each * some
            if len(fits) and some < size:
                left, runs = np.vstack([left, room]), [*runs, (first + some, size - some)]
            elif not len(fits):
                used += some
            rest = room - each * demand
            if rest[0] >= 1 and rest[1] >= 1 and rest[2] >= 1:
                left, runs = np.vstack([left, rest]), [*runs, (first, some)]
    return places


def pack_documents(docs: DataFrame, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text", end_id: int = 2, vocabulary: str | None = None, order_col: str | None = None) -> DataFrame:
    """Where every piece of every document goes.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it in its document),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id``
    and ``offset``.  A null text is an empty one: its end id alone.  Repeated rows are
    packed as often as they occur.

    ``order_col`` holds positions in training from 0 to 1.  Each of up to ``STEPS`` equal steps of
    training then fills sequences of its own, and sequences are numbered in the order of the steps.
    """
    pieces = stored(tokenized_pieces(docs, id_col, text_col, capacity.tokens, end_id, tokens.vocabulary(vocabulary), order_col))
    steps = 1
    if order_col:
        total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        steps = max(1, min(STEPS, total // (capacity.tokens * STEP_SEQUENCES)))
    salts = -(-max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) // steps)
    step = F.greatest(F.lit(0), F.least(F.lit(steps - 1), F.floor(F.col("position") * steps))).cast("int")
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts))).withColumn("step", step)
    # ranks within a step and length: a count per salt, and numbers within each of those
    groups = stored(pieces.groupBy("step", "length", "salt").agg(F.count("*").alias("n")).coalesce(1))
    counts: list[dict[int, int]] = [{} for _ in range(steps)]
    for r in groups.groupBy("step", "length").agg(F.sum("n").alias("n")).collect():
        counts[r.step][r.length] = r.n
    order = "partition by step, length order by salt rows between unbounded preceding and 1 preceding"
    before = groups.select("step", "length", "salt", F.expr(f"coalesce(sum(n) over ({order}), 0)").alias("before"))
    numbered = pieces.withColumn("number", F.expr("row_number() over (partition by step, length, salt order by id, piece) - 1"))
    ranked = numbered.join(before, ["step", "length", "salt"]).withColumn("rank", F.col("number") + F.col("before"))
    places, used = [], 0
    for i, of_step in enumerate(counts):
        planned = plan_sequences(of_step, capacity)
        places += [(i, length, first, end, number, used + sequence, place) for length, first, end, number, sequence, place in planned]
        used += max((sequence + number for _, _, _, number, sequence, _ in planned), default=0)
    plan = docs.sparkSession.createDataFrame(places, "during int, of long, first long, end long, number_of long, sequence long, place long")
    at = F.col("rank") - F.col("first")
    fits = (F.col("step") == F.col("during")) & (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(plan), fits).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + at % F.col("number_of")).alias("sequence_id"),
        (F.col("place") + F.floor(at / F.col("number_of")) * F.col("length")).alias("offset"),
    )
