"""The tree of what conversations have in common from their start.

Every distinct sequence of first turns is a node.  Tasks read conversations as keys of
equally long turn ids into adaptive radix trees, which find the shared starts among them;
Spark then merges equal nodes of all tasks.  The nodes whose smallest member is the same
conversation form a line, so sums over subtrees are running sums along the lines and a few
joins between them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.llm.common import stored
from spantide.llm.conversation_repair import _batched, _grouped
from spantide.llm.radix_tree import RadixTree

#: A turn's id: the digest of role and text, and the text's length in bytes.
DIGEST, WIDTH = 16, 20

GROWN = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("id", pa.int64()), ("size", pa.int64())])


def _next(digest: bytes, part: bytes) -> bytes:
    """Names the node that follows the one named ``digest``; the root's name is empty."""
    return hashlib.md5(digest + part, usedforsecurity=False).digest()


def _nodes(trees: dict[tuple[int, bytes], RadixTree]) -> Iterator[tuple]:
    for (above, start), tree in trees.items():
        names = [start]
        for depth, part, count, least in tree.parts():
            del names[depth or 1 :]
            if depth:
                names.append(_next(names[-1], part))
                yield names[-1], names[-2], above + depth, count, least, int.from_bytes(part[DIGEST:])
            elif not above:
                yield start, None, 0, count, least, 0


def _grow(batches: Iterator[pa.RecordBatch], longest: int, full: int) -> Iterator[tuple]:
    """Nodes of the conversations that pass, and for each conversation a row without a depth that names its last node."""
    trees: dict[tuple[int, bytes], RadixTree] = {}
    held = 0
    for key, rows in _grouped(batches):
        at, name, start, parts = 0, b"", (0, b""), []
        # a conversation without turns has one row, without a part
        for part in itertools.chain((part for _, part in rows if part), (None,)):
            if part is None or len(parts) == longest:
                trees.setdefault(start, RadixTree(WIDTH)).add(b"".join(parts), key)
                held, start, parts = held + 1 + len(parts), (at, name), []
                if held > full:
                    yield from _nodes(trees)
                    trees, held = {}, 0
            if part:
                parts.append(part)
                at, name = at + 1, _next(name, part)
        yield name, None, None, None, key, None
    yield from _nodes(trees)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the digest of the ids that end there: decimal, in order, comma-joined."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digest(rows: Iterator[tuple]) -> str:
        hashed, between = hashlib.sha256(), ""
        for _, key in rows:
            hashed.update(f"{between}{key}".encode())
            between = ","
        return hashed.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((node, digest(rows)) for node, rows in _grouped(batches)), schema)

    return ends.repartition("node").sortWithinPartitions("node", "id").mapInArrow(digests, "node binary, ends_sha256 string")


def _line_totals(lines: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each line (``id``) and all that hang from it, by way of ``up``.

    Every round adds what lies twice as far below, so that few rounds do for any tree.
    """
    state = stored(lines)
    while state.where("up is not null").limit(1).count():
        below = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = state.where("up is not null").select(F.col("id").alias("up"), F.col("up").alias("next"))
        grown = state.join(below, "id", "left").join(above, "up", "left")
        state = stored(grown.select("id", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]))
    return state.drop("up")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", longest: int = 4096, full: int = 100_000) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``turn``, ``role`` and ``text`` beside the id.  A null turn comes first, turns of
    one number are in the order of a hash, and a null role or text is an empty one.
    ``members`` names conversations that may have no turns.  Rows with a null id belong to no
    conversation.  Conversations of over ``longest`` turns go on in a tree of their own, and a
    task passes its trees on once it has put ``full`` turns in them.  Returns

    * the id of the smallest conversation that starts so, and ``depth``, the number of turns:
      together they name the node;
    * ``parent``, the id that names the node one turn shorter (null for the empty one);
    * ``n_convs``, the conversations that start so; ``n_children``; ``n_leaves``, the nodes
      without children from here on;
    * ``saved_bytes``: of the last turns' texts from here on, all that is stored more than once;
    * ``ends_sha256``, the digest of the ids of conversations that end here.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    part = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - DIGEST), "0")))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), part.alias("part"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    ordered = rows.where("id is not null").repartition("id").sortWithinPartitions("id", "turn", "part").select("id", "part")
    grown = stored(ordered.mapInArrow(lambda batches: _batched(_grow(batches, longest, full), GROWN), "node binary, parent binary, depth long, n_convs long, id long, size long"))

    merged = grown.where("depth is not null").groupBy("node").agg(*[F.min(c).alias(c) for c in ("parent", "depth", "id", "size")], F.sum("n_convs").alias("n_convs"))
    line = Window.partitionBy("id").orderBy("depth")
    nodes = stored(merged.withColumns({"first": F.lag("depth").over(line).isNull(), "last": F.lead("depth").over(line).isNull()}))
    # where each line hangs from another one
    tops = nodes.where("first and depth > 0").select(F.col("id").alias("line"), F.col("parent").alias("node"))
    hung = stored(nodes.select("node", F.col("id").alias("up"), F.col("depth").alias("at")).join(tops, "node").drop("node"))
    branches = hung.groupBy(F.col("up").alias("id"), F.col("at").alias("depth")).agg(F.count("*").alias("branches"))
    children = F.when(F.col("last"), 0).otherwise(1) + F.coalesce("branches", F.lit(0))
    own = stored(
        nodes.join(branches, ["id", "depth"], "left").withColumn("n_children", children.cast("long"))
        .withColumns({"leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
        .select("node", "id", "depth", "first", "n_convs", "n_children", "leaves", "saved")
    )
    lines = own.groupBy("id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = _line_totals(lines.join(hung.select(F.col("line").alias("id"), "up"), "id", "left"))
    below = hung.join(totals, hung["line"] == totals["id"]).groupBy(F.col("up").alias("id"), F.col("at").alias("depth")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    onward = Window.partitionBy("id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = lambda name: F.sum(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).over(onward)
    parents = hung.select(F.col("line").alias("id"), (F.col("at") + 1).alias("depth"), "up")
    ends = _end_digests(grown.where("depth is null").select("node", "id"))
    return (
        own.join(below, ["id", "depth"], "left")
        .withColumns({"n_leaves": summed("leaves"), "saved_bytes": summed("saved")})
        .join(parents, ["id", "depth"], "left")
        .join(ends, "node", "left")
        .select(
            F.col("id").alias(id_col), "depth", F.when(F.col("first"), F.col("up")).otherwise(F.col("id")).alias("parent"),
            "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
