"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn and then pairs of user and
assistant turns.  Whatever came before, only four things can be said of a prefix: it is
empty, or ends with the system, the user or the assistant.  Costs are therefore vectors of
four, and the edits are found by Hirschberg's method: costs from the front and from the
back meet in the middle of a conversation, the state with the cheapest sum is where the
edits cross it, and each half is solved alike.  This takes memory for one byte per turn.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spantide.llm.common import WORD_BREAKS, send_small_batches, stored

#: What each edit costs: keep a turn, change its role, delete it, insert an empty one before it.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Keeping a truncated turn, under any role, costs this much more.
TRUNCATED = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role's initial; other pairs are not allowed.
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEVER = 1 << 60

#: A turn's class: the initial of its role (x if none of these), and what is wrong with it.
INITIALS, FAULTS = "suax", ("", "blank", "duplicate", "truncated")


def _insertions(state: int) -> Iterator[tuple[int, str]]:
    """States reachable by up to three empty turns; a fourth would only repeat one."""
    yield state, ""
    reached = {state: ""}
    for _ in range(3):
        reached = {NEXT[s, i]: edits + "I" for s, edits in reached.items() for i in "ua" if (s, i) in NEXT}
        yield from reached.items()


@functools.cache
def turn_edits(code: int) -> list[list[tuple[int, str]]]:
    """Cost and edits, for a turn of this class, to come from one state to another."""
    initial, fault = INITIALS[code // 4], FAULTS[code % 4]
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    for state in range(4):
        for before, edits in _insertions(state):
            ways = [(before, "D", 0)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                ways += [(NEXT[before, initial], "K", extra)] if (before, initial) in NEXT else []
                ways += [(NEXT[before, role], "R", extra) for role in "ua" if (before, role) in NEXT]
            for after, edit, extra in ways:
                cost = sum(COSTS[e] for e in edits + edit) + extra
                best[state][after] = min(best[state][after], (cost, edits + edit))
    return best


#: What completes a conversation after its last turn.
ENDINGS = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

Vector = tuple[int, int, int, int]


@functools.lru_cache(maxsize=100_000)
def _forward(costs: Vector, ranks: Vector, code: int) -> tuple[int, Vector, Vector]:
    """One turn further: what all costs have in common, the rest of each, and the order of the edits that reach each state.

    Edits up to a turn end with it, so none continues another's, and the first difference
    decides between them for good: their ranks are all that has to be remembered.
    """
    edits = turn_edits(code)
    ways = [min((costs[p] + edits[p][q][0], ranks[p], edits[p][q][1]) for p in range(4)) for q in range(4)]
    ways = [min(way, (NEVER, 4, "")) for way in ways]
    order = sorted(range(4), key=lambda q: ways[q][1:])
    least = min(way[0] for way in ways)
    rest = tuple(way[0] - least if way[0] < NEVER else NEVER for way in ways)
    return least, rest, tuple(order.index(q) for q in range(4))


@functools.lru_cache(maxsize=100_000)
def _backward(costs: Vector, code: int) -> Vector:
    """The cost from each state before a turn to the end, less what all have in common."""
    edits = turn_edits(code)
    found = [min(edits[p][q][0] + costs[q] for q in range(4)) for p in range(4)]
    return tuple(min(NEVER, c - min(found)) if c < NEVER else NEVER for c in found)


def _from(state: int) -> Vector:
    return tuple(0 if s == state else NEVER for s in range(4))


def _meeting(codes: bytes, low: int, middle: int, high: int, start: int, end: int) -> int:
    """The state in which the best edits cross the middle; of equally cheap ones, those that come first in order."""
    ahead, ranks = _from(start), (0, 1, 2, 3)
    for i in range(low, middle):
        _, ahead, ranks = _forward(ahead, ranks, codes[i])
    behind = _from(end)
    for i in range(high - 1, middle - 1, -1):
        behind = _backward(behind, codes[i])
    return min(range(4), key=lambda s: (ahead[s] + behind[s], ranks[s]))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits that make a conversation sound, for the classes of its turns.

    Of equally cheap edits, the first in ASCII order.
    """
    total, costs, ranks = 0, _from(EMPTY), (0, 1, 2, 3)
    for code in codes:
        least, costs, ranks = _forward(costs, ranks, code)
        total += least
    ending = {s: len(edits) * COSTS["I"] for s, edits in ENDINGS.items()}
    end = min(range(4), key=lambda s: (costs[s] + ending[s], ranks[s]))
    edits: list[str] = []
    parts = [(0, len(codes), EMPTY, end)] if codes else []
    while parts:
        low, high, before, after = parts.pop()
        if high - low == 1:
            edits.append(turn_edits(codes[low])[before][after][1])
            continue
        middle = (low + high) // 2
        crossing = _meeting(codes, low, middle, high, before, after)
        parts += [(middle, high, crossing, after), (low, middle, before, crossing)]
    return total + costs[end] + ending[end], "".join([*edits, ENDINGS[end]])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id with its rows, as they pass; the first column is the id."""
    rows = itertools.chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)
    return itertools.groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _rows(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with nulls in role and text as a blank."""
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return turns.select(F.col(id_col).cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))


ORDER = ["turn", "role", "text"]
AUDIT = pa.schema([("id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])


def audit_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``turn``, ``role`` and ``text`` beside the id; turns of one number are
    ordered by role, then text, and a null number comes first.  A null role or text is a blank.
    Returns the id and

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no full stop,
      exclamation or question mark at the end): turns whose first fault this is;
    * ``illegal``: neighbouring turns whose roles can't follow each other;
    * ``cost`` and ``audit``: the edits, one letter each (see ``COSTS``).

    Rows with a null id are one conversation.
    """
    rows = _rows(turns, id_col)
    seen = Window.partitionBy("id", "role", "text").orderBy("turn")
    text = F.rtrim("text", F.lit(WORD_BREAKS))
    fault = F.when(text == "", 1).when(F.row_number().over(seen) > 1, 2).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    marked = rows.withColumn("code", (initial * 4 + fault).cast("int"))
    ordered = marked.repartition("id").sortWithinPartitions("id", *ORDER, "code").select("id", "turn", "code")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audited(key, some):
            codes, first, last, numbers = bytearray(), None, None, 0
            for _, turn, code in some:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            gaps = last - first + 1 - numbers if numbers else 0
            faults = [sum(codes.count(4 * i + f) for i in range(4)) for f in (1, 2, 3)]
            illegal = sum((a // 4, b // 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in itertools.pairwise(codes))
            return key, gaps, *faults, illegal, *cheapest_edits(bytes(codes))

        yield from _batched((audited(key, some) for key, some in _grouped(batches)), AUDIT)

    found = ordered.mapInArrow(audit, "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.withColumnRenamed("id", id_col)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a repaired conversation; its first row carries the edits."""
    state = EMPTY
    for edit in next(rows)[-1]:
        _, _, role, text, _ = (None,) * 5 if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == USER else "u"]
        state = NEXT[state, role[0]]
        yield role, text or ""


def _with_edits(turns: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Every conversation in order behind a row with its edits."""
    edits = audits.select(F.col(id_col).cast("long").alias("id"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    rows = edits.unionByName(_rows(turns, id_col).withColumn("audit", F.lit(None).cast("string")))
    return rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_last("audit"), *ORDER)


def repaired_turns(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: id, ``turn`` (from 0), ``role`` and ``text``.

    ``audits`` holds the edits for these turns, from ``audit_conversations``.
    """
    schema = pa.schema([("id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((key, i, *turn) for key, rows in _grouped(batches) for i, turn in enumerate(_edited(rows))), schema)

    send_small_batches(turns.sparkSession)
    return _with_edits(turns, audits, id_col).mapInArrow(repair, "id long, turn long, role string, text string").withColumnRenamed("id", id_col)


def repaired_digests(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The id and ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines, per conversation.

    The digest is taken as the turns pass, so that a conversation of any length needs little memory.
    """
    schema = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(rows: Iterator[tuple]) -> str:
        hashed, between = hashlib.sha256(), ""
        for role, text in _edited(rows):
            hashed.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return hashed.hexdigest()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((key, digest(rows)) for key, rows in _grouped(batches)), schema)

    send_small_batches(turns.sparkSession)
    return _with_edits(turns, audits, id_col).mapInArrow(repair, "id long, repaired_sha256 string").withColumnRenamed("id", id_col)


def judged_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``audit_conversations`` with the digest of each repaired conversation."""
    audits = stored(audit_conversations(turns, id_col))
    digests = repaired_digests(turns, audits, id_col).withColumnRenamed(id_col, "_id")
    return audits.join(digests, F.col(id_col).eqNullSafe(F.col("_id"))).drop("_id")
