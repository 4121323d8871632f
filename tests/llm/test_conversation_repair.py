"""Conversation repair against a search through all edits of short conversations.

All turns are made up for the tests.
"""

import hashlib
import heapq
import itertools
import random
import re

from spantide.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def slow_edits(turns):
    """Cheapest edits, first in ASCII order, over all (role initial, fault) turns."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if (at, roles, edits) in seen or len(roles) > len(turns) + 3 or not SOUND.match(roles) or not any(SOUND.fullmatch(roles + r) for r in ("", "a", "ua")):
            continue
        seen.add((at, roles, edits))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, roles + role))


def test_edits_are_cheapest_and_first_in_order():
    rng = random.Random(4)
    cases = [list(x) for n in range(3) for x in itertools.product(itertools.product("suax", repair.FAULTS), repeat=n)]
    cases += [[(rng.choice("suuaax"), rng.choice(["", "", *repair.FAULTS])) for _ in range(rng.randrange(3, 7))] for _ in range(400)]
    for turns in cases:
        codes = bytes(repair.INITIALS.index(i) * 4 + repair.FAULTS.index(f) for i, f in turns)
        assert repair.cheapest_edits(codes) == slow_edits(turns), turns


def slow_judgement(turns):
    """Faults of one conversation's (turn, role, text) rows, and the digest after the edits."""
    blank = lambda x: " " if x is None else x
    rows = sorted([(t is not None, t or 0, blank(r), blank(x)) for t, r, x in turns])
    seen, faults = set(), []
    for _, _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] if r[:1] in tuple("sua") else "x" for _, _, r, _ in rows]
    numbers = {t for known, t, _, _ in rows if known}
    cost, audit = slow_edits(list(zip(initials, faults)))
    lines, left, before = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[2:]
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if before == "u" else "user"
        before = role[0]
        lines.append(f"{role}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    ), lines


def test_conversations_with_odd_rows(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "What?\n", "cut off", "", " \t", None, "Ünï.  "]
    turns = [(c, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for c in [*range(25), None] for _ in range(rng.randrange(1, 7))]
    big = 2**60
    turns += [(big, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    source = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, cost int, audit string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair.judged_conversations(source).collect()}
    expected = {c: slow_judgement([t[1:] for t in turns if t[0] == c]) for c in {t[0] for t in turns} - {big}}
    assert {c: got[c] for c in expected} == {c: e[0] for c, e in expected.items()}
    assert got[big][:7] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    audits = repair.audit_conversations(source)
    lines = {}
    for r in repair.repaired_turns(source, audits).orderBy("turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: lines.get(c, []) for c in expected} == {c: e[1] for c, e in expected.items()}
    assert repair.judged_conversations(source.limit(0)).count() == 0
