"""Trees of conversation starts against a dictionary of all starts.

All turns are made up for the tests.
"""

import hashlib
import random

import pytest

from spantide.llm import prefix_tree, radix_tree


def test_radix_tree_counts_every_start():
    rng = random.Random(1)
    for alphabet, width in ((2, 1), (300, 2), (7, 3), (60, 1)):
        part = lambda: rng.randrange(alphabet).to_bytes(2)[-width:].rjust(width, b"\0")
        keys = [b"".join(part() for _ in range(rng.randrange(6))) for _ in range(1500)]
        keys += [k + part() * 40 for k in keys[:50]]
        tree, expected = radix_tree.RadixTree(width), {}
        for i, key in enumerate(keys):
            tree.add(key, i)
            for end in range(0, len(key) + 1, width):
                count, least = expected.get(key[:end], (0, i))
                expected[key[:end]] = count + 1, min(i, least)
        got, path = {}, []
        for depth, last, count, least in tree.parts():
            path = [*path[: max(0, depth - 1)], last] if depth else []
            assert len(path) == depth
            assert b"".join(path) not in got
            got[b"".join(path)] = count, least
        assert got == expected


def slow_tree(conversations):
    nodes = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(key)
    out = set()
    for start, members in nodes.items():
        below = {n: m for n, m in nodes.items() if n[: len(start)] == start}
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in nodes)
        ends = sorted(m for m in members if len(conversations[m]) == len(start))
        out.add((
            min(members), len(start), min(nodes[start[:-1]]) if start else None, len(members), sum(len(n) == len(start) + 1 for n in below), sum(map(leaf, below)),
            sum((len(m) - 1) * len(n[-1][1].encode()) for n, m in below.items() if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("longest, full", [(4096, 100_000), (2, 3)])
def test_tree_of_starts_with_odd_rows(spark, longest, full):
    rng = random.Random(2)
    conversations = {i * 7 - 30: [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", ""])) for _ in range(rng.randrange(7))] for i in range(60)}
    conversations |= {1000 + i: [("user", "x")] * (i % 40) for i in range(80)}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "a", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int").repartition(3)
    members = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = prefix_tree.prefix_tree(turns, members, longest=longest, full=full).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == slow_tree(conversations)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
    only = prefix_tree.prefix_tree(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(2, 0, None, 2, 0, 1, 0)]
