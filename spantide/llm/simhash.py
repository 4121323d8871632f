"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on whole blocks of bits, so
the distinct fingerprints are dealt into shards by pairs of blocks and each shard is
searched with a BK-tree: children are keyed by their distance to the parent, and a
search follows only the edges that can hold a fingerprint within the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm.common import stored
from spantide.llm.components import connected_components

SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles, as a signed integer; 0 without a word."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text)


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all values within ``radius`` bits of each other, directly or by a chain.

    Each value is searched in a BK-tree of those before it, then added.  A subtree whose
    members are all joined with the value already is skipped, so that dense clusters
    take few steps and give one link for each member.
    """
    parent = list(range(len(values)))
    children: list[dict[int, int]] = []
    mixed: list[bool] = []  # whether a subtree may hold members of several components

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        stack = [0] if i else []
        while stack:
            node = stack.pop()
            joined = top(node) == top(i)
            if joined and not mixed[node]:
                continue
            distance = (values[node] ^ value).bit_count()
            if distance <= radius and not joined:
                parent[top(i)] = top(node)
                yield value, values[node]
            stack += [child for step, child in children[node].items() if abs(step - distance) <= radius]
        node = 0
        while i:
            mixed[node] = mixed[node] or top(node) != top(i)
            step = (values[node] ^ value).bit_count()
            if step not in children[node]:
                children[node][step] = i
                break
            node = children[node][step]
        children.append({})
        mixed.append(False)


def block_masks(radius: int, shared: int) -> list[int]:
    """Masks of ``shared`` blocks out of ``radius + shared``; any two values within the radius agree under one."""
    edges = [round(64 * i / (radius + shared)) for i in range(radius + shared + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(chosen)) for chosen in itertools.combinations(blocks, shared)]


def near_links(distinct: DataFrame, radius: int = 4, shared: int = 2, shard: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (``fp``) within ``radius`` bits.

    ``shared`` is the number of blocks that make a key; two give keys of 21 bits, enough
    for some 10^8 distinct fingerprints, three give 27 bits at 35 instead of 15 keys each.
    A key with more than ``shard`` fingerprints is dealt into shards, and each pair of
    shards is a group of its own, so no group exceeds two shards and no pair is missed.
    """
    masks = block_masks(radius, shared)
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    keyed = distinct.select("fp", F.inline(keys))
    sizes = keyed.groupBy("block", "key").agg(F.count("*").alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / shard).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("shards")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda x: F.struct(F.least(x, "own").alias("i"), F.greatest(x, "own").alias("j")))
    grouped = (
        keyed.join(sizes, ["block", "key"])
        .withColumn("shards", shards)
        .withColumn("own", own)
        .select("fp", "block", "key", F.inline(F.when(F.col("shards") == 1, pairs).otherwise(F.filter(pairs, lambda p: p["i"] != p["j"]))))
        .repartition("block", "key", "i", "j")
        .sortWithinPartitions("block", "key", "i", "j")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, members = None, []

        def found(values):
            links = list(tree_links(values, radius))
            return [pd.DataFrame(links, columns=["a", "b"])] if links else []

        for batch in batches:
            for fp, *key in batch[["fp", "block", "key", "i", "j"]].itertuples(index=False, name=None):
                if key != group:
                    yield from found(members)
                    group, members = key, []
                members.append(fp)
        yield from found(members)

    # unsigned distance: a signed 64-bit XOR keeps its bits, but Python counts those of the absolute value
    return grouped.mapInPandas(_unsigned(link), "a long, b long")


def _unsigned(link):
    """Runs ``link`` on unsigned fingerprints and returns signed ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in link(batch.assign(fp=batch["fp"].astype("uint64")) for batch in batches):
            yield out.astype("uint64").astype("int64")

    return run


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """Near-duplicate groups: one row per document.

    Returns the id, ``text_hash`` (tells rows of one id apart), ``fp`` (the fingerprint),
    ``root`` (the group: its smallest fingerprint) and ``component_id``, the group's smallest
    id.  Texts without a word, null ones included, share fingerprint 0 and are linked
    like any others.  A group whose ids are all null has a null ``component_id``.
    """
    marked = stored(docs.select(F.col(id_col), F.xxhash64(F.col(text_col)).alias("text_hash"), fingerprints(F.col(text_col), shingle).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min(id_col).alias("least"))
    roots = connected_components(near_links(distinct.select("fp"), radius))
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.select("fp", "root").join(least, "root")
    return marked.join(groups, "fp").select(id_col, "text_hash", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays.

    Nulls come last; among rows of that id one text is chosen by its hash, and of exact
    repeats one stays.  Columns are unchanged.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle, radius)
    first = F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "text_hash")).alias("first")
    kept = groups.groupBy("root").agg(first).select("first.*").groupBy("id", "text_hash").agg(F.count("*").alias("groups"))
    rows = groups.groupBy(F.col(id_col).alias("id"), "text_hash").agg(F.count("*").alias("copies"))
    kept = stored(kept.join(rows, kept["id"].eqNullSafe(rows["id"]) & (kept["text_hash"] == rows["text_hash"])).select(kept["id"].alias("_id"), kept["text_hash"].alias("_hash"), "copies"))
    mine = lambda some: docs[id_col].eqNullSafe(some["_id"]) & (F.xxhash64(docs[text_col]) == some["_hash"])
    single, repeated = kept.where("copies = 1"), kept.where("copies > 1")
    once = docs.join(single, mine(single), "left_semi")
    return once.unionByName(docs.join(repeated, mine(repeated), "left_semi").dropDuplicates([id_col, text_col]))
