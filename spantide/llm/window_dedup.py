"""Remove passages that an earlier document already has.

A passage is a window of consecutive words.  Every window has a minimiser, the least of
the short word groups in it, and consecutive windows sharing a minimiser travel together,
as one packed string, to the bucket of that minimiser.  Equal windows meet in one bucket,
where sorting finds the smallest document that holds each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a minimiser, and words (of some ``WORD_BYTES``) handled at once in a task.
GROUP, CHUNK, WORD_BYTES = 3, 500_000, 6
#: Minimisers that hold more than this share of a chunk are avoided where a window has another.
FREQUENT, SLOTS = 1 / 2000, 1 << 20

_SPACES = b"\t\n\x0b\x0c\r"
_TO_SPACE = bytes.maketrans(_SPACES, b" " * len(_SPACES))
_IS_BREAK = np.isin(np.arange(256), list(b" " + _SPACES))
#: Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~_IS_BREAK[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every word, taken from eight bytes of all words at a time; very long words are hashed one by one."""
    import xxhash

    padded = text + bytes(8)
    eight = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    length = (end - begin).astype(np.uint64)
    hashes = length * np.uint64(0x9E3779B97F4A7C15)
    left, at = np.arange(len(begin)), 0
    while at < 64 and len(left):
        size = np.minimum(length[left] - np.uint64(at), np.uint64(8)).astype(np.int64)
        mixed = hashes[left] ^ (eight[begin[left] + at] & _FIRST_BYTES[size])
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        hashes[left] = mixed ^ (mixed >> np.uint64(31))
        at += 8
        left = left[length[left] > at]
    for i in left.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(text[begin[i] : end[i]])
    return hashes


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A mixed hash of every ``n`` consecutive values."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9)


def window_least(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` consecutive values."""
    width, least = 1, values
    while width < n:
        step = min(width, n - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    return least


def least_owner(hashes: np.ndarray, starts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For the window at each of ``starts``, the smallest document among all equal windows.

    Windows whose hash may repeat are sorted by it and compared word by word.
    """
    keys = rolling(hashes, window)[starts]
    ordered = np.sort(keys)
    repeated = np.zeros(SLOTS, bool)
    repeated[ordered[1:][ordered[1:] == ordered[:-1]] % np.uint64(SLOTS)] = True
    some = np.flatnonzero(repeated[keys % np.uint64(SLOTS)])
    least = docs.copy()
    keys, starts, docs = keys[some], starts[some], docs[some]
    order = np.lexsort((docs, keys))
    at = starts[order]
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    same = np.flatnonzero(~new)
    for i in range(window):
        new[same] |= hashes[at[same] + i] != hashes[at[same - 1] + i]
    owner = np.empty(len(order), np.int64)
    owner[order] = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    least[some] = owner
    return least


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents as (ids, their text, first byte and end of every word, first word of each document and the end).

    A chunk has some ``CHUNK`` words; a longer document makes a chunk of its own.  White
    space is turned into blanks.
    """

    def chunk(ids: list, texts: list[bytes]) -> tuple:
        text = b" ".join(texts).translate(_TO_SPACE)
        begin, end = word_places(text)
        first = np.cumsum([0] + [len(t) + 1 for t in texts])
        return np.array(ids, np.int64), text, begin, end, np.searchsorted(begin, first)

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            ids.append(doc)
            texts.append((text or "").encode())
            size += len(texts[-1])
            if size >= CHUNK * WORD_BYTES:
                yield chunk(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield chunk(ids, texts)


def _windows(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie in one document, and the document's place."""
    counts = np.maximum(0, np.diff(starts) - window + 1)
    place = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(place)) - (np.cumsum(counts) - counts)[place] + starts[:-1][place], place


def _runs(*values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    if not len(values[0]):
        return np.zeros(1, int)
    change = np.zeros(len(values[0]), bool)
    change[0] = True
    for v in values:
        change[1:] |= v[1:] != v[:-1]
    return np.append(np.flatnonzero(change), len(change))


def frequent_groups(docs: DataFrame) -> np.ndarray:
    """Flags of the hash slots whose word groups fill a large share of some chunk.

    A group that is frequent overall is frequent in one chunk at least, so each task only
    reports its own.  The flags are ``SLOTS`` bits, whatever the input.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, text, begin, end, _ in _chunks(batches):
            groups = rolling(word_hashes(text, begin, end), GROUP)
            counts = np.bincount((groups % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            yield pd.DataFrame({"slot": np.flatnonzero(counts > max(20, FREQUENT * len(groups)))})

    flags = np.zeros(SLOTS, bool)
    flags[[r.slot for r in docs.mapInPandas(report, "slot long").distinct().collect()]] = True
    return np.packbits(flags)


def packed_windows(docs: DataFrame, frequent: np.ndarray, window: int, buckets: int) -> DataFrame:
    """Windows packed by bucket, and the words that a chunk finds repeated by itself.

    Each chunk compares its own windows first.  Those that a smaller document of the chunk
    holds are settled and stay behind, so a passage that very many documents share
    leaves a chunk once.
    """

    columns = ["bucket", "strings", "docs", "starts", "doc", "covered"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=1)
        common = np.unpackbits(frequent).astype(bool)
        for ids, text, begin, end, starts in _chunks(batches):
            at, place = _windows(starts, window)
            if not len(at):
                continue
            hashes = word_hashes(text, begin, end)
            owner = ids[place]
            settled = least_owner(hashes, at, owner, window) < owner
            found = _covered(ids, place[settled], (at - starts[place])[settled], window)
            yield found.assign(bucket=found["doc"] % buckets).reindex(columns=columns)
            at, place = at[~settled], place[~settled]
            groups = rolling(hashes, GROUP)
            # the first bit puts frequent groups behind all others
            groups = (groups >> np.uint64(1)) | (common[(groups % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
            least = window_least(groups, window - GROUP + 1)[at]
            edge = _runs(least, place, at - np.arange(len(at)))
            first, count = edge[:-1], np.diff(edge)
            bucket = ((least[first] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            first, count, bucket = first[order], count[order], bucket[order]
            runs = [text[a:b] for a, b in zip(begin[at[first]].tolist(), end[at[first] + count + window - 2].tolist())]
            doc, start = ids[place[first]], (at[first] - starts[place[first]]).astype(np.int32)
            cuts = _runs(bucket)
            parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            packed = {
                "bucket": bucket[cuts[:-1]].astype(np.int64),
                "strings": [squeeze.compress(b"\n".join(runs[a:b])) for a, b in parts],
                "docs": [doc[a:b].tobytes() for a, b in parts],
                "starts": [start[a:b].tobytes() for a, b in parts],
            }
            yield pd.DataFrame(packed, columns=columns)

    return docs.mapInPandas(pack, "bucket long, strings binary, docs binary, starts binary, doc long, covered binary")


def _covered(ids: np.ndarray, place: np.ndarray, start: np.ndarray, window: int) -> pd.DataFrame:
    """Word ranges (first, end) covered by windows, one row per document; the windows are in order."""
    if not len(place):
        return pd.DataFrame({"doc": np.zeros(0, np.int64), "covered": []})
    last = np.append((np.diff(start) > window) | (np.diff(place) != 0), True)
    first = np.append(True, last[:-1])
    ranges = np.stack([start[first], start[last] + window], axis=1).astype(np.int32)
    by_doc = _runs(place[first])
    covered = [ranges[a:b].tobytes() for a, b in zip(by_doc[:-1].tolist(), by_doc[1:].tolist())]
    return pd.DataFrame({"doc": ids[place[first][by_doc[:-1]]], "covered": covered})


def repeated_ranges(packed: DataFrame, window: int) -> DataFrame:
    """Per bucket, the word ranges of windows that a smaller document holds: ``doc`` and ``covered``.

    ``packed`` comes in order of bucket; ranges that were settled before pass through.
    """

    def settle(rows: list) -> Iterator[pd.DataFrame]:
        import zstandard

        expand = zstandard.ZstdDecompressor()
        text = b"\n".join([expand.decompress(row[0]) for row in rows])
        docs = np.concatenate([np.frombuffer(row[1], np.int64) for row in rows])
        offsets = np.concatenate([np.frombuffer(row[2], np.int32) for row in rows]).astype(np.int64)
        word, end = word_places(text)
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        begin = np.concatenate([[0], np.searchsorted(word, breaks), [len(word)]])
        hashes = word_hashes(text, word, end)
        del text
        at, place = _windows(begin, window)
        owner = docs[place]
        later = least_owner(hashes, at, owner, window) < owner
        owner, start = owner[later], (at - begin[place] + offsets[place])[later]
        order = np.lexsort((start, owner))
        ids, place = np.unique(owner[order], return_inverse=True)
        yield _covered(ids, place, start[order], window)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, rows = None, []
        for batch in batches:
            settled = batch["strings"].isna()
            if settled.any():
                yield batch.loc[settled, ["doc", "covered"]].astype({"doc": "int64"})
            for key, *row in batch.loc[~settled, ["bucket", "strings", "docs", "starts"]].itertuples(index=False, name=None):
                if key != bucket and rows:
                    yield from settle(rows)
                    rows = []
                bucket = key
                rows.append(row)
        if rows:
            yield from settle(rows)

    return packed.mapInPandas(run, "doc long, covered binary")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """The texts without the words of windows that a document with a smaller id also holds.

    Returns the id, ``n_words``, ``n_removed`` and ``kept`` (the other words joined by one
    space), one row per input row.  Windows are judged on the input.  Null texts have no
    words; a document with a null id keeps all its words and shields no other.  Rows that share an id count as
    parts of one document: they don't remove each other's words, but what a smaller
    document holds of one of them goes from its place in all.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null and text is not null")
    total = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = max(1, int(total // (6 * CHUNK)))  # a bucket holds some CHUNK windows
    packed = packed_windows(known, frequent_groups(known), window, buckets).repartition("bucket").sortWithinPartitions("bucket")
    ranges = repeated_ranges(packed, window)
    by_doc = ranges.groupBy("doc").agg(F.collect_list("covered").alias("covered"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def clean(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, covered):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for part in parts if parts is not None else ():
                for a, b in np.frombuffer(part, np.int32).reshape(-1, 2).tolist():
                    keep[a:b] = False
            left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = texts.join(by_doc, texts["id"] == by_doc["doc"], "left")
    return joined.select(F.col("id").alias(id_col), clean("text", "covered").alias("clean")).select(id_col, "clean.*")
