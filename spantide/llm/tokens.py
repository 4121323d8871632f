"""Byte-level BPE tokenizers, read on the driver and rebuilt once per Python worker."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The pattern steps back through a run of white space, which fails on very long ones.
LONG_BLANKS = re.compile("[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def vocabulary(path: str | None = None) -> bytes:
    """A rank file's content (under 1 MB); the path defaults to one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """The ids of any text, however long its runs of white space.

    The pattern takes such a run as one piece, but for the last character before a word;
    that piece is merged on its own and the text between such runs as usual.
    """
    encode = encoding(ranks).encode_to_numpy
    parts, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        stop = run.end() - (run.end() < len(text))
        whole = encoding(ranks, r"[\s\S]+").encode_to_numpy
        parts += [encode(text[at : run.start()], disallowed_special=()), whole(text[run.start() : stop], disallowed_special=())]
        at = stop
    last = encode(text[at:], disallowed_special=())
    return np.concatenate([*parts, last]) if parts else last
