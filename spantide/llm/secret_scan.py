"""Find credentials in texts: known shapes, and strings that a tokenizer cannot compress.

Words and identifiers take few tokens for their length because a vocabulary knows their
parts; a random string takes nearly one token for every character or two.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm import tokens

#: Known shapes, in the order in which they are reported at one position.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings that may be random: long runs without a break.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests (MD5, SHA-1, SHA-2), UUIDs and numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+)\Z"
)
#: What stands between the parts of a name, and the words in such a part.
BREAK, WORD = re.compile(r"[+/_=-]+"), re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Runs of the alphabet, as in tables of characters, are no secret.
ALPHABET = "abcdefghijklmnopqrstuvwxyz" * 2
#: A name with fewer letters in its words is made of numbers, and too short to judge by them.
LEAST_LETTERS = 12
#: Random strings reach about 1.3 (base 64) to 1.9 (hex) characters a token, long words 2.1 and more.
CHARS_PER_TOKEN = 2.0

RESULT = "n_assign long, n_access long, n_hex long, spans string, base_sha256 string"


def _words(value: str) -> list[str] | None:
    """The words of a name built from words and numbers; None if shorter parts are mixed in."""
    words = [w for part in BREAK.split(value) if len(part) > 2 for w in WORD.findall(part)]
    return words if all(len(w) > 2 for w in words) else None


def is_random(value: str, encode, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a long string takes too many tokens for its length.

    Numbers and breaks take many tokens in names too, so a name is judged by its words.
    """
    if KNOWN.match(value):
        return False
    words = _words(value)
    if words is None:
        return len(value) < chars_per_token * len(encode(value))
    letters = sum(map(len, words))
    return letters >= LEAST_LETTERS and letters <= chars_per_token * sum(1 if w.lower() in ALPHABET else len(encode(w)) for w in words)


def find_secrets(text: str, encode, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind's index, end) of every finding, in order; ends are exclusive."""
    lower = text.lower()
    found = []
    if any(key in lower for key in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if any(start < m.end() and m.start() < end for start, _, end in found):
            continue
        if is_random(m[0], encode, chars_per_token):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _named(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secret_findings(text: Column, ranks: bytes, chars_per_token: float = CHARS_PER_TOKEN) -> Column:
    """Struct of counts, ``spans`` (kind:start:end in code points) and the digest of the spans of known shape."""

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        encode = tokens.encoding(ranks).encode_ordinary
        rows = []
        for value in texts:
            found = find_secrets(value or "", encode, chars_per_token)
            known = [x for x in found if x[1] < 3]
            kinds = [x[1] for x in known]
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), _named(found), hashlib.sha256(_named(known).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "spans", "base_sha256"])

    return scan(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per document: the id, counts of known shapes, every span and the known shapes' digest.

    A null text counts as empty: no finding, and the digest of nothing.  Repeated rows
    and ids are scanned one by one.
    """
    found = secret_findings(F.col(text_col), tokens.vocabulary(vocabulary)).alias("found")
    return docs.select(F.col(id_col), found).select(id_col, "found.*")


def redacted(text: Column, mask: str = "[removed]", vocabulary: str | None = None) -> Column:
    """The text with every finding replaced by ``mask``; other texts stay as they are."""
    ranks = tokens.vocabulary(vocabulary)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        encode = tokens.encoding(ranks).encode_ordinary

        def clean(value):
            if not value or not (found := find_secrets(value, encode)):
                return value
            parts, at = [], 0
            for start, _, end in found:
                if start >= at:
                    parts += [value[at:start], mask]
                at = max(at, end)
            return "".join([*parts, value[at:]])

        return texts.map(clean)

    return redact(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[removed]", vocabulary: str | None = None) -> DataFrame:
    """The documents with every finding in their texts replaced by ``mask``."""
    return docs.withColumn(text_col, redacted(F.col(text_col), mask, vocabulary))
