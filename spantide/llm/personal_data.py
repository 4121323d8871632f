"""Find personal data in texts: patterns propose spans, checksums confirm them, context decides.

Every kind has a score from 0 to 100 for a span that passes its check.  Words that name the
kind nearby raise the score, words that speak of other numbers lower it.  Addresses, card
numbers and international phone numbers score enough on their own; numbers that could be
anything need a word that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm.common import send_small_batches

SPANS = "array<struct<kind:string,start:int,end:int,score:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.int32())]))

#: What a span needs to be reported, and what a word nearby adds or takes away.
LEAST, SUPPORT, DOUBT = 50, 30, 10
#: Context is looked for in this many characters before and after a span.
BEFORE, AFTER = 40, 20
DOUBTFUL = re.compile(r"\b(?:version|order|invoice|isbn|serial|ticket|bestellung|rechnung|commande|facture|pedido|factura)\b", re.I)

#: Length of an IBAN by country (ISO 13616), for countries of Europe.
IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22,
    "GI": 23, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18,
    "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
}

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _digits(value: str) -> str:
    return "".join(c for c in value if c in "0123456789")


def passes_luhn(value: str) -> bool:
    digits = [int(c) for c in reversed(_digits(value))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def passes_mod97(value: str) -> bool:
    """Whether the check digits of an IBAN without blanks are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each @ is looked at once, however long the text around it."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of the right length for their country, written with or without blanks."""
    for head in re.finditer(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])", text):
        length = IBAN_LENGTHS.get(head[0][:2])
        whole = length and re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])").match(text, head.start())
        if whole and passes_mod97(whole[0].replace(" ", "")):
            yield whole.span()


def matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Finds the matches of a pattern that pass a check; one that fails is not tried in parts."""
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if valid(m[0]))


@dataclass(frozen=True)
class Kind:
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: int
    support: re.Pattern


def _kind(name: str, find: Callable[[str], Iterator[tuple[int, int]]], score: int, support: str) -> Kind:
    return Kind(name, find, score, re.compile(rf"\b(?:{support})\b", re.I))


PHONE_WORDS = r"tel|phone|telephone|mobile|cell|call|fax|telefon|handy|anruf|téléphone|portable|teléfono|móvil"
#: In the order in which spans of one start are reported.
KINDS = (
    _kind("email", emails, 90, "e-?mail|contact|mailto"),
    _kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m.split("."))), 60, "ip|address|host|server|login|client|adresse|dirección"),
    _kind("card", matches(r"[0-9]++(?:[ -][0-9]++)*+", lambda m: 12 <= len(_digits(m)) <= 19 and passes_luhn(m)), 80, "card|credit|visa|mastercard|karte|kreditkarte|carte|tarjeta"),
    _kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15), 70, PHONE_WORDS),
    _kind("iban", ibans, 90, "iban|account|konto|compte|cuenta"),
    # numbers that could be anything: they need a word of support
    _kind("local_phone", matches(r"(?<![\w+.-])\(?0?[1-9][0-9]{1,4}\)?[ ./-][0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-])", lambda m: 7 <= len(_digits(m)) <= 12), 30, PHONE_WORDS),
    _kind("social_security", matches(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])", lambda m: True), 40, r"ssn|social security(?: number)?"),
)
KNOWN = ("email", "ip", "card", "phone")


def score_of(kind: Kind, text: str, start: int, end: int) -> int:
    around = ((max(0, start - BEFORE), start), (end, end + AFTER))
    score = kind.score
    if any(kind.support.search(text, a, b) for a, b in around):
        score += SUPPORT
    elif any(DOUBTFUL.search(text, a, b) for a, b in around):
        score -= DOUBT
    return min(score, 100)


def find_personal_data(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind's index, end, score) of every span, in order; ends are exclusive.

    A span of a kind that isn't ``KNOWN`` is left out if a known one covers part of it, unless it
    covers the known one whole.
    """
    found: list[tuple[int, int, int, int]] = []
    for index, kind in enumerate(KINDS):
        others = found if index >= len(KNOWN) else []
        for start, end in kind.find(text):
            if any(s < end and start < e and not (start <= s and e <= end) for s, _, e, _ in others):
                continue
            if (score := score_of(kind, text, start, end)) >= LEAST:
                found.append((start, index, end, score))
    return sorted(found)


def personal_data(text: Column) -> Column:
    """The spans of a text, as an array of kind, start, end (in code points, exclusive) and score."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [find_personal_data(text or "") for text in texts.to_pylist()]
        return pa.array([[(KINDS[kind].name, start, end, score) for start, kind, end, score in spans] for spans in found], ARROW_SPANS)

    return scan(text)


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``found``, the spans of the whole text in order, of every row.

    A null or empty text has none.  Repeated rows and ids are scanned one by one.
    """
    send_small_batches(docs.sparkSession)
    return docs.select(F.col(id_col), personal_data(F.col(text_col)).alias("found"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", least: int = LEAST) -> DataFrame:
    """The documents with each span that scores ``least`` or more replaced by its kind in brackets.

    Of overlapping spans, the first one's name stands for all.  Other columns and texts stay.
    """
    send_small_batches(docs.sparkSession)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, kind, end, score in find_personal_data(text or ""):
            if score >= least:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].name}]"]
                at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(map(masked, texts.to_pylist()), pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))


def named_spans(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
