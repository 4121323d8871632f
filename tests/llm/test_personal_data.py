"""Personal data against a plain search with the patterns as written.

All names, addresses and numbers are made up for the tests; card and account numbers are
well-known examples or random.
"""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from spantide.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    out = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            ok = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")), "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()
            if ok:
                out.append((m.start(), i, m.end()))
    return sorted(out)


def test_known_kinds_equal_the_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@x", ".", "-", " ", "+", "+1", "(", ")", "12", "7.8.9.10", "255", "256", "4111 1111 1111 1111", "4111111111111111", "é", "_", "%", "00", "\n", "@a.b", "1.2.3.4.5.6.7.8"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        got = [(s, k, e) for s, k, e, _ in personal_data.find_personal_data(text) if k < 4]
        assert got == plain_spans(text), text


def test_checksums_and_context_decide():
    find = lambda text: [(personal_data.KINDS[k].name, text[s:e]) for s, k, e, _ in personal_data.find_personal_data(text)]
    assert find("IBAN: DE89 3704 0044 0532 0130 00 AND MORE") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert find("DE88370400440532013000 GB82WEST12345698765432") == [("iban", "GB82WEST12345698765432")]
    assert find("card 4111 1111 1111 1112") == []
    assert find("please call 030 1234 567 today") == [("local_phone", "030 1234 567")]
    assert find("section 030 1234 567 of it") == []
    assert find("SSN 123-45-6789") == [("social_security", "123-45-6789")] and find("part 123-45-6789") == []
    scores = [personal_data.find_personal_data(t)[0][3] for t in ("server 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1")]
    assert scores == [90, 60, 50]


def test_every_row_has_a_result(spark):
    texts = [(1, "mail é a.b@example.org now"), (1, "mail é a.b@example.org now"), (2, None), (3, ""), (None, "ip 1.2.3.4"), (4, "none here")]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts], "doc_id long, text string, spans string, found int")
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.found]) for r in personal_data.scan_personal_data(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, [("email", 7, 22)])] * 2 + [(2, []), (3, []), (None, [("ip", 3, 10)]), (4, [])], key=str)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted((r.text for r in masked.collect()), key=str) == sorted(["mail é [email] now"] * 2 + [None, "", "ip [ip]", "none here"], key=str)
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0
    named = personal_data.scan_personal_data(docs).select(F.sha2(personal_data.named_spans(F.col("found")), 256)).distinct().collect()
    assert {r[0] for r in named} == {hashlib.sha256(x).hexdigest() for x in (b"", b"email:7:22", b"ip:3:10")}


def test_very_long_runs_take_linear_time():
    began = time.time()
    for run in ("a" * 1_000_000, "1" * 1_000_000, "1." * 1_000_000, "1 " * 1_000_000, "a@" * 1_000_000, "+1(" * 1_000_000, "+1" + "(" * 1_000_000, "A1" * 1_000_000, "0" * 1_000_000 + ".1.1.1"):
        personal_data.find_personal_data(run)
    assert time.time() - began < 60
