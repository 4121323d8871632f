"""The corpus operators against plain-Python versions, on small rows built here.

All texts, URLs, credentials and licence notices are made up for the tests.
"""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spantide.llm import curriculum, language_id, license_scan, packing, quality_rules, secret_scan, simhash, tokens, url_filter, vector_search, window_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    base, passage = prose(1, 300), " ".join(prose(2, 40, 10_000))
    near = [*base]
    near[150] = "changed"
    out = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (None, "no id " + passage), (7, None)]
    out += [(10 + i, " ".join(prose(10 + i, 60)) + "\n" + passage + " " + " ".join(prose(50 + i, 30))) for i in range(12)]
    out += [(40, " ".join(prose(99, 30_000, 3000))), (41, "Ünï çödé 　 x"), (42, "one two"), (42, "one two"), (43, "a b c\na b c\na b c\n%% $"), (44, "x " * 200)]
    return [(i, t, "en", None if i == 5 else f"s{(i or 0) % 4}", 1, "clash") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_url_rules_decide_before_the_model(spark):
    rules = [url_filter.UrlRule("net", "/", False), url_filter.UrlRule("ok.net", "/en/", True)]
    urls = ["http://A.OK.net/en/x?q", "http://ok.net/de/", "http://notok.net/en/", "http://ok.net", None, "", "no scheme", "http://b.org/p#f"]
    pages = spark.createDataFrame([(i % 7, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, html string")
    got = url_filter.filter_urls(pages, rules).collect()
    assert len(got) == 16
    by_url = {r.url: (r.host, r.path, r.rule) for r in got}
    assert by_url == {
        "http://A.OK.net/en/x?q": ("a.ok.net", "/en/x", "ok.net/en/"), "http://ok.net/de/": ("ok.net", "/de/", "net/"), "http://notok.net/en/": ("notok.net", "/en/", "net/"),
        "http://ok.net": ("ok.net", "", None), None: ("", "", None), "": ("", "", None), "no scheme": ("", "", None), "http://b.org/p#f": ("b.org", "/p", None),
    }
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_model_separates_held_out_hosts(spark):
    rng = random.Random(5)
    name = lambda parts: "".join(rng.choice(parts) for _ in range(3))
    good = [(f"http://{name(['library', 'school', 'museum', 'garden'])}{i}.org/a", True) for i in range(150)]
    bad = [(f"http://{name(['casino', 'pills', 'jackpot', 'xxx'])}{i}.org/a", False) for i in range(150)]
    labelled = spark.createDataFrame(good + bad, "url string, accepted boolean")
    pages = spark.createDataFrame([(1, "http://museumlibrary.org/a"), (2, "http://jackpotcasino.org/a")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.filter_urls(pages, [], labelled=labelled).collect()} == {1: "allow", 2: "block"}


def test_url_model_keeps_rare_strings_of_a_large_input(spark):
    usual = spark.range(20_000).select(F.lit("http://example.org/some/usual/page.html").alias("url"), (F.col("id") % 2 == 0).alias("accepted"))
    rare = spark.createDataFrame([("http://zqxj.org", False)] * 2 + [("http://kwvy.org", True)], usual.schema)
    ratio = {r.gram: r.ratio for r in url_filter.fit_chains(usual.union(rare)).collect()}
    assert ratio["zqxj"] < 0 and "kwvy" not in ratio and abs(ratio["usua"]) < 0.01


def test_secrets_by_shape_and_by_tokens(spark):
    digest, noise = "0123456789abcdef" * 2, "xK9fQ2vLz7Rp4TnW8bYc3HjM6sDg"
    texts = {
        1: f'é API_KEY = "abc.def" and token: ab and {digest}', 2: f"AKIA{'Z9' * 8} AKIA99", 3: f"key {noise} end", 4: None, 5: "", 6: "password: token: abcdefgh",
        7: "a_perfectly_ordinary_function_name_2024 and internationalisation 123e4567-e89b-12d3-a456-426614174000",
    }
    source = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("spans", F.lit(1))
    got = {r.doc_id: r for r in secret_scan.scan_secrets(source).collect()}
    assert got[1].spans == "assign:2:20,hex:40:72" and (got[1].n_assign, got[1].n_hex) == (1, 1)
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert got[2].spans == "access:0:20"
    assert got[3].spans == f"random:4:{4 + len(noise)}" and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [got[i].spans for i in (4, 5, 6, 7)] == [""] * 4
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(source).collect()}
    assert clean[3] == "key [removed] end" and clean[4] is None and clean[7] == texts[7]


def test_random_letters_are_secrets_and_names_are_not():
    encode = tokens.encoding(tokens.vocabulary()).encode_ordinary
    # made-up keys without a digit
    for key in ("xKqfQzvLzRpTnWbYcHjMsDg", "qzkvxjwpmtrbdhgfnlcyqk", "QZKVXJWPMTRBDHGFNLCYQK", "qzkvxjwpmt_rbdhgfnlcyqk"):
        assert secret_scan.find_secrets(f"use {key} here", encode) == [(4, 3, 4 + len(key))]
    names = (
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean src/main/java/com/acme/util foo_bar_baz_qux_quux_corge a/b/c/d/e/f/g/h/i/j/k ha-ha-ha-ha-ha-ha-ha"
        " img_2023_01_12_11_22_33_44_final sku-00012345678901234 ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    )
    assert secret_scan.find_secrets(names, encode) == []


def slow_fingerprint(text):
    import xxhash

    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closure(values, linked):
    """Smallest member reachable from each, by brute force."""
    least = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if linked(a, b):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def test_simhash_groups(docs, rows, nothing):
    got = simhash.simhash_groups(docs).collect()
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(str(r[0]) for r in rows)
    prints = [slow_fingerprint(r[1]) for r in rows]
    assert collections.Counter((r.doc_id, r.fp & (1 << 64) - 1) for r in got) == collections.Counter((r[0], p) for r, p in zip(rows, prints))
    top = closure(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    least = {g: min((r[0] for r, t in zip(rows, top) if t == g and r[0] is not None), default=None) for g in set(top)}
    assert {(r.doc_id, r.component_id) for r in got} == {(r[0], least[t]) for r, t in zip(rows, top)}
    kept = simhash.keep_one_per_group(docs)
    assert kept.count() == len(set(top)) and kept.columns == docs.columns
    assert simhash.keep_one_per_group(nothing).count() == 0


@pytest.mark.parametrize("shard", [50, 20_000])
def test_near_links_lose_no_connection(spark, shard):
    rng = random.Random(shard)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(50)})
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.near_links(spark.createDataFrame([(signed(v),) for v in values], "fp long"), shard=shard).collect()
    found = {(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in links}
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    assert closure(values, lambda a, b: (a, b) in found) == closure(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_packing_places_every_token_once(docs, rows, nothing):
    got = packing.pack_documents(docs, packing.Capacity(tokens=64, attention=64 * 64)).toPandas()
    encode = tokens.encoding(tokens.vocabulary()).encode_ordinary
    expected = collections.Counter()
    for row in rows:
        ids, start, piece = [*encode(row[1] or ""), 2], 0, 0
        while start < len(ids):
            size = (len(ids) % 64 or 64) if not start else 64
            expected[(row[0], piece, start, size, zlib.crc32(np.array(ids[start : start + size], "<u4").tobytes()))] += 1
            start, piece = start + size, piece + 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert expected == collections.Counter((None if a != a else int(a), *map(int, b)) for a, *b in got[columns].itertuples(index=False))
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= got["length"].sum() / 64 * 1.05 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_packing_follows_the_training_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "STEP_SEQUENCES", 10)
    rng = random.Random(9)
    rows = [(i, " ".join(prose(i, rng.randrange(1, 40))), rng.random()) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position double")
    got = packing.pack_documents(docs, packing.Capacity(tokens=256), order_col="position").toPandas()
    steps = min(packing.STEPS, got["length"].sum() // 2560)
    got["step"] = (got["doc_id"].map({i: p for i, _, p in rows}) * steps).astype(int)
    assert steps > 10 and got["doc_id"].nunique() == len(rows)
    of_sequence = got.groupby("sequence_id")["step"]
    assert (of_sequence.nunique() == 1).all() and of_sequence.first().is_monotonic_increasing
    assert of_sequence.first().index.tolist() == list(range(len(of_sequence))) and got.groupby("sequence_id")["length"].sum().max() <= 256


def test_packing_uses_the_same_ids_as_the_json_tokenizer():
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    encode = tokens.encoding(tokens.vocabulary()).encode_ordinary
    rng = random.Random(3)
    odd = "ab Z9²½'s\t\n\r\x0b\x1c\x85\xa0 　​́é漢字😀٣%$<|endoftext|>"
    for _ in range(500):
        text = "".join(rng.choice(odd) for _ in range(40))
        assert encode(text) == other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("by", ["residual", "dot"])
def test_plan_respects_every_capacity(by):
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 40) for length in range(1, 101)}
    capacity = packing.Capacity(tokens=100, pieces=5, attention=10_000, weights=(1, 0.2, 0.2), by=by)
    sequences, ranks = collections.defaultdict(list), collections.defaultdict(list)
    for length, first, end, number, sequence, offset in packing.plan_sequences(counts, capacity):
        for rank in range(first, end):
            ranks[length].append(rank)
            sequences[sequence + (rank - first) % number].append((offset + (rank - first) // number * length, length))
    assert all(sorted(ranks[n]) == list(range(c)) for n, c in counts.items())
    for places in sequences.values():
        places.sort()
        assert len(places) <= 5 and sum(n for _, n in places) <= 100 and sum(n * n for _, n in places) <= 10_000
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]


@pytest.mark.parametrize("close", [False, True])
def test_vector_search_equals_brute_force(spark, close):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)) * rng.choice([0.1, 1, 3], (300, 1))
    if close:
        vectors = np.array([1.0] * 8) + rng.normal(size=(300, 8)) * 0.05
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (950, [1.0] * 7 + [None], 1), (1000, [float("nan")] * 8, 1), (1050, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = vector_search.top_products(table, table.where("vec_id % 50 = 0"), group=32, block=4).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected
    assert vector_search.top_products(table.limit(0), table.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["eau", "qu", "ai", "é"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(3, 60)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    labelled = spark.createDataFrame(rows[:120] + [(500, None, "aa"), (501, "the", None), (502, "123", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled)
    odd = [(900, None, "x"), (901, "", "x"), (902, "12 %%", "x"), (903, "Η ταχεία καφετιά αλεπού πηδά πάνω από τον σκύλο", "x"), (904, "THE!! THEING " * 20_000, "aa")]
    docs = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows[120:])
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und"] * 3 + ["aa"] and got[903].rejected
    assert language_id.identify_languages(docs.limit(1), language_id.fit_languages(labelled.limit(0))).first().lang_pred == "und"


def test_unseen_languages_of_the_same_script_are_rejected(spark):
    rng = random.Random(12)
    # made-up languages from syllables; "zz" and random letters are not learned
    parts = {"aa": ["the", "ing", "wh", "er", "on", "at"], "bb": ["sch", "ung", "ein", "heit", "ge", "ver"], "zz": ["szcz", "owa", "nie", "prz", "ego", "ych"], "letters": list("abcdefghijklmnopqrstuvwxyz")}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    known = [(i, text(lang, rng.randrange(1, 120)), lang) for i, lang in enumerate(["aa", "bb"] * 1000)]
    odd = [(1000, "q", "aa"), (1001, "x", "bb")]  # too short to tell
    model = language_id.fit_languages(spark.createDataFrame(known[:1600] + odd, "doc_id long, text string, lang string"))
    assert sum(model.predict(t)[2] for _, t, _ in known[1600:]) <= 2
    assert all(model.predict(text(lang, n))[2] for lang in ("zz", "letters") for n in (20, 40, 80, 300) for _ in range(10))


def test_text_statistics(docs, rows):
    def slow(text):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((r[0], *slow(r[1])) for r in rows)


def test_quality_rules_generalise(spark):
    rng = random.Random(8)
    text = lambda bad: " ".join(w + "%" * (rng.random() < (0.6 if bad else 0.02)) for w in prose(rng.randrange(10**6), 80))
    rows = [(i, text(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i == 1 else int(i % 3 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(400, 600))
    assert got[0].rule and not got[1].rule
    assert all(r.kept for r in quality_rules.judge_quality(docs.limit(5), labels.limit(0)).collect())


def test_licences_and_their_inheritance(spark):
    rows = {
        "a/LICENSE": "Released under the MIT License.", "a/x/y/f.txt": "plain text", "a/z/COPYING": "Licensed under the Apache License, Version 2.0.", "a/z/f.txt": None,
        "a/z/own.txt": "code\n# ALL!! RIGHTS!! RESERVED.!!\nmore", "b/f.txt": "the rights of man and a licence to print money for everybody here", "f.txt": "", "a/x/gpl.c": "Text. This work is licensed under the GNU General Public License, version 3.\nText",
    }
    files = spark.createDataFrame([*rows.items(), (None, "Released under the MIT License.")], "path string, text string").withColumn("license", F.lit(1))
    got = {r.path: (r.license, r.found_in) for r in license_scan.scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x/y/f.txt": ("MIT", "a"), "a/z/COPYING": ("Apache-2.0", "a/z/COPYING"), "a/z/f.txt": ("Apache-2.0", "a/z"),
        "a/z/own.txt": ("proprietary", "a/z/own.txt"), "b/f.txt": (None, None), "f.txt": (None, None), "a/x/gpl.c": ("GPL-3.0", "a/x/gpl.c"), None: (None, None),
    }
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def slow_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_sources, rest = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = {s: rest * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > most * sizes[s] + 1e-9}
        target |= {s: most * sizes[s] for s in over} if over else share
        rest -= sum(most * sizes[s] for s in over)
        open_sources = open_sources - over if over else set()
    return target


def test_curriculum_meets_its_targets(spark, nothing):
    rng = random.Random(6)
    source = lambda i: rng.choice(["a", "a", "a", "b", "c", None, "é", "tiny"]) if i % 50 else "tiny"
    rows = [(i, " ".join(["w"] * rng.randrange(0, 9)), source(i)) for i in range(3000)] + [(None, None, "a"), (5, "w w", "a"), (5, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    got = curriculum.curriculum(docs).withColumnRenamed("doc_id", "id").collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size and r.taken == r.size * len(r.positions) for r in got)
    sizes = collections.Counter()
    for _, text, s in rows:
        sizes[s] += len(words_of(text))
    first_uses = [min(r.positions, default=2) for r in got]
    assert first_uses == sorted(first_uses)
    targets = slow_targets(sizes)
    by_source = {(s, sizes[s]): t for s, t in targets.items()}
    for (_, size), target in by_source.items():
        mine = [r for r in got if r.source_size == size]
        assert all(abs(r.target - target) < 1e-6 for r in mine) and abs(sum(r.taken for r in mine) - target) <= 9
    assert sorted(map(str, got)) == sorted(map(str, curriculum.curriculum(docs.repartition(5)).withColumnRenamed("doc_id", "id").collect()))
    mixed = curriculum.mixed_documents(docs)
    assert mixed.count() == sum(len(r.positions) for r in got) and mixed.columns == docs.columns
    assert curriculum.mixed_documents(nothing).count() == 0


def test_repeated_passages_go(docs, rows, nothing):
    first = {}
    for doc, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - 12) if doc is not None else ():
            window = tuple(words[i : i + 13])
            first[window] = min(doc, first.get(window, doc))
    expected = collections.Counter()
    for doc, text, *_ in rows:
        words = words_of(text)
        keep = [True] * len(words)
        for i in range(len(words) - 12) if doc is not None else ():
            if first[tuple(words[i : i + 13])] < doc:
                keep[i : i + 13] = [False] * 13
        expected[(doc, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))] += 1
    assert collections.Counter(map(tuple, window_dedup.remove_repeated_passages(docs).collect())) == expected
    assert window_dedup.remove_repeated_passages(nothing).count() == 0


def test_token_ids_of_long_white_space():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    ranks = tokens.vocabulary()
    blanks = " " * 12_000
    for text in (f"a{blanks}b c", blanks, f"x{blanks}", "\n\t " * 5000 + "x" + "　" * 10_001 + "é", "x" + "\n" * 20_000 + "\nfoo" + blanks, "ab  c", ""):
        assert tokens.token_ids(text, ranks).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_ten_million_blanks_are_packed(spark):
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.concat(F.lit("a"), F.repeat(F.lit(" "), 10_000_000), F.lit("b")).alias("text"))
    packed = packing.pack_documents(docs).agg(F.sum("length"), F.max("piece")).first()
    assert packed[0] == 10_000_002 and packed[1] == 10_000_002 // 1024


def test_words_are_found_and_hashed_by_their_bytes_alone():
    # Text made up for the test: words around the borders of 8 and 64 bytes, some twice, between mixed white space.
    lengths = [1, 2, 7, 8, 9, 15, 16, 17, 63, 64, 65, 72, 500]
    words = [c * n for n in lengths for c in ("a", "é", "\0")] + ["a" * (n - 1) + "b" for n in lengths] + ["b" + "a" * n for n in lengths]
    rng = random.Random(5)
    mixed = rng.sample(words, len(words)) + words
    text = "".join(rng.choice([" ", "\n", " \t", "\r\n", "\x0b\x0c"]) + w for w in mixed).encode()
    begin, end = window_dedup.word_places(text)
    found = [text[a:b] for a, b in zip(begin, end)]
    assert found == text.split()
    hashes = window_dedup.word_hashes(text, begin, end).tolist()
    assert len(set(zip(found, hashes))) == len(set(hashes)) == len(set(found))
