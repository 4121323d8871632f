"""Whole headers and licence files against templates, with a plain version beside it."""

import math
import re
from collections import Counter

from spantide.llm import license_scan
from spantide.llm.license_texts import APACHE_HEADER, ISC, MIT, TEMPLATES, TEXTS

BY_NAME = dict(reversed(TEXTS))


def commented(text, sign):
    return "\n".join(f"{sign} {line}".rstrip() for line in text.split("\n"))


def test_headers_and_licence_files_are_compared_as_wholes(spark):
    # Files made up for the test around public licence texts.
    code = "\n\nint main() { return 0; } // all permissions to redistribute\n"
    gpl = "prog - does things\nCopyright (C) 2020 A. Writer\n\n" + BY_NAME["GPL-3.0"]
    rows = {
        "gpl.py": "#!/usr/bin/env python\n" + commented(gpl, "#") + code,
        "gpl2.c": "/*\n" + commented(BY_NAME["GPL-2.0"], " *") + "\n */" + code,
        "lgpl.c": "/* " + BY_NAME["LGPL-3.0"] + " */" + code,
        "agpl.js": commented(BY_NAME["AGPL-3.0"], "//") + code * 2000,
        "apache.html": "<!-- " + APACHE_HEADER + " --><p>text</p>",
        "doc.py": '"""' + ISC + '"""\n' + code,
        "two/LICENSE": "Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n" + BY_NAME["BSD-2-Clause"],
        "two/a/b.c": "int x;",
        "three/LICENSE.txt": "Copyright (c) 2020, A. Writer\n\n" + BY_NAME["BSD-3-Clause"],
        "three/LICENSES.md": "",
        "mit/COPYING": "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + MIT,
        "title/LICENSE": "  GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n" + "The terms of the work follow here in many words.\n\n" * 300,
        "blank.c": " " * 3_000_000 + "\n" * 100_000 + "license",
        "lines.py": "# licence\n" * 200_000 + "x",
    }
    files = spark.createDataFrame([*rows.items(), ("none", None)], "path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(files).collect()}
    assert got == {
        "gpl.py": "GPL-3.0", "gpl2.c": "GPL-2.0", "lgpl.c": "LGPL-3.0", "agpl.js": "AGPL-3.0", "apache.html": "Apache-2.0", "doc.py": "ISC",
        "two/LICENSE": "BSD-2-Clause", "two/a/b.c": "BSD-2-Clause", "three/LICENSE.txt": "BSD-3-Clause", "three/LICENSES.md": "BSD-3-Clause",
        "mit/COPYING": "MIT", "title/LICENSE": "GPL-3.0", "blank.c": None, "lines.py": None, "none": None,
    }


def test_scores_equal_a_plain_version(spark):
    sentences = [f"{start} {text}" for start in ("this file", "rights of the") for _, text in TEMPLATES if "\n" not in text and not re.search(r"\w[.;:?]\s", text)]
    files = spark.createDataFrame([(f"f{i}", s) for i, s in enumerate(sentences)], "path string, text string")
    terms = lambda text: Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower()))
    known = set().union(*(terms(t) for _, t in TEMPLATES))
    seen = Counter(w for s in sentences for w in terms(s) if w in known)
    weight = {w: 1 + math.log((1 + max(seen.values())) / (1 + seen[w])) for w in known}
    norm = lambda v: math.sqrt(sum((n * weight.get(w, 1)) ** 2 for w, n in v.items()))
    want = {}
    for i, s in enumerate(sentences):
        own = terms(s)
        best = max(sum(n * own[w] * weight[w] ** 2 for w, n in t.items()) / norm(t) / norm(own) for t in (terms(text) for _, text in TEMPLATES))
        if best >= 0.5:
            want[f"f{i}"] = round(best, 9)
    got = {r.path: round(r.score, 9) for r in license_scan.license_notices(files, least=0.5).collect()}
    assert got == want and len(want) > 20


def test_every_template_passes_the_hint_and_more_can_be_read(spark, tmp_path):
    assert all(re.search(license_scan.HINT, text) for _, text in TEMPLATES)
    (tmp_path / "Own-1.0.txt").write_text("A licence\nof our own")
    assert license_scan.read_templates(spark, str(tmp_path)) == [("Own-1.0", "A licence\nof our own")]
