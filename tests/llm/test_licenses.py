"""Licence scans on standard licence texts, against a plain cosine, and on odd rows."""

import math
import re
from collections import Counter

import pytest

from trackspark.llm import licenses

SCHEMA = "doc_id bigint, path string, text string"
TEXTS = licenses.block_templates(licenses.TEXTS)


def _scan(spark, rows):
    return licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()


def _comment(text, mark):
    return "\n".join(f"{mark} {line}" for line in text.splitlines())


def test_standard_texts_are_recognised(spark):
    """Every full text as a licence file with a made-up owner, every header as a comment above code."""
    full = {k: t for (k, header), t in TEXTS.items() if not header}
    heads = {k: t for (k, header), t in TEXTS.items() if header} | {k: full[k] for k in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    rows = [(i, f"{k}/COPYING", "Copyright (c) 2021 The Example Authors\n\n" + t) for i, (k, t) in enumerate(full.items())]
    rows += [(100 + i, f"{k}/src/a.py", _comment(t, "#") + "\n\nimport os\n\nprint(os.name)\n") for i, (k, t) in enumerate(heads.items())]
    rows += [(200 + i, f"{k}/src/a.c", f"/*\n{_comment(t, ' *')}\n */\nint main(void) {{ return 0; }}\n") for i, (k, t) in enumerate(heads.items())]
    rows += [(300 + i, f"{k}/src/b.py", "print(1)") for i, k in enumerate(full)]
    got = _scan(spark, rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.license == r.path.split("/")[0], r
        assert (r.own is None) == (r.doc_id >= 300)


def test_titles_tags_and_plain_text(spark):
    rows = [(1, "a/x.py", "MIT License"), (2, "b/x.py", "# SPDX-License-Identifier: MPL-2.0\nimport os"),
            (3, "c/x.py", "The owner of the pub got a new license from the council, and permission to open the garden to the public."),
            (4, "d/LICENSE", "See the license of the main program.")]
    assert {r.doc_id: r.own for r in _scan(spark, rows)} == {1: "MIT", 2: "MPL-2.0", 3: None, 4: None}


def test_similarity_is_the_cosine(spark):
    terms = lambda t: Counter(x for x in re.split("[^a-z0-9]+", t.lower()) if x)
    seen = Counter(x for t in TEXTS.values() for x in terms(t))
    weigh = lambda t: {x: n * (math.log((1 + len(TEXTS)) / (1 + seen[x])) + 1) for x, n in terms(t).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    text = TEXTS["MIT", 0].replace("Software", "Programme").replace("\n\n", "\n")
    a = weigh(text)
    best = max((sum(a.get(x, 0) * w for x, w in b.items()) / length(a) / length(b), k[0]) for k, b in ((k, weigh(t)) for k, t in TEXTS.items()))
    got = _scan(spark, [(1, "x.py", text)])[0]
    assert best[0] < 0.99 and (got.own, got.similarity) == (best[1], pytest.approx(best[0]))


def test_odd_rows(spark):
    """Missing and repeated ids, repeated rows, a very long text, other columns, and no rows."""
    rows = [(None, "a/LICENSE", "MIT License"), (None, "b/LICENSE", "All rights reserved."), (None, None, None), (7, "a/x", ""), (7, "b/x", "y"),
            (8, "c/LICENSE", "word " * 300_000 + "\nMIT License"), (9, "a/x", "z"), (9, "a/x", "z")]
    got = sorted(((r.doc_id or 0, r.path or "", r.license) for r in _scan(spark, rows)), key=repr)
    assert got == sorted([(0, "a/LICENSE", "MIT"), (0, "b/LICENSE", "LicenseRef-reserved"), (0, "", None), (7, "a/x", "MIT"),
                          (7, "b/x", "LicenseRef-reserved"), (8, "c/LICENSE", "MIT"), (9, "a/x", "MIT"), (9, "a/x", "MIT")], key=repr)
    clash = spark.createDataFrame([(1, "a/x", "MIT License", "p", "q", "r")], SCHEMA + ", own string, file string, part string")
    assert [r.own for r in licenses.scan_licenses(clash).collect()] == ["MIT"]
    assert licenses.scan_licenses(clash.where("false")).count() == 0
