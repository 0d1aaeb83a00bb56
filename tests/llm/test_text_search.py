"""Decontamination, near duplicates, rules and URL rules against brute force."""

import re
from collections import Counter

import numpy as np
import xxhash

from trackspark.llm import decontamination, quality_rules, simhash, url_rules
from trackspark.llm import text as text_module
from trackspark.llm.components import components

LOWER = str.maketrans(text_module.UPPER, text_module.LOWER)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = ("ab " * 50 + "x" * 500 + " CaT cat\n dog ").encode() * 20
    whole = text_module.word_hashes(text)
    monkeypatch.setattr(text_module, "HASH_BYTES", 64)
    assert (text_module.word_hashes(text) == whole).all()
    assert len(whole) == len(text.split()) and len(set(whole.tolist())) == len(set(text.lower().split()))


def test_benchmark_hits(spark, docs, no_docs):
    b = spark.createDataFrame([(1, "W3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14"), (2, "cat, SAT"), (3, None), (4, ""), (5, "one"),
                               (2, "cat, SAT"), (6, "word0 und0 word1 und1 word2 und2 word3 und3 word4 und4 nowhere")], "item_id bigint, text string")
    words = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) if w]
    windows = {}
    for r in b.collect():
        w = words(r.text)
        for i in range(max(0, len(w) - 9) or bool(w)):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(r.item_id))
    want = {}
    for r in docs.collect():
        w, hit, items = words(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want[r.doc_id] = (len(w), len(hit), sorted(items), bool(hit))
    got = {r[0]: tuple(r)[1:] for r in decontamination.benchmark_hits(docs, b).collect()}
    assert got == want and any(v[1] for v in want.values())
    assert decontamination.benchmark_hits(no_docs, b).count() == 0
    assert not any(r.contaminated for r in decontamination.benchmark_hits(docs, b.where("false")).collect())


def _fingerprint(text):
    w = (text or "").translate(LOWER).encode().split()
    grams = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    ones = Counter(b for g in grams for b in range(64) if xxhash.xxh64_intdigest(g, 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(grams))


def test_near_duplicates(docs, no_docs):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in docs.collect()]
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    first = lambda f: min((i for i, g in rows if i is not None and g in group[f]), default=None)
    assert _rows(simhash.near_duplicates(docs)) == sorted(((i, f"{f:016x}", first(f)) for i, f in rows), key=repr)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_of_large_groups(spark, monkeypatch):
    """Fingerprints made up around a few centres, with buckets cut into many parts."""
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 4, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (800, 2)).astype(np.uint64)
    fp = np.unique(centre[rng.integers(0, 4, 800)] ^ flips[:, 0] ^ flips[:, 1])
    monkeypatch.setattr(simhash, "PART", 50)
    df = spark.createDataFrame([(int(x),) for x in fp.view(np.int64)], "fp bigint")
    root = {r.node: r.root for r in components(simhash.fingerprint_links(df)).collect()}
    signed = fp.view(np.int64)
    label = np.arange(len(fp))
    near = np.bitwise_count(fp[:, None] ^ fp[None, :]) <= 4
    while not np.array_equal(new := np.where(near, label[None, :], len(fp)).min(axis=1), label):
        label = new
    groups = {}
    for x, k in zip(signed.tolist(), label.tolist()):
        groups.setdefault(k, set()).add(root.get(x, x))
    assert all(len(g) == 1 for g in groups.values()) and len({*map(min, groups.values())}) == len(groups)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 100), (200, 201)], "a bigint, b bigint"))
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}


def test_text_counts(docs, no_docs):
    want = []
    for r in docs.collect():
        t = r.text or ""
        w = t.encode().split() and [x for x in re.split(r"[\x20\x09-\x0D]+", t) if x]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in t.split("\n") if x.strip(" \t\n\v\f\r")]
        want.append((r.doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(again)))
    got = quality_rules.text_counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _rows(got) == sorted(want, key=repr)
    assert quality_rules.text_counts(no_docs).count() == 0


def test_rules_reject_few_good_documents(spark, sf):
    d, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality_rules.apply_quality_rules(d, labels, risk=0.05).where("NOT base_failed").join(labels.where("quality = 1"), "doc_id")
    assert kept.where("NOT kept").count() <= 0.05 * kept.count()
    assert quality_rules.apply_quality_rules(d, labels.where("false")).where("NOT base_failed AND NOT kept").count() == 0


def test_a_rule_that_hits_good_documents_leaves_the_others_in_force(spark):
    """Made-up texts of very long words; the poor ones, every 10th, are full of signs."""
    word = lambda i: f"concat(sha2(concat(id, '-{i}'), 256), if(id % 10 = 0, repeat('#', 20), ''))"
    d = spark.range(3000).selectExpr("id AS doc_id", f"concat_ws(' ', {', '.join(map(word, range(12)))}) AS text", "'xx' AS lang")
    got = quality_rules.apply_quality_rules(d, d.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality"))
    assert got.where("kept = (doc_id % 10 > 0)").count() == 3000


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/x?q#f", "https://example.com/de/", "https://example.com/en/", "x://org/fr/", "x://forg/fr/", "no url", None,
            "http://b.net", "http://example.net/en/deep/er", "http://x.example.net/fr", "", "http://:80/", "http://b.net/", "http://b.net/"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("example.net", "/en/deep", "block"), ("net", "/", "block")]
    want = []
    for i, u in enumerate(urls):
        rest = u.split("://", 1)[1] if u and "://" in u else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((i, host, path, *max(fits, default=(0, None, "allow"))[1:]))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    r = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert _rows(url_rules.match_url_rules(pages, r)) == sorted(want, key=repr)
    assert {x.verdict for x in url_rules.match_url_rules(pages, r.where("false"), "block").collect()} == {"block"}
    assert url_rules.match_url_rules(pages.where("false"), r).count() == 0


def test_benchmark_hits_without_ids(spark):
    """Made-up texts: rows without id keep their own verdict, and items without id still count."""
    passage = " ".join(f"p{i}" for i in range(12))
    rows = spark.createDataFrame([(None, f"so {passage}"), (None, "clean text"), (1, passage), (1, "clean text")], "doc_id bigint, text string")
    b = spark.createDataFrame([(None, passage)], "item_id bigint, text string")
    got = _rows(decontamination.benchmark_hits(rows, b))
    assert got == sorted([(None, 13, 12, [], True), (None, 2, 0, [], False), (1, 12, 12, [], True), (1, 2, 0, [], False)], key=repr)
