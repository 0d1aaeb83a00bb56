"""Trained scorers by held-out accuracy; encoders, archives and licences by round trips and hand-made rows."""

import gzip
import math
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from trackspark.llm import archives, language_model, licenses, quality_grades, sentencepiece_codec, toxicity


def _held_out(i, folds):
    return zlib.crc32(b"" if i is None else str(i).encode()) % folds == 0


def test_unigram_scores_are_exact(docs, no_docs):
    lower = lambda t: (t or "").encode().lower().split() + [None]
    rows = docs.collect()
    c = Counter(w for r in rows if not _held_out(r.doc_id, 10) for w in lower(r.text))
    total, distinct = sum(c.values()), len(c)
    got = sorted((tuple(r) for r in language_model.score_language_model(docs).collect()), key=repr)
    want = []
    for r in rows:
        w = lower(r.text)
        base = sum(math.log10((c[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)
        want.append((r.doc_id, _held_out(r.doc_id, 10), len(w), sum(c[x] > 0 for x in w), total, base))
    for g, w in zip(got, sorted(want, key=repr)):
        assert g[:5] == w[:5] and g[5] == pytest.approx(w[5]) and g[6] < 0
    assert language_model.score_language_model(no_docs).count() == 0


def test_model_beats_unigrams_on_held_out_text(spark, sf):
    r = language_model.score_language_model(spark.read.parquet(f"{sf}/documents.parquet")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]


def test_model_holds_every_ngram(spark):
    """Made-up texts; most words and bigrams occur once, and the filter is asked in many runs."""
    texts = [(i, f"a{i} b{i} c{i} the end") for i in range(300)]
    taught = [i for i, _ in texts if not _held_out(i, 10)][:40]
    new = [i for i in range(300, 2000) if _held_out(i, 10)][:80]
    asked = [(n, f"a{i} b{i}") for n, i in zip(new, taught)] + [(n, f"b{i} a{i}") for n, i in zip(new[40:], taught)]
    d = spark.createDataFrame(texts + asked, "doc_id bigint, text string")
    whole, cut = ({r.doc_id: r.score for r in language_model.score_language_model(d, filter_bytes=n).collect()} for n in (1 << 20, 8_000))
    assert sum(whole[x] > whole[y] + 0.5 for x, y in zip(new, new[40:])) >= 38
    assert cut == pytest.approx(whole)


def test_chances_of_next_words_add_up_to_at_most_one():
    rng = np.random.default_rng(1)
    pairs = np.floor(rng.pareto(0.7, (40, 40)) * rng.integers(0, 2, (40, 40))).astype(int).clip(0, 10**6)
    level = lambda n: np.searchsorted(language_model.LEAST, n, side="right") - 1
    words = level(pairs.sum(axis=1).clip(1))
    share, first = 0.9 / language_model.LEAST[words].sum(), np.array([True, False])
    for a in range(40):
        after = [10 ** language_model.log10_chances(words[[a, b]], np.array([0, level(pairs[a, b])]), first, share, 1e-9) for b in range(40)]
        assert 0.4 < sum(x[1] for x in after) <= 1
    assert sum(10 ** language_model.log10_chances(words[[a]], np.array([0]), first[:1], share, 1e-9)[0] for a in range(40)) == pytest.approx(0.9)


def test_toxicity(spark, sf, docs, no_docs):
    d, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.score_toxicity(d, labels).where("held_out").join(labels, "doc_id")
    assert got.where("predicted = toxic").count() >= 0.97 * got.count()
    assert {r.predicted for r in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0}
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_kernel_tolerates_inserted_letters():
    near, far = toxicity.kernel([b"idxiot", b"garden"], [b"idiot"])[:, 0]
    assert toxicity.kernel([b"idiot"], [b"idiot"])[0, 0] == pytest.approx(1)
    assert near > 0.4 > far
    assert toxicity.word_set(b"An i d i o t and i.d.i.o.t") == {b"and", b"idiot"}


def test_quality_grades(spark, sf, docs, no_docs):
    d, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    ratings = labels.select("doc_id", F.col("quality").alias("grade"))
    got = quality_grades.grade_quality(d, ratings).where("held_out").join(labels, "doc_id")
    assert got.where("kept = (quality = 1)").count() >= 0.95 * got.count()
    assert quality_grades.grade_quality(docs, ratings.where("false")).where("kept").count() == docs.count()
    assert quality_grades.grade_quality(no_docs, ratings).count() == 0


def test_grades_are_ordered():
    """Texts made up with more and more signs, rated 0 to 3."""
    texts = [(f"word text{i} " * 20 + "!#" * (12 * (3 - g))).encode() for i in range(60) for g in range(4)]
    model = quality_grades.train(texts, [0, 1, 2, 3] * 60)
    above = model.above(texts)
    assert (above[:, :-1] >= above[:, 1:]).all()
    assert ((above > 0.5).sum(axis=1) == [0, 1, 2, 3] * 60).mean() > 0.9


def test_sentencepiece(docs, no_docs):
    sp = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    got = sentencepiece_codec.encode_documents(docs.withColumn("n_tokens", F.lit("clash")))
    rows = got.collect()
    assert all(r.parity and r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
    assert [r.token_ids for r in rows] == sp.encode([r.text or "" for r in rows])
    assert {(r.doc_id, r.text) for r in sentencepiece_codec.decode_documents(got).collect()} == {(r.doc_id, r.text or "") for r in rows}
    assert sentencepiece_codec.encode_documents(no_docs).count() == 0


def test_sentencepiece_odd_texts():
    texts = ["  a  b   c ", "\n\t x\n", "日本語 🙂", "▁x ▁", "<s> </s> <unk>", "   ", "<0x41>", "\x00a", ""]
    codec = sentencepiece_codec.load(open(sentencepiece_codec.default_model(), "rb").read())
    ids = codec.encode(texts)
    assert ids == codec.library.encode(texts) and codec.decode(ids) == codec.library.decode(ids)


def test_archives(spark):
    http = b"HTTP/1.1 200 OK\r\nX-Archive-Key: %d\r\nContent-Length: %d\r\n\r\n"
    bodies = {5: b"same", 3: b"same", 4: b"", 9: b"", 7: "é\r\n\r\nWARC/1.1 x".encode()}
    rows = [(f"http://x.org/{k} y", "20240229", "text/html", http % (k, len(b)) + b) for k, b in bodies.items()]
    for version in ("1", "2"):
        path = os.path.join(tempfile.mkdtemp(), "arc")
        archives.write_arc(spark.createDataFrame(rows, "url string, date string, mime string, body binary"), path, version)
        got = {r.page_id: tuple(r)[1:] for r in archives.payload_digests(spark, path).collect()}
        first = {3: None, 5: 3, 4: None, 9: 4, 7: None}
        assert got == {k: (len(b), archives.sha1_base32(b), "response" if first[k] is None else "revisit", first[k]) for k, b in bodies.items()}
        kept = archives.payload_digests(spark, path, min_payload=1).where("record_type = 'response'").count()
        assert kept == 4


def test_archives_with_repeated_and_missing_keys(spark):
    rows = [(None if not k else f"http://x.org/{k}", "2024", "text/html", f"HTTP/1.1 200 OK\r\nX-Archive-Key: {k}\r\nContent-Length: {len(b)}\r\n\r\n{b}".encode())
            for k, b in [("3", "same"), ("3", "same"), ("3", "other"), ("5", "same"), ("5", "other"), ("", "same"), ("", "alone")]]
    path = os.path.join(tempfile.mkdtemp(), "arc")
    archives.write_arc(spark.createDataFrame(rows, "url string, date string, mime string, body binary"), path)
    got = sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in archives.payload_digests(spark, path).collect())
    assert got == [("3", 4, "response", "None"), ("3", 4, "response", "None"), ("3", 5, "response", "None"), ("5", 4, "revisit", "3"),
                   ("5", 5, "revisit", "3"), ("None", 4, "revisit", "3"), ("None", 5, "response", "None")]


def test_arc_files_by_hand():
    block = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://a.arc 0.0.0.0 2024 text/plain %d\n%s\nhttp://a.org/ 1.2.3.4 20240101000000 text/html 3\nabc\n" % (len(block), block)
    assert [r["body"] for r in archives.arc_records(archives.unpacked(gzip.compress(arc[:40]) + gzip.compress(arc[40:])))] == [b"abc"]
    with pytest.raises(ValueError):
        list(archives.arc_records(arc.replace(b"html 3", b"html 30")))


def test_joined_arc_files():
    arc = b""
    for version, line in (("1", b"http://a.org/ 1.2.3.4 2024 text/html 1\na\n"), ("2", b"http://b.org/ 1.2.3.4 2024 text/html 200 - - 0 - 1\nb\n")):
        between = b" 200 - - 0 -" if version == "2" else b""
        arc += b"filedesc://a.arc 0.0.0.0 2024 text/plain%s 9\n%s 0 Test\n\n\n" % (between, version.encode()) + line
    assert [(r["url"], r["body"]) for r in archives.arc_records(arc)] == [("http://a.org/", b"a"), ("http://b.org/", b"b")]


def test_arc_files_are_bounded(spark, monkeypatch):
    rows = spark.range(12_000).coalesce(1).selectExpr(
        "if(id = 7, 'filedesc://x', 'http://x.org/') AS url", "'2024' AS date", "'text/html' AS mime", "concat('HTTP/1.1 200 OK\r\nX-Archive-Key: ', id, '\r\n\r\nx') AS body")
    for chunk_bytes, n, files in ((1 << 20, 12_000, 3), (1, 120, 3)):
        monkeypatch.setattr(archives, "CHUNK_BYTES", chunk_bytes)
        path = os.path.join(tempfile.mkdtemp(), "arc")
        archives.write_arc(rows.limit(n), path)
        assert sorted(int(r.key) for r in archives.read_arc(spark, path).collect()) == list(range(n))
        written = [gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-")]
        assert len(written) == files and all(w.startswith(b"filedesc://") and w.count(b"filedesc://") == 1 for w in written)


def test_licenses(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/y.py", "code\nLicensed under CC BY-NC 4.0.\nmore"),
            (4, "LICENSE.txt", "Licensed under the Apache License, Version 2.0."), (5, "z/q.py", None), (6, None, "All rights reserved."),
            (7, "a/b/notes.txt", "the license of the version is not stated under this long line of other words")]
    got = {r.doc_id: (r.own, r.license, r.licensed_by) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, path string, text string")).collect()}
    assert got == {1: ("MIT", "MIT", None), 2: (None, "MIT", "a"), 3: ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None), 4: ("Apache-2.0", "Apache-2.0", None),
                   5: (None, "Apache-2.0", ""), 6: ("LicenseRef-reserved", "LicenseRef-reserved", None), 7: (None, "MIT", "a")}


def test_texts_are_scored_in_small_blocks():
    blocks = list(language_model._blocks(iter([b"one two three four"] * 30), 50))
    assert [len(sizes) for sizes, _, _ in blocks] == [10, 10, 10] and all(len(words) == 50 for _, words, _ in blocks)
    assert language_model.SCORED_TOKENS < language_model.TOKENS
