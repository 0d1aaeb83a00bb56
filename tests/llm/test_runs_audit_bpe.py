"""Periodic runs, the filter audit and byte-pair encoding against plain versions of each."""

import os
from itertools import permutations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackspark.llm import bpe_codec, filter_audit, jobs, periodic_runs

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")


def plain_runs(c, least, copies):
    found = []
    for q in range(1, len(c) // copies + 1):
        i = 0
        while i + q < len(c):
            j = i
            while j + q < len(c) and c[j] == c[j + q]:
                j += 1
            n = j - i + q
            if j > i and n >= max(least, copies * q) and all(c[i:i + n - p] != c[i + p:i + n] for p in range(1, q)):
                found.append([i, n, q])
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 7)), max_size=5), st.sampled_from([(6, 4), (2, 2), (9, 3)]))
@example([([0, 1, 0], 1), ([0, 1], 5), ([2], 8)], (6, 4))
def test_runs_equal_plain_search(parts, limits):
    c = [x for part, times in parts for x in part * times]
    assert periodic_runs.runs(np.array(c, np.int64), *limits).tolist() == plain_runs(c, *limits)


def test_runs_of_odd_documents(docs, no_docs):
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(20, "Say " + "ha hi " * 30_000 + "x y")], "doc_id bigint, text string"))
    rows = {r.doc_id: r for r in periodic_runs.find_runs(more).collect()}
    assert rows[20].collapsed == "Say ha hi x y" and [tuple(r) for r in rows[20].runs] == [(1, 60_000, 2)]
    assert rows[2].runs == rows[3].runs == rows[4].runs == [] and rows[2].collapsed == rows[4].collapsed == ""
    assert rows[7].collapsed == "one two" and periodic_runs.find_runs(docs).count() == docs.count()
    assert periodic_runs.find_runs(no_docs).count() == 0
    summary = {r.doc_id: r for r in jobs.summarize_runs(more).collect()}
    assert tuple(summary[20])[1:6] == (1, 1, 60_000, 2, 30_000_000) and tuple(summary[2])[1:6] == (0, None, None, None, None)


@pytest.fixture(scope="module", params=TOKENIZERS)
def codecs(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as f:
        file = f.read()
    return bpe_codec.Codec(file), Tokenizer.from_str(file)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("aabcdest'ST 1.,\n"), st.characters(exclude_categories=["Cs"])), max_size=60))
@example(text="<|endoftext|>x <|startoftext|>it's<|ENDOFTEXT|>")
@example(text="İΣ éé\u0085 b\x1cc " + "ab" * 3000 + "a" * 3000)
def test_ids_equal_the_library(codecs, text):
    mine, library = codecs
    ids = library.encode(text, add_special_tokens=False).ids
    packed = mine.encode(text.encode())
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert mine.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_odd_documents(docs, no_docs):
    coded = bpe_codec.decode_bpe(bpe_codec.encode_bpe(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[1])),
                                 os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[1]))
    key = lambda rows: sorted((r.doc_id or 0, r.text or "") for r in rows)
    assert key(coded.collect()) == key(docs.collect())
    assert bpe_codec.decode_bpe(bpe_codec.encode_bpe(no_docs)).count() == 0
    nothing = docs.sparkSession.createDataFrame([(1, None)], "doc_id bigint, token_ids binary")
    assert bpe_codec.decode_bpe(nothing).first().text == ""


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe_codec.Codec('{"model": {"type": "Unigram"}, "added_tokens": []}')


def plain_audit(docs, labels):
    """Applies the filters one after the other, for every order."""
    least, out = {}, {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    def fails(i, text):
        words = (text or "").encode().split()
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text or "") > 10 * len(text or ""),
                 any(c in "#$%&*|" for c in text or ""), text_first(i, text or ""))
        return {f for f, t in zip("ABCDE", tests) if t}
    text_first = lambda i, text: text in least and (i is None or i > least[text])
    rows = [(lang or "", fails(i, text), labels.get(i, (0, 0))) for i, text, lang in docs]
    for part in {r[0] for r in rows}:
        value = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                hit = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                value[f] += len(hit)
                out[part, "".join(order), step] = [len(left), len(hit), sum(f in r[1] for r in gone), sum(r[1] == {f} and r[0] == part for r in rows),
                                                   sum(r[2][0] for r in hit), sum(r[2][1] for r in hit), f]
                gone += hit
        for (p, order, step), v in out.items():
            if p == part:
                v[6] = value[v[6]]
    return out


def test_audit_equals_filtering_in_every_order(spark, docs, no_docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(30, "SHOUT"), (31, "SHOUT"), (31, "SHOUT"), (None, "SHOUT"), (None, None), (32, "fine " * 99 + "$")]
    rows = [(i, t, (None, "de", "")[k % 3]) for k, (i, t) in enumerate(rows)]
    labels = {1: (1, 0), 6: (1, 1), 31: (0, 1), 32: (1, 0)}
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("part", F.lit("clash")).withColumn("good", F.lit(1))
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_text_filters(table, known)
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found.collect()}
    assert got == plain_audit(rows, labels) and len(got) == 2 * 600
    assert filter_audit.audit_text_filters(no_docs, known).count() == 0
