"""Toxic text found by a support vector machine over a gapped subsequence kernel.

The kernel compares two words by the three-letter subsequences they share, each weighted by
``DECAY`` to the power of the stretch it spans, so letters put in, left out or changed lower the
similarity but do not break it. The machine is linear over Nyström features: similarities to a few
hundred landmark words. As kernel and machine are both linear in subsequence weights, the trained
machine folds into one weight per subsequence, and scoring a word costs a table lookup per
subsequence. A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text import filter_texts, is_fold, labelled_texts, text_bytes
from trackspark.sources.workers import ship_package

DECAY, SPAN = 0.6, 7
#: Symbols a letter is read as: a-z, digits and signs that stand for letters, other scripts' bytes.
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = np.arange(1, 27)
for sign, letter in zip(b"013457@$", b"oieastas"):
    SYMBOL[sign] = letter - 96
SYMBOL[128:] = 27 + np.arange(128) % 5
SIZE = 32**3
#: A longer word is read in overlapping pieces of this length.
PIECE = 40
#: Letters whose subsequences are worked out at a time.
LETTERS = 200_000
#: Labelled documents the machine learns from at most: toxic ones, and others.
MAX_TOXIC, MAX_CLEAN = 2000, 4000
#: Toxic texts that must share a part of a word before it counts.
LEAST_TEXTS = 3

_SPELLED = re.compile(rb"(?<!\S)(?:[a-z][\s.\-_*]){3,}[a-z](?!\S)")
_NO_LETTER = bytes(b for b in range(128) if not SYMBOL[b])


def word_set(text: bytes) -> set[bytes]:
    """The distinct words of a text without signs; words spelled out letter by letter are joined."""
    text = _SPELLED.sub(lambda m: re.sub(rb"\s", b"", m[0]), text.lower())
    found = {w.translate(None, _NO_LETTER) for w in set(text.split())}
    for w in [w for w in found if len(w) > PIECE]:
        found.remove(w)
        found.update(w[i:i + PIECE] for i in range(0, len(w) - PIECE // 2, PIECE // 2))
    return {w for w in found if len(w) > 2}


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight of each distinct subsequence; each word has norm 1."""
    raw = np.frombuffer(b"  ".join(words), np.uint8)
    at = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])[:len(raw)]
    sym = SYMBOL[raw]
    keys, weights = [], []
    for b in range(2, SPAN):
        if len(raw) <= b:
            break
        same = np.flatnonzero((at[:-b] == at[b:]) & (sym[:-b] > 0) & (sym[b:] > 0))
        ends = at[same].astype(np.int64) * SIZE + sym[same] * 1024 + sym[same + b]
        for a in range(1, b):
            keys.append(ends + sym[same + a] * 32)
            weights.append(np.full(len(same), DECAY ** (b + 1)))
    key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    order = np.argsort(key)
    key, w = key[order], np.concatenate([np.zeros(0), *weights])[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, w = key[first], np.add.reduceat(w, first) if len(first) else w
    row = key // SIZE
    norm = np.sqrt(np.bincount(row, w * w, len(words)))
    return row, key % SIZE, w / norm[row]


def _chunks(words: list[bytes]) -> Iterator[list[bytes]]:
    step = max(1, LETTERS // PIECE)
    return (words[i:i + step] for i in range(0, len(words), step))


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity, 0 to 1, of each word to each landmark."""
    row, sub, w = subsequences(landmarks)
    mark = np.zeros((len(landmarks), SIZE), np.float32)
    mark[row, sub] = w
    out = []
    for part in _chunks(words):
        row, sub, w = subsequences(part)
        out.append(np.stack([np.bincount(row, w * m[sub], len(part)) for m in mark], axis=1))
    return np.concatenate(out)


@dataclass
class ToxicityModel:
    """One weight per subsequence, an offset, and the map from margins to probabilities."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, words: list[bytes]) -> np.ndarray:
        out = [np.zeros(0)]
        for part in _chunks(words):
            row, sub, w = subsequences(part)
            out.append(np.bincount(row, w * self.weights[sub], len(part)) + self.offset)
        return np.concatenate(out)

    def worst(self, texts: list[set[bytes]]) -> np.ndarray:
        """The largest margin of each word set; an empty one lies below every word without letters in common."""
        code: dict[bytes, int] = {}
        ids = [[code.setdefault(w, len(code)) for w in t] for t in texts]
        margin = self.margins(list(code))
        return np.array([margin[i].max() if i else self.offset - 1 for i in ids])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        worst = self.worst([word_set(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _pieces(word: bytes) -> set[bytes]:
    w = b"^" + word + b"$"
    return {w[i:i + 4] for i in range(max(1, len(w) - 3))}


def _without_copies(texts: list[set[bytes]]) -> list[set[bytes]]:
    """Leaves out texts whose smallest long words, by hash, are those of an earlier one: near
    copies would make their chance words look telling."""
    first = {}
    for t in texts:
        key = tuple(sorted((zlib.crc32(w), w) for w in t if len(w) > 5)[:2])
        first.setdefault(key or len(first), t)
    return list(first.values())


def _chance(least: int, n: int, share: float) -> float:
    """The chance that ``least`` or more of ``n`` texts are toxic, if each is with chance ``share``."""
    return sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(least, n + 1))


def _witnesses(toxic: list[set[bytes]], clean: list[set[bytes]]) -> Counter:
    """Words that make a labelled sentence toxic: those with a part that toxic texts share and
    others hardly have, with the number of toxic texts they occur in.

    A part must be in ``LEAST_TEXTS`` toxic texts or more, at 50 times the rate of others, and this must
    be no chance find among all parts tested. More labels therefore never make a part less telling.
    """
    toxic, clean = _without_copies(toxic), _without_copies(clean)
    count = lambda texts: Counter(p for t in texts for p in {p for w in t for p in _pieces(w)})
    bad, good = count(toxic), count(clean)
    often = {p: n for p, n in bad.items() if n >= LEAST_TEXTS and n / len(toxic) > 50 * good[p] / max(1, len(clean))}
    share = len(toxic) / max(1, len(toxic) + len(clean))
    telling = {p for p, n in often.items() if _chance(n, n + good[p], share) * len(bad) < 0.05}
    return Counter(w for t in toxic for w in t if not telling.isdisjoint(_pieces(w)))


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(50):
        a, c = x[active], weight[active, None]
        w = np.linalg.solve(a.T @ (a * c) + ridge * np.eye(x.shape[1]), a.T @ (weight * y)[active])
        now = y * (x @ w) < 1
        if np.array_equal(now, active):
            break
        active = now
    return w


def _logistic(s: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    x, w = np.stack([s, np.ones_like(s)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def train(texts: list[bytes], toxic: list[int], landmarks: int = 256, seed: int = 7) -> ToxicityModel:
    """Learns from labelled texts (documents or single sentences).

    Toxic texts teach by their telling words only, others by a sample of all their words. Without
    a toxic text or a telling word every text scores 0.
    """
    words = [word_set(t) for t in texts]
    bad, good = ([w for w, y in zip(words, toxic) if y == k] for k in (1, 0))
    found = _witnesses(bad, good) if bad else Counter()
    if not found:
        return ToxicityModel(np.zeros(SIZE), 0.0, 0.0, -30.0)
    rng = np.random.default_rng(seed)
    harmless = sorted({w for t in good for w in t} - found.keys())
    usual = [harmless[i] for i in rng.permutation(len(harmless))]
    telling = [w for w, _ in found.most_common(1000)]
    marks = telling[:landmarks * 3 // 4]
    marks += usual[:landmarks - len(marks)]
    within = kernel(marks, marks)
    value, vector = np.linalg.eigh(within)
    root = vector / np.sqrt(np.maximum(value, 1e-6))  # features: similarities times this
    # Each telling word also teaches with one strange letter inside, so that such spellings count.
    cut = [int(rng.integers(2, len(w))) for w in telling]
    spelled = telling + [w[:i] + bytes([97 + int(rng.integers(26))]) + w[i:] for w, i in zip(telling, cut) if len(w) > 4]
    sample = usual[:6000]
    for _ in range(2):
        x = kernel(spelled + sample, marks) @ root
        x = np.hstack([x, np.ones((len(x), 1))])
        y = np.concatenate([np.ones(len(spelled)), -np.ones(len(sample))])
        weight = np.where(y > 0, len(sample) / len(spelled), 1.0)
        w = _support_vectors(x, y, weight, 0.1)
        row, sub, v = subsequences(marks)
        weights = np.bincount(sub, v * (root @ w[:-1])[row], SIZE)
        model = ToxicityModel(weights, float(w[-1]), 1.0, 0.0)
        margin = model.margins(usual[:50_000])
        hard = [usual[i] for i in np.argsort(-margin)[:2000]]
        sample = list(dict.fromkeys(sample + hard))
    model.slope, model.shift = _logistic(model.worst(words), np.array(toxic, float))
    return model


def _trained(docs: DataFrame, labels: DataFrame, folds: int) -> Broadcast:
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    sample = labelled_texts(docs, known, "toxic", {1: MAX_TOXIC, 0: MAX_CLEAN}, folds)
    return docs.sparkSession.sparkContext.broadcast(train(*sample))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic`` (1: toxic). Rows whose ``doc_id`` falls into the held-out
    fold teach nothing. Only the text decides a score; null and empty texts score like harmless
    ones; repeated rows stay; without labels every score is near 0.
    """
    model = _trained(docs, labels, folds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.value.scores(part.column(1).to_pylist()))], ["doc_id", "score"])

    rows = text_bytes(docs)
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", is_fold("doc_id", folds).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``score_toxicity`` does not predict to be toxic, with all their columns."""
    model = _trained(docs, labels, folds)
    return filter_texts(docs, lambda texts: model.value.scores(texts) < 0.5)
