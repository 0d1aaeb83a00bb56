"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features serves all grades; ordered thresholds cut its score
into grades (a cumulative-link model: the chance of a grade above k is the logistic function of
the score less threshold k). The features do not look at words but at how a text is written: runs
of character shapes, and how much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text import filter_texts, is_fold, labelled_texts, text_bytes, word_hashes
from trackspark.sources.workers import ship_package

#: Hashed features, lengths of shape runs, and steps of the repetition scale.
SIZE, RUNS, STEPS = 1 << 13, (1, 3, 5), 20
#: Bytes read at a time.
BLOCK = 1 << 20
#: Labelled documents of each grade that the model learns from at most.
MAX_PER_GRADE = 2500

#: Shapes: white space, lower case, upper case, digit, other scripts, and each ASCII sign itself.
SHAPE = np.arange(256, dtype=np.int64)
for shape, group in enumerate((b"\t\n\v\f\r ", range(97, 123), range(65, 91), range(48, 58), range(128, 256)), 1):
    SHAPE[list(group)] = shape


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features: square roots of the shares of its shape runs, and
    one step for the share of three-word windows that occurred before."""
    index, value = [np.zeros(1, np.int64)], [np.ones(1)]
    for n in RUNS:
        counts = np.zeros(SIZE)
        for at in range(0, len(text) - n + 1, BLOCK):
            s = SHAPE[np.frombuffer(text, np.uint8, min(BLOCK + n - 1, len(text) - at), at)]
            h = np.full(len(s) - n + 1, n, np.int64)
            for i in range(n):
                h = h * 1000003 + s[i:len(s) - n + 1 + i]
            counts += np.bincount((h ^ (h >> 17)) % SIZE, minlength=SIZE)
        found = np.flatnonzero(counts)
        index.append(1 + STEPS + found)
        value.append(np.sqrt(counts[found] / max(1, len(text) - n + 1)))
    w = word_hashes(text)
    if len(w) > 2:
        windows = w[:-2] * np.uint64(3) + w[1:-1] * np.uint64(5) + w[2:] * np.uint64(7)
        again = 1 - len(np.unique(windows)) / len(windows)
        index.append(np.arange(1, 1 + int(again * (STEPS - 1) + 0.999)))
        value.append(np.full(len(index[-1]), 0.5))
    return np.concatenate(index), np.concatenate(value)


@dataclass
class GradeModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[bytes]) -> np.ndarray:
        """Per text, the chances that its grade is above each threshold: 1 or more, 2 or more, ..."""
        score = np.array([self.weights[i] @ v for i, v in map(features, texts)])
        return 1 / (1 + np.exp(-np.clip(score.reshape(-1, 1) - self.thresholds, -30, 30)))


def train(texts: list[bytes], grades: list[int], steps: int = 150, ridge: float = 1e-4) -> GradeModel:
    """Fits grades 0 to K by maximum likelihood (Adam on all texts; every grade weighs the same).

    Without texts of at least two grades, every text gets the highest grade seen.
    """
    y = np.array(grades, int)
    top = int(y.max()) if len(y) else 1
    if len(np.unique(y)) < 2:
        return GradeModel(np.zeros(1 + STEPS + SIZE), np.full(max(1, top), -30.0))
    found = [features(t) for t in texts]
    row = np.repeat(np.arange(len(found)), [len(i) for i, _ in found])
    col, val = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    size = np.bincount(y, minlength=top + 1)
    share = 1 / (np.count_nonzero(size) * size[y])
    # Parameters: weights, the first threshold, and logarithms of the gaps to the next ones.
    p = np.zeros(1 + STEPS + SIZE + top)
    m, v = np.zeros_like(p), np.zeros_like(p)
    split = 1 + STEPS + SIZE
    cut = lambda: p[split] + np.concatenate([[0.0], np.cumsum(np.exp(p[split + 1:]))])
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        score, edge = np.bincount(row, val * p[col], len(y)), cut()
        # Chance of the own grade: above the threshold below it, not above the one over it.
        low = np.where(y > 0, logistic(score - edge[np.maximum(y - 1, 0)]), 1.0)
        high = np.where(y < top, logistic(score - edge[np.minimum(y, top - 1)]), 0.0)
        own = np.maximum(low - high, 1e-9)
        d_low, d_high = low * (1 - low) / own * share, high * (1 - high) / own * share
        g = np.zeros_like(p)
        g[:split] = np.bincount(col, val * (d_high - d_low)[row], split) + ridge * p[:split]
        d_edge = np.bincount(np.maximum(y - 1, 0), d_low, top) - np.bincount(np.minimum(y, top - 1), d_high, top)
        g[split] = d_edge.sum()
        g[split + 1:] = np.cumsum(d_edge[::-1])[::-1][1:] * np.exp(p[split + 1:])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return GradeModel(p[:split], cut())


def _trained(docs: DataFrame, ratings: DataFrame, folds: int) -> Broadcast:
    ship_package(docs.sparkSession)
    top = ratings.agg(F.max("grade")).first()[0] or 0
    sample = labelled_texts(docs, ratings, "grade", dict.fromkeys(range(top + 1), MAX_PER_GRADE), folds)
    return docs.sparkSession.sparkContext.broadcast(train(*sample))


def grade_quality(docs: DataFrame, ratings: DataFrame, least: int = 1, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, expected_grade, chance, kept`` per row of ``docs``.

    ``ratings`` holds ``doc_id`` and ``grade``, 0 (worst) to K. ``chance`` is that of a grade of
    ``least`` or more; from one half on the document is kept. Documents of the held-out fold teach
    nothing. Null and empty texts are graded as texts without any feature; repeated rows stay;
    without ratings everything is kept.
    """
    model = _trained(docs, ratings, folds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            above = model.value.above([t.as_py() for t in b.column(1)])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, min(least, above.shape[1]) - 1])],
                ["doc_id", "expected_grade", "chance"])

    rows = text_bytes(docs)
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, expected_grade double, chance double")
    return scored.select("doc_id", is_fold("doc_id", folds).alias("held_out"), "expected_grade", "chance", (F.col("chance") >= 0.5).alias("kept"))


def keep_good(docs: DataFrame, ratings: DataFrame, least: int = 1, folds: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``grade_quality`` keeps, with all their columns."""
    model = _trained(docs, ratings, folds)

    def good(texts: list[bytes]) -> np.ndarray:
        above = model.value.above(texts)
        return above[:, min(least, above.shape[1]) - 1] >= 0.5

    return filter_texts(docs, good)
