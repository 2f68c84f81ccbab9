"""Text quality by gradient-boosted trees over document statistics.

The statistics describe form, not topic: kinds of characters, lengths of words and
lines, and how much repeats.  Trees are grown on histograms of their values and
stored as flat arrays, so that numpy passes a whole batch of documents down all of
them at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.scratch import Scratch
from martlet.llm.texts import word_hashes

#: Labelled documents to learn from at most, chosen by a hash of their id.
SAMPLE = 50_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.2
#: Added to the weight of each leaf, against leaves of a few documents.
SHRINK = 5.0

KINDS = ("lower", "upper", "digit", "space", "line end", "sentence sign", "comma", "other sign", "not ASCII")
STATISTICS = (
    "log bytes",
    "log words",
    *(f"share of {x}" for x in KINDS),
    "bytes a word",
    "log words a line",
    "share of different words",
    "share of the commonest word",
    "share of words repeated at once",
)


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, KINDS.index("other sign"), np.uint8)
    for name, members in {
        "lower": range(97, 123),
        "upper": range(65, 91),
        "digit": range(48, 58),
        "space": b" \t\v\f\r",
        "line end": b"\n",
        "sentence sign": b".!?",
        "comma": b",",
        "not ASCII": range(128, 256),
    }.items():
        kind[list(members)] = KINDS.index(name)
    return kind


_KIND = _byte_kinds()


def describe(texts: Iterable[str | None]) -> np.ndarray:
    """The STATISTICS of each text, a row each; zeros where a text is null or empty."""
    texts = list(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text, words in zip(out, texts, word_hashes(texts), strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        if not len(data):
            continue
        kinds = np.zeros(len(KINDS), np.int64)
        for at in range(0, len(data), 1 << 20):
            kinds += np.bincount(_KIND[data[at : at + (1 << 20)]], minlength=len(KINDS))
        _, times = np.unique(words, return_counts=True)
        count = max(len(words), 1)
        row[:2] = np.log1p(len(data)), np.log1p(len(words))
        row[2 : 2 + len(KINDS)] = kinds / len(data)
        row[2 + len(KINDS) :] = (
            (len(data) - kinds[KINDS.index("space")]) / count,
            np.log1p(len(words) / (1 + kinds[KINDS.index("line end")])),
            len(times) / count,
            times.max(initial=0) / count,
            np.sum(words[1:] == words[:-1]) / count,
        )
    return out


@dataclass
class BoostedTrees:
    """Complete trees of one depth: at each inner node a statistic and the limit
    above which a row turns right, at each leaf a share of the score."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.limit[trees, node])
        total = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Trees that each correct the logistic loss of those before.

    Every level adds up gradients in BINS bins for each node and statistic and
    splits each node where the loss falls most; equal gains go to the first
    statistic and the lowest limit.  Without rows there are no trees, and every
    score is 0.5.
    """
    if not len(y):
        nothing = np.zeros((0, 2**DEPTH - 1))
        return BoostedTrees(0.0, nothing.astype(np.int64), nothing, np.zeros((0, 2**DEPTH)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    total = np.full(len(y), start)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            place = (node - first) * BINS
            gain = np.full((x.shape[1], width, BINS), -np.inf)
            for f in range(x.shape[1]):
                at = place + binned[:, f]
                left = [np.bincount(at, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, weight)]
                right = [v[:, -1:] - v for v in left]
                gain[f] = sum(g**2 / (h + SHRINK) for g, h in (left, right))
            best = gain[:, :, : BINS - 1].transpose(1, 0, 2).reshape(width, -1).argmax(1)
            chosen, cut = np.divmod(best, BINS - 1)
            feature[t, first : first + width], limit[t, first : first + width] = chosen, edges[cut, chosen]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), chosen[own]] > cut[own])
        own = node - inner
        leaf[t] = RATE * np.bincount(own, slope, leaves) / (np.bincount(own, weight, leaves) + SHRINK)
        total += leaf[t][own]
    return BoostedTrees(start, feature, limit, leaf)


def score_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How likely each text has quality 1: doc_id and score (0 to 1).

    `labels` has doc_id and quality (0 or 1) of the documents to learn from; at most
    `sample` of them are used.  Every row of `docs` is scored by its whole text
    alone, null and empty ones as texts without words.  Rows without an id cannot
    be labelled; other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["doc_id"]].assign(statistics=list(describe(rows["text"])))

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    measured = Scratch(docs.sparkSession, "quality").table(
        texts.mapInPandas(measure, f"doc_id {kind}, statistics array<double>"), "statistics"
    )
    known = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(measured, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
        .select("statistics", "quality")
        .toPandas()
    )
    trees = fit_trees(np.array(known["statistics"].tolist()), known["quality"].to_numpy(np.float64))

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows[["doc_id"]].assign(score=trees.score(np.array(rows["statistics"].tolist())))

    return measured.mapInPandas(score, f"doc_id {kind}, score double").withColumnRenamed("doc_id", doc_id)
