"""Passages that repeat word for word across a corpus, removed by seed and extend.

Seeds are winnowed: of every run of `length` words, the half-run with the smallest
hash is an anchor.  Equal runs choose equal anchors, so a repeated passage of
`length` words or more always shares one, and only about every sixth word starts one.

Anchors that the corpus holds at two places or more join the documents.  From each of
them the match is extended to both sides: all runs of `length` words that chose this
anchor are compared with those around its other places.  Neighbouring matches merge,
so what goes are whole maximal repeats.  Places are never paired with each other; the
first one of each run is found by sorting, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bits import bit_table, may_hold
from martlet.llm.repeats import Windows, find_repeats, places, with_marks
from martlet.llm.scratch import Scratch
from martlet.llm.texts import mix, shingle_hashes, word_hashes, word_places

#: Words that a repeat must have.
LENGTH = 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 500


class _Runs:
    """All runs of `length` words in some texts, in text order."""

    def __init__(self, texts: Iterable[str | None], length: int) -> None:
        words = list(word_hashes(texts, fold=False))
        counts = np.array([len(x) for x in words], np.int64)
        joined = np.concatenate([*words, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(words)), counts)
        total = max(len(joined) - length + 1, 0)
        half = (length + 1) // 2
        grams = shingle_hashes(joined, half)
        least, anchor = grams[:total].copy(), np.arange(total)
        for i in range(1, length - half + 1):
            other = grams[i : total + i]
            smaller = np.flatnonzero(other < least)
            least[smaller], anchor[smaller] = other[smaller], smaller + i
        whole = np.flatnonzero(owner[:total] == owner[len(owner) - total :])
        #: Number of each run's text, and its place in it.
        self.owner = owner[whole]
        self.place = (whole - (np.cumsum(counts) - counts)[self.owner]).astype(np.int32)
        #: Place and hash of the half-run that is each run's anchor.
        self.anchor, self.seed = anchor[whole], least[whole]
        #: The two half-runs that cover each run.
        self.left, self.right = (grams[whole + i].view(np.uint64) for i in (0, length - half))


def repeated_anchors(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Hashes of the anchors that occur at two places or more: anchor (long)."""

    def anchors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), _SLICE):
                runs = _Runs(rows["text"].iloc[start : start + _SLICE], length)
                _, once = np.unique(runs.anchor, return_index=True)
                found, times = np.unique(runs.seed[once], return_counts=True)
                yield pd.DataFrame({"anchor": found, "times": times})

    found = docs.select(F.col(text).alias("text")).mapInPandas(anchors, "anchor long, times long")
    return found.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1").select("anchor")


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Runs of `length` words that also start earlier, as marks of their documents
    (see `repeats.find_repeats`)."""
    seeds = docs.sparkSession.sparkContext.broadcast(bit_table(repeated_anchors(docs, text, length), "anchor"))

    def extend(texts: list[str]) -> Windows:
        runs = _Runs(texts, length)
        near = np.flatnonzero(may_hold(seeds.value, runs.seed))
        left, right = runs.left[near], runs.right[near]
        check = mix(right * _STEP + left).astype(np.uint32).view(np.int32)
        return runs.owner[near], mix(left * _STEP + right).view(np.int64), check, runs.place[near]

    return find_repeats(docs, extend, key, text)


def dedup_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """`docs` without the words of repeated passages, and the column words_removed
    (long) added.

    A word goes if it lies in a run of `length` words (at least 2) that also starts
    earlier: in a row with a smaller key, or before it in the same text.  Runs are
    judged on the texts as given, and may overlap their first occurrence.  The white
    space after a removed word goes with it.

    All rows and other columns stay.  Null, empty and shorter texts are returned as
    they are.  Rows that repeat both key and text count as one document and stay
    alike; rows that share only the key are ordered by a hash of the text; a null key
    sorts first.
    """

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = [
            (None, 0) if text is None or of is None else _without(text, places(of)[0], length)
            for text, of in zip(texts, marks, strict=True)
        ]
        return pd.DataFrame(rows, columns=["text", "removed"])

    found = Scratch(docs.sparkSession, "substrings").table(repeated_runs(docs, key, text, length), "found")
    joined = with_marks(docs.drop("words_removed"), found, key, text)
    hit = F.col("__marks").isNotNull()
    left = joined.withColumn("__left", cut(F.when(hit, F.col(text)), F.col("__marks")))
    shown = F.when(hit, F.col("__left.text")).otherwise(F.col(text)).alias(text)
    return left.select(
        *[shown if c == text else F.col(c) for c in docs.columns if c != "words_removed"],
        F.when(hit, F.col("__left.removed")).otherwise(0).cast("long").alias("words_removed"),
    )


def _without(text: str, starts: np.ndarray, length: int) -> tuple[str, int]:
    """The text without the words of the runs at `starts`, and how many words went."""
    data = text.encode("utf-8", "replace")
    words = np.append(word_places(data)[1], len(data))
    depth = np.zeros(len(words), np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + length, -1)
    gone = np.cumsum(depth) > 0
    edges = words[np.flatnonzero(np.diff(gone, prepend=False))].tolist()
    bounds = [0, *edges, len(data)]
    kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
    return kept.decode(), int(gone.sum())
