"""Passages that repeat across a corpus, removed by windows of three lines.

Single lines repeat by chance or as headings; three consecutive lines that repeat
belong to a copied passage.  Every window of the corpus is hashed, the first occurrence
of each hash stays, and the lines that later occurrences cover are removed.

A line ends at a newline, after a sentence, and inside longer sentences at places
that the words around them decide.  A copy is therefore cut at the same places as its
original wherever it begins and ends, and any 50 words hold three whole lines.  Such
lines can be short, so repeated windows count only where they join to a stretch of
three sentences or LEAST_WORDS words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.memory import gives_back
from martlet.llm.repeats import Windows, find_repeats, places, with_marks
from martlet.llm.scratch import Scratch
from martlet.llm.texts import mix, shingle_hashes, word_places

WINDOW = 3
#: Three shorter sentences ("Yes. No. Of course.") repeat by chance.
LEAST_CHARS = 40
#: Fewer words than this, unless they are three sentences, repeat by chance.  Copies of 50 words
#: share at least 26 in whole lines: up to 12 are lost at each end.
LEAST_WORDS = 25
#: Runs of _GRAM words are compared, and the smallest hash of every _REACH neighbours ends a line.
_GRAM = 3
_REACH = 11
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _sentence_ends(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:] = raw == ord("\n")
    ends[2:] |= _STOPS[raw[:-1]] & (raw[1:] == ord(" "))
    ends[-1] = len(raw) > 0
    return np.flatnonzero(ends)


def _inner_ends(data: bytes, sentences: np.ndarray) -> np.ndarray:
    """Where lines end inside sentences.  Of equal hashes the first one counts; one
    word repeated over and over has no place to cut."""
    words, starts = word_places(data)
    span = _REACH + _GRAM - 1
    if len(words) < span:
        return np.empty(0, np.int64)
    of = np.searchsorted(sentences, starts, "right")
    grams = shingle_hashes(words, _GRAM)
    changes = np.concatenate([[0], np.cumsum(grams[1:] != grams[:-1])])
    at = np.flatnonzero((of[: len(of) - span + 1] == of[span - 1 :]) & (changes[_REACH - 1 :] > changes[: len(changes) - _REACH + 1]))
    least = np.lib.stride_tricks.sliding_window_view(grams, _REACH)[at].argmin(axis=1)
    return starts[np.unique(at + least) + 1]


def _line_ends(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The end of each line, and whether a sentence ends there."""
    sentences = _sentence_ends(data)
    ends = np.union1d(sentences, _inner_ends(data, sentences))
    return ends, np.isin(ends, sentences, assume_unique=True)


def _cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    places = ends.tolist()
    return [data[a:b] for a, b in zip([0, *places], places, strict=False)]


def split_lines(text: str) -> list[str]:
    """The lines of a text with the white space that ends them; joined, they are the text."""
    data = text.encode("utf-8", "replace")
    return [x.decode() for x in _cut(data, _line_ends(data)[0])]


def _windows(texts: list[str]) -> Windows:
    """The windows of some texts."""
    coded = [text.encode("utf-8", "replace") for text in texts]
    lines = [_cut(x, _line_ends(x)[0]) for x in coded]
    counts = np.array([len(x) for x in lines])
    owner = np.repeat(np.arange(len(lines)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.array([xxhash.xxh3_64_intdigest(x.rstrip()) for of in lines for x in of], np.uint64)
    count = max(len(hashes) - WINDOW + 1, 0)
    first, second = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for i in range(WINDOW):
        part = hashes[i : count + i]
        first = mix(first + part)
        second = mix(second ^ (part + np.uint64(i + 1)))
    at = np.flatnonzero(owner[:count] == owner[WINDOW - 1 :][:count])
    return owner[at], first[at].view(np.int64), second[at].astype(np.uint32).view(np.int32), place[at].astype(np.int32)


def _is_passage(lines: list[bytes], closed: np.ndarray, start: int, end: int) -> bool:
    """Whether lines start..end-1 are too long to repeat by chance."""
    if sum(len(x.split()) for x in lines[start:end]) >= LEAST_WORDS:
        return True
    stops = [i + 1 for i in range(max(start - 1, 0), end) if closed[i]]
    if start == 0:
        stops.insert(0, 0)
    sizes = [len(b"".join(lines[a:b]).rstrip().decode()) for a, b in zip(stops, stops[1:], strict=False)]
    return any(sum(sizes[i : i + WINDOW]) >= LEAST_CHARS for i in range(len(sizes) - WINDOW + 1))


def _rewrite(text: str, places: np.ndarray, skipped: np.ndarray) -> tuple[str, int]:
    """The text without its repeated passages, and how many lines went."""
    data = text.encode("utf-8", "replace")
    ends, closed = _line_ends(data)
    lines = _cut(data, ends)
    found, gone = np.zeros(len(lines) + 1, bool), np.zeros(len(lines), bool)
    for i in range(WINDOW):
        found[places + i] = True
        gone[places[skipped <= i] + i] = True
    edges = np.flatnonzero(np.diff(found, prepend=False)).tolist()
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        if not _is_passage(lines, closed, start, end):
            gone[start:end] = False
    return b"".join(x for x, out in zip(lines, gone.tolist(), strict=True) if not out).decode(), int(gone.sum())


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())]))
@gives_back
def _without(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, marks in columns:
        rows = [
            (text, 0) if text is None or of is None else _rewrite(text, *places(of))
            for text, of in zip(texts, marks, strict=True)
        ]
        yield pd.DataFrame(rows, columns=["text", "removed"])


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated passages removed from `text`, and the column
    lines_removed (long) added.

    A passage goes where an earlier document, or an earlier place of the same one,
    holds its windows, if these join to LEAST_WORDS words or to three sentences of
    LEAST_CHARS characters; the first occurrence stays.  Windows that overlap their
    own first occurrence, as in a line repeated over and over, leave its three lines.

    All rows and other columns stay; a text that is all repetition becomes empty.
    Null, empty and short texts (under three lines) are returned as they are.
    Rows that repeat both key and text count as one document and stay alike; a
    null key is a key that sorts first.
    """
    found = Scratch(docs.sparkSession, "lines").table(find_repeats(docs, _windows, key, text, WINDOW), "found")
    joined = with_marks(docs.drop("lines_removed"), found, key, text)
    hit = F.col("__marks").isNotNull()
    rewritten = joined.withColumn("__left", _without(F.when(hit, F.col(text)), F.col("__marks")))
    return rewritten.select(
        *[F.when(hit, F.col("__left.text")).otherwise(F.col(text)).alias(text) if c == text else F.col(c)
          for c in docs.columns if c != "lines_removed"],
        F.when(hit, F.col("__left.removed")).otherwise(0).cast("long").alias("lines_removed"),
    )
