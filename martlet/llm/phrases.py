"""Collocations: phrases whose words occur together more often than chance explains.

Phrases are mined as Toivonen does it.  A sample of the documents proposes frequent
phrases, at a lowered threshold.  One pass over all documents then counts exactly what
was proposed and its negative border: every phrase that was not proposed while both of
its parts one word shorter were.  A phrase of the border that turns out frequent shows
that the sample missed something; its extensions are then counted in a further pass,
until no border fails.  Whatever the sample holds, the result is exact.

The border is never listed.  Tasks know the proposed phrases from a bit table of fixed
size, and count the phrases of the border where they meet them in a text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.bits import bit_table, may_hold
from martlet.llm.scratch import Scratch
from martlet.llm.texts import mix

#: Most words of a phrase.
LONGEST = 5
#: Least occurrences of a phrase.
SUPPORT = 100
#: Share of the documents that proposes phrases, and how far below its share of SUPPORT.
SAMPLE = 0.1
LOWERED = 0.3
#: Stands for texts without a language.
UNKNOWN = "und"
#: Words counted together in a task: bounds its memory.
_WORDS = 1 << 19
_ENDS = b".,;:!?\n\v\f\r"
_TO_STOP = bytes.maketrans(_ENDS, b"." * len(_ENDS))
#: Proposed phrases are known by 2^_BITS bits (8 MB).
_BITS = 26
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Tells which of some hashes are in a set.
Known = Callable[[np.ndarray], np.ndarray]


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more."""
    return mix(phrases * _STEP + words)


def _phrases(
    ids: np.ndarray, words: pa.Array, coded: np.ndarray, lang: str, proposed: Known, missed: Known | None, longest: int
) -> Iterator[pa.Table]:
    """Distinct phrases of 2 words and more in a run of words, with their number.
    Word 0 ends a piece.

    Counts the phrases of which both shorter parts are proposed; with `missed`, those
    that hold a missed phrase and were not counted so.
    """
    hashes, spelled = _extended(_hashes([lang.encode()]), coded), words
    around = missed(hashes) if missed else np.zeros(len(words), bool)
    # Whether the pass without `missed` counts a phrase: a chance hit in the bit table
    # must not pass for that where the phrase's own parts are not proposed.
    reached = np.ones(len(words), bool)
    place = np.flatnonzero(ids > 0)
    gram = ids[place]
    for length in range(2, longest + 1):
        pairs = np.flatnonzero(np.diff(place) == 1)
        left, right = gram[pairs], gram[pairs + 1]
        known = reached & proposed(hashes)
        known, near = known[left] & known[right], around[left] | around[right]
        followed = known | near
        pairs, known, near = pairs[followed], known[followed], near[followed]
        last = ids[place[pairs] + length - 1]
        code, distinct = pd.factorize(gram[pairs] * len(words) + last)
        before, word = np.divmod(distinct, len(words))
        spelled = pc.binary_join_element_wise(spelled.take(pa.array(before)), words.take(pa.array(word)), " ")
        hashes = _extended(hashes[before], coded[word])
        around, reached, counted = (np.zeros(len(distinct), bool) for _ in range(3))
        around[code[near]], reached[code[known]] = True, True
        counted[code[near & ~known if missed else known]] = True
        yield pa.table(
            {"phrase": spelled.filter(pa.array(counted)), "times": np.bincount(code, minlength=len(distinct))[counted]}
        )
        if missed:
            around |= missed(hashes)
        place, gram = place[pairs], code


def _single(ids: np.ndarray, words: pa.Array) -> Iterator[pa.Table]:
    """The number of all words, and of each one."""
    times = np.bincount(ids, minlength=len(words))
    times[0] = 0
    used = np.flatnonzero(times)
    yield pa.table({"phrase": [""], "times": [int(times.sum())]})
    yield pa.table({"phrase": words.take(pa.array(used)), "times": times[used]})


def _counts(docs: DataFrame, proposed: Broadcast | None, missed: Broadcast | None, longest: int) -> DataFrame:
    """Occurrences of phrases in `docs` (lang, text), chosen as in `_phrases` by bit
    tables: lang, phrase, times.  Without tables all phrases count.  Where nothing is
    missed, single words count too, and the phrase '' stands for all words."""

    def in_proposed(hashes):
        return may_hold(proposed.value, hashes) if proposed else np.ones(len(hashes), bool)

    def in_missed(hashes):
        return may_hold(missed.value, hashes)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        held: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            words, coded = pa.array(ids, pa.binary()).cast(pa.string()), _hashes(ids)
            for lang, parts in held.items():
                run = np.concatenate(parts)
                tables = [*_single(run, words)] if missed is None else []
                for table in chain(tables, _phrases(run, words, coded, lang, in_proposed, missed and in_missed, longest)):
                    named = table.add_column(0, "lang", pa.array([lang] * len(table), pa.string()))
                    yield from named.to_batches(max_chunksize=1 << 17)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                data = text.as_py().encode("utf-8", "replace").lower().translate(_TO_STOP).replace(b".", b" . ")
                ids[b"."]
                words = np.fromiter(map(ids.__getitem__, (data + b" .").split()), np.int64)
                held[lang.as_py()].append(words)
                size += len(words)
                if size >= _WORDS:
                    yield from flush()
                    ids.clear()
                    held.clear()
                    size = 0
        yield from flush()

    found = docs.mapInArrow(count, "lang string, phrase string, times long")
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _hashed(phrases: DataFrame) -> DataFrame:
    """The hashes that tasks know phrases (lang, phrase) by."""

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = np.empty(len(rows), np.uint64)
            for i, (lang, phrase) in enumerate(zip(rows["lang"], rows["phrase"], strict=True)):
                code = _hashes([lang.encode()])
                for word in _hashes(phrase.encode().split(b" ")):
                    code = _extended(code, word)
                out[i] = code[0]
            yield pd.DataFrame({"hash": out.view(np.int64)})

    return phrases.select("lang", "phrase").mapInPandas(hashed, "hash long")


def frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    support: int = SUPPORT,
    longest: int = LONGEST,
    sample: float = SAMPLE,
) -> DataFrame:
    """Every phrase of 1 to `longest` words that occurs `support` times or more in a
    language: lang, phrase, times.  The row with the phrase '' counts all words.

    A-Z are lower-cased.  Phrases do not reach over `.,;:!?` or line ends; words are
    what spaces and tabs separate.  Overlapping occurrences all count.  Null and blank
    texts hold no phrases; a null language is `und`.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.filter(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")
    )
    shorter = F.size(F.split("phrase", " ")) < longest
    likely = F.col("times") >= max(1.0, support * sample * LOWERED)
    spread = docs.sparkSession.sparkContext.broadcast

    def table(phrases: DataFrame) -> np.ndarray:
        return bit_table(_hashed(phrases.filter(shorter & (F.col("phrase") != ""))), "hash", _BITS)

    proposed = table(_counts(texts.sample(sample, seed=11), None, None, longest - 1).filter(likely))
    known = spread(proposed)
    enough = (F.col("times") >= support) | (F.col("phrase") == "")
    found = scratch.table(_counts(texts, known, None, longest).filter(enough), "counted")
    missed = table(found) & ~proposed
    if missed.any():
        around = spread(missed)
        found = found.union(scratch.table(_counts(texts, known, around, longest).filter(enough), "around"))
        around.destroy()
    known.destroy()
    return found


def collocations(
    docs: DataFrame,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
    support: int = SUPPORT,
    longest: int = LONGEST,
    sample: float = SAMPLE,
) -> DataFrame:
    """The `top` phrases of each language by how much more often their parts occur
    together than apart: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs a times is cut in two where its score floor(1000 a n / (l r))
    is lowest, l and r being the occurrences of its parts and n those of all words.
    Phrases that only occur within a longer frequent one are left out.  For the rest
    see `frequent_phrases`.
    """
    found = frequent_phrases(docs, text, lang, support, longest, sample)
    parts = found.filter("phrase <> ''").withColumn("words", F.split("phrase", " "))
    longer = parts.filter(F.size("words") > 1)

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    within = (
        longer.select("lang", "times", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("times").alias("longer"))
    )
    alone = longer.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < times")
    cuts = alone.select("lang", "phrase", "words", "times", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", F.col("times").alias("a"), "cut",
        joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, size - F.col("cut")).alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    total = found.filter("phrase = ''").select("lang", F.col("times").alias("n"))
    exact = "cast({} as decimal(19, 0)) * cast({} as decimal(19, 0))"
    scored = cuts.join(total, "lang").withColumn(
        "score", F.expr(f"({exact.format('a', '1000 * n')}) div ({exact.format('l', 'r')})")
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("least"))
    best = [F.desc("least.score"), F.desc("least.a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
        lowest = lowest.filter(F.col("rank") <= top)
    return lowest.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "least.a", "least.l", "least.r", "least.n", "least.score"
    )
