"""Benchmark items found in documents by greedy string tiling.

A document can hold the passages of a test item in another order or with gaps.
Tiling covers the item by the longest runs of words that both have in common, each
word used once; the share of the item's words that tiles cover tells how much of it
the document gives away.

Runs of SEED words that a document shares with an item make the pair a candidate.
The documents are scanned once against a bit table of all items' seeds, whose size
is fixed, and send on only the words around the hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.memory import gives_back
from martlet.llm.scratch import Scratch
from martlet.llm.texts import mix, shingle_hashes, word_hashes

#: Shortest tile, in words.
SEED = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Bits of a seed that choose its place in the table of 2^FILTER_BITS bits (2 MB).
FILTER_BITS = 24
_BUCKET = 1 << 15


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of `length` words, each step from the last
    one: the difference of two prefix sums, shifted to the same power."""
    base = np.uint64(0x9E3779B97F4A7C15)
    back = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.full(len(words) + 1, base)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    inverse = np.full(len(words) + 1, back)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    count = len(words) - length + 1
    return mix((sums[length:] - sums[:count]) * inverse[:count]) if count > 0 else np.empty(0, np.uint64)


def tile(item: np.ndarray, doc: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: (item place, document
    place, length) of each tile, longest first, then by place.

    Rolling hashes find the greatest length at which unused words still match, by
    halving; matches of that length that do not overlap become tiles, and the
    search goes on below it until it falls under `least`.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []

    def unused(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        whole = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return _rolling(words, length)[whole], whole

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places in the item, and the range of equal runs in the sorted places of the document."""
        runs, places = unused(item, free_item, length)
        others, at = unused(doc, free_doc, length)
        order = np.argsort(others, kind="stable")
        low, high = (np.searchsorted(others[order], runs, side) for side in ("left", "right"))
        met = low < high
        return places[met], low[met], high[met], at[order]

    top = min(len(item), len(doc))
    while top >= least:
        low, high, longest = least, top, 0
        while low <= high:
            middle = (low + high) // 2
            now = matches(middle)
            if len(now[0]):
                found, longest, low = now, middle, middle + 1
            else:
                high = middle - 1
        if not longest:
            break
        for a, first, last in zip(*found[:3], strict=True):
            if not free_item[a : a + longest].all():
                continue
            for b in found[3][first:last]:
                if free_doc[b : b + longest].all():
                    free_item[a : a + longest] = free_doc[b : b + longest] = False
                    tiles.append((int(a), int(b), longest))
                    break
        top = longest - 1
    return tiles


def _places(seeds: np.ndarray) -> np.ndarray:
    return (seeds.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _seeds(words: np.ndarray) -> np.ndarray:
    return shingle_hashes(words, SEED) if len(words) >= SEED else np.empty(0, np.int64)


def _item_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        words = list(word_hashes(rows["text"]))
        seeds = [np.unique(_seeds(x), return_counts=True) for x in words]
        yield pd.DataFrame(
            {
                "item_id": rows["item_id"],
                "item": [x.view(np.int64) for x in words],
                "seeds": [x[0] for x in seeds],
                "times": [x[1] for x in seeds],
            }
        )


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """Packed bits, set at the places of all seeds."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    parts = (
        seeds.groupBy(F.floor(place / _BUCKET).cast("int").alias("part"))
        .agg(F.bitmap_construct_agg(place % _BUCKET).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, _BUCKET // 8)
    for x in parts:
        table[x.part] = np.frombuffer(x.bits, np.uint8)
    return table.ravel()


@gives_back
def _tiled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        tiles = [
            tile(np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64))
            for a, b in zip(rows["item"], rows["words"], strict=True)
        ]
        covered = np.array([sum(x[2] for x in of) for of in tiles], np.int64)
        size = np.array([len(x) for x in rows["item"]], np.int64)
        yield rows[["doc_id", "version", "item_id"]].assign(
            tiles=[len(x) for x in tiles], covered_words=covered, coverage=covered / np.maximum(size, 1)
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    coverage: float = COVERAGE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The benchmark items that documents give away, one row for each pair: doc_id,
    version (hash of id and text), item_id, tiles, covered_words, coverage.

    `items` has item_id and text.  A pair is returned when tiles of five or more
    words cover at least `coverage` of the item's words.  Items under five words
    are too short to recognise and never match; neither do null and empty texts.
    Rows that repeat id and text count once.
    """

    @gives_back
    def hits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for rows in batches:
            kept, seeds, around = [], [], []
            for i, words in enumerate(word_hashes(rows["text"])):
                own = _seeds(words)
                place = _places(own)
                at = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                if not len(at):
                    continue
                near = np.zeros(len(words) + 1, bool)
                for k in range(SEED):
                    near[at + k] = True
                # The word after each stretch is replaced by one that matches nothing.
                ends = np.flatnonzero(near[:-1] & ~near[1:]) + 1
                words = np.append(words, np.uint64(0))
                words[ends] = 0
                near[ends] = True
                kept.append(i)
                seeds.append(np.unique(own[at]))
                around.append(words[near].view(np.int64))
            if kept:
                yield rows.iloc[kept][["doc_id", "version"]].assign(seeds=seeds, words=around)

    listed = items.select("item_id", "text").mapInPandas(
        _item_words,
        f"item_id {items.schema['item_id'].dataType.simpleString()}, item array<long>, seeds array<long>, times array<long>",
    )
    item_seeds = listed.select(
        "item_id", F.size("item").alias("size"), F.explode(F.arrays_zip("seeds", "times")).alias("of")
    ).select("item_id", "size", F.col("of.seeds").alias("seed"), F.col("of.times").alias("times"))
    shared = docs.sparkSession.sparkContext.broadcast(_bit_table(item_seeds))
    kind = docs.schema[doc_id].dataType.simpleString()
    touched = (
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("version"), F.col(text).alias("text")
        )
        .mapInPandas(hits, f"doc_id {kind}, version long, seeds array<long>, words array<long>")
    )
    touched = Scratch(docs.sparkSession, "leaks").table(touched, "touched")
    # Each place of a shared seed covers SEED words of the item at most.  Repeated rows count
    # more than once, which only lets more pairs through to the tiling.
    pairs = (
        touched.select("version", F.explode("seeds").alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("version", "item_id", "size")
        .agg(F.sum("times").alias("common"))
        .filter(F.col("common") * SEED >= F.col("size") * coverage)
        .select("version", "item_id")
    )
    return (
        pairs.join(touched.drop("seeds").dropDuplicates(["version"]), "version")
        .join(listed.select("item_id", "item"), "item_id")
        .mapInPandas(
            _tiled,
            f"doc_id {kind}, version long, item_id {items.schema['item_id'].dataType.simpleString()}, "
            "tiles int, covered_words long, coverage double",
        )
        .filter(F.col("coverage") >= coverage)
        .withColumnRenamed("doc_id", doc_id)
    )


def without_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the rows that give away an item; all other rows stay as they are."""
    found = find_leaks(docs, items, doc_id=doc_id, text=text).select(F.col("version").alias("__version")).distinct()
    return docs.join(found, F.xxhash64(doc_id, text) == F.col("__version"), "left_anti")
