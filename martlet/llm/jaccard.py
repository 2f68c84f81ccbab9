"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough must share tokens among the first ones of each,
whatever order the tokens are put in, if it is one order for all sets.  Candidates
have to pass this test under two orders before any two sets are compared:

* By hash: a set sends the smallest fifth of its tokens, and a few more, and needs
  several of them in other sets.  This drops most texts at a small cost.
* Rarest first, over the whole sets of those left: passages that many texts share
  come last, so texts that have only these in common do not meet.

Texts with equal sets count as one throughout.  Sets that can reach each other over
the tokens they still share form a group; groups are compared in blocks of bounded
size.  There a pair must share a first token under each of the two orders before its
whole sets are compared, and a block returns only the links that hold its components
together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.memory import gives_back
from martlet.llm.scratch import Scratch
from martlet.llm.texts import shingle_hashes, word_hashes

WORDS = 5
PERCENT = 80
#: One further token by hash for so many of a set.
EXTRA = 20
#: Tokens of the sets in a block, but for one set that is larger.
BLOCK_TOKENS = 500_000


def _least_common(size: int) -> int:
    """Tokens that a set of this size shares with every set it is linked to."""
    return -(-size * PERCENT // 100)


def _signature(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _token_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    for words in word_hashes(texts):
        yield np.unique(shingle_hashes(words, WORDS))


@gives_back
def _summaries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and signature of each set."""
    for rows in batches:
        found = [(len(x), _signature(x) if len(x) else 0) for x in _token_sets(rows["text"])]
        yield rows[["doc_id"]].assign(size=[x[0] for x in found], signature=[x[1] for x in found])


@gives_back
def _first_tokens(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first tokens by hash of each set; equal sets of a task count once."""
    seen: set[int] = set()
    for rows in batches:
        for start in range(0, len(rows), 2000):
            found = []
            for tokens in _token_sets(rows["text"].iloc[start : start + 2000]):
                size = len(tokens)
                signature = _signature(tokens) if size else 0
                if size and signature not in seen:
                    seen.add(signature)
                    found.append((signature, tokens[: size - _least_common(size) + 1 + size // EXTRA]))
            yield pd.DataFrame(found, columns=["signature", "tokens"])


@gives_back
def _whole_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for start in range(0, len(rows), 2000):
            part = rows.iloc[start : start + 2000]
            sets = list(_token_sets(part["text"]))
            right = [len(x) > 0 and _signature(x) == y for x, y in zip(sets, part["signature"], strict=True)]
            yield pd.DataFrame(
                {"signature": part["signature"].to_numpy(), "size": [len(x) for x in sets], "tokens": sets}
            )[right]


def _in_other_sets(postings: DataFrame) -> DataFrame:
    """The rows whose token occurs in sets with different signatures, and how often."""
    same = Window.partitionBy("token")
    return (
        postings.repartition(F.col("token"))
        .withColumns(
            {
                "low": F.min("signature").over(same),
                "high": F.max("signature").over(same),
                "sets": F.count("*").over(same),
            }
        )
        .filter("low <> high")
        .drop("low", "high")
    )


class _Postings:
    """Which sets of a block hold a token: those of `inside`, by token."""

    def __init__(self, sets: list[np.ndarray], inside: np.ndarray) -> None:
        self.count = len(sets)
        tokens = np.concatenate([sets[i] for i in inside])
        order = np.argsort(tokens, kind="stable")
        self.tokens = tokens[order]
        self.owner = np.repeat(inside, [len(sets[i]) for i in inside])[order]

    def common(self, tokens: np.ndarray) -> np.ndarray:
        """How many of these tokens each set of the block holds."""
        begin = np.searchsorted(self.tokens, tokens, "left")
        count = np.searchsorted(self.tokens, tokens, "right") - begin
        ends = np.cumsum(count)
        places = np.arange(count.sum()) + np.repeat(begin - (ends - count), count)
        return np.bincount(self.owner[places], minlength=self.count)


def _linked(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of a block that join the same components as all its
    links: each set with one that stands for its component.

    Whole sets are compared only where the first tokens by hash and the first ones
    by rarity both meet, and where no earlier link has joined the two.

    `side` is 0 and 1 for two different blocks, of which only pairs across are
    compared, and 0 throughout for a block with itself.
    """
    sizes = block["size"].to_numpy()
    right = np.flatnonzero(block["side"] == block["side"].max())
    whole = list(block["tokens"])
    by_hash = [x[: len(x) - _least_common(len(x)) + 1] for x in whole]
    by_rarity = list(block["rarest"])
    orders = [(x, _Postings(x, right)) for x in (by_rarity, by_hash)]
    all_tokens = _Postings(whole, right)
    label = np.arange(len(block))
    for i in np.flatnonzero(block["side"] == 0):
        open_pairs = label != label[i]
        for first, postings in orders:
            if open_pairs.any():
                open_pairs &= postings.common(first[i]) > 0
        if not open_pairs.any():
            continue
        common = all_tokens.common(whole[i])
        near = open_pairs & (100 * common >= PERCENT * (sizes[i] + sizes - common))
        if near.any():
            joined = np.unique(np.append(label[near], label[i]))
            label[np.isin(label, joined)] = joined[0]
    signatures = block["signature"].to_numpy()
    moved = label != np.arange(len(block))
    return pd.DataFrame({"a": signatures[moved], "b": signatures[label[moved]]})


def _compare(sets: DataFrame, meeting: DataFrame, groups: DataFrame) -> DataFrame:
    """Links within each group.  Large groups are cut into blocks, every two of
    which meet once; small ones share blocks.  `meeting` holds the first tokens by
    rarity of each set."""
    running = Window.partitionBy("component").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        groups.join(sets.select(F.col("signature").alias("node"), "size").distinct(), "node")
        .withColumn("block", F.floor(F.sum("size").over(running) / BLOCK_TOKENS).cast("int"))
        .withColumn("blocks", F.max("block").over(Window.partitionBy("component")) + 1)
    )
    bins = sets.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // BLOCK_TOKENS + 1
    other = F.col("other")
    rarest = meeting.groupBy("signature").agg(F.collect_set("token").alias("rarest"))
    return (
        sets.join(placed.drop("size"), F.col("signature") == F.col("node"))
        .join(rarest, "signature")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
            .otherwise(F.col("component"))
            .alias("cell"),
            F.least("block", other).alias("first"),
            F.greatest("block", other).alias("second"),
            (F.col("block") > other).cast("int").alias("side"),
            "signature",
            "size",
            "tokens",
            "rarest",
        )
        .groupBy("cell", "first", "second")
        .applyInPandas(_linked, "a long, b long")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicate texts: doc_id, n_shingles, component_id.

    A set holds the different runs of five words, lower-cased in A-Z; a shorter
    text is one run.  Texts are linked when their sets share at least 80 % of
    their union.  component_id is the smallest doc_id that links lead to, the
    text's own if it has none.  Null and blank texts have no shingles and no links.
    Repeated rows are equal texts; rows without an id are compared like all others
    and never name a component that has another id.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    summaries = scratch.table(
        texts.mapInPandas(_summaries, f"doc_id {kind}, size int, signature long"), "summaries"
    )
    sizes = summaries.filter("size > 0").select("signature", "size").distinct()
    first_by_hash = texts.mapInPandas(_first_tokens, "signature long, tokens array<long>").select(
        "signature", F.explode("tokens").alias("token")
    )
    # Of its first tokens, a set shares so many with one that has at least 80 % of its size.
    need = 1 + F.floor(F.floor(F.col("size") * PERCENT / 100) / EXTRA)
    candidates = (
        _in_other_sets(first_by_hash)
        .groupBy("signature")
        .agg(F.count("*").alias("shared"))
        .join(sizes, "signature")
        .filter(F.col("shared") >= need)
    )
    one_text = summaries.filter("size > 0").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    chosen = one_text.join(candidates.select("signature"), "signature")
    sets = scratch.table(
        texts.join(chosen, "doc_id").mapInPandas(_whole_sets, "signature long, size int, tokens array<long>"), "sets"
    )

    rare_first = Window.partitionBy("signature").orderBy("sets", "token")
    whole = Window.partitionBy("signature")
    least_common = F.ceil(F.col("size") * PERCENT / 100)
    meeting = scratch.table(
        _in_other_sets(sets.select("signature", F.explode("tokens").alias("token")))
        .withColumns({"rank": F.row_number().over(rare_first), "shared": F.count("*").over(whole)})
        .join(sizes, "signature")
        .filter(F.col("rank") <= F.col("shared") - least_common + 1)
        .select("signature", "token"),
        "meeting",
    )
    first = meeting.groupBy("token").agg(F.min("signature").alias("b"))
    groups = connected_components(
        meeting.join(first, "token").select(F.col("signature").alias("a"), "b"), scratch, "groups"
    )
    found = connected_components(_compare(sets, meeting, groups), scratch, "found")

    joined = summaries.select("doc_id", "size", "signature").join(
        found.withColumnRenamed("node", "signature"), "signature", "left"
    )
    joined = joined.withColumn("component", F.coalesce("component", "signature"))
    names = joined.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(names, "component", "left").select(
        F.col("doc_id").alias(doc_id),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with only the smallest id of each group of near-duplicates.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    gone = near_duplicates(docs, doc_id, text).filter(F.col(doc_id) != F.col("component_id"))
    return docs.join(gone.select(F.col(doc_id).alias("__gone")).distinct(), F.col(doc_id) == F.col("__gone"), "left_anti")
