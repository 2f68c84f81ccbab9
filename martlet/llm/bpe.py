"""Byte-level BPE over a corpus, encoding each distinct word of it once.

Texts are cut into words where the split pattern always cuts.  Every block of
documents keeps its own list of distinct words and writes its texts as places in
that list.  Only the lists are shuffled by word, so that each word is encoded once
for the whole corpus; the ids go back to their blocks, where the texts are
reassembled by position.  A word in every document crosses the network once for
each block, not once for each occurrence.
"""

from __future__ import annotations

import base64
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.memory import gives_back

#: Contractions, letters, numbers and other signs with at most one space before
#: them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the texts in a block, but for one text that is longer: bounds
#: the memory of a task.
BLOCK_CHARS = 32 << 20
#: White space beside white space, or any but a plain space or newline, and full
#: stops and commas after anything but a letter or number.
_IRREGULAR = re.compile(r"\s\s|[^\S \n]|\0|[\W_][.,]")
_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: More blocks than a task ever has.
_BLOCKS = 1 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The token table of a rank file on this machine: each line has the base64 of
    the bytes and the id."""
    lines = (x.split() for x in Path(path).read_bytes().splitlines() if x)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def split_words(text: str) -> list[str]:
    """Parts of a text that are encoded separately anyway; joined, they are the text.

    The split pattern always ends a match before a single space between visible
    characters, before and after such a newline, and between a letter or number
    and a full stop or comma.
    """
    if _IRREGULAR.search(text):
        return _SINGLE_SPACE.split(text)
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(".", "\0.").replace(",", "\0,")
    return [x for x in marked.split("\0") if x]


class _Places(dict):
    """Number of each word in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def _pack(numbers: Iterable[int]) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first."""
    raw = np.array(numbers, np.uint32).view(np.uint8).reshape(-1, 4)
    return zstandard.compress(raw.T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(raw.T).view(np.uint32).ravel()


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, _Places, pd.DataFrame]]:
    """The block of each batch and the words of the block before it.  A block ends
    with the batch that fills it."""
    number, size, words = 0, 0, _Places()
    for rows in batches:
        if len(rows):
            size += rows["text"].str.len().sum()
            yield int(rows["task"].iloc[0]) * _BLOCKS + number, words, rows
            if size >= BLOCK_CHARS:
                number, size, words = number + 1, 0, _Places()


@gives_back
def _texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, words, rows in _blocks(batches):
        yield rows[["doc_id"]].assign(
            block=block,
            places=[_pack([words[x] for x in split_words(text)]) for text in rows["text"]],
            check=[zlib.crc32(text.encode("utf-8", "replace")) for text in rows["text"]],
        )


@gives_back
def _words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words of each block, each batch sending those that it adds."""
    for block, words, rows in _blocks(batches):
        known = len(words)
        for text in rows["text"]:
            for word in split_words(text):
                words[word]
        added = itertools.islice(words, known, None)
        while part := list(itertools.islice(added, 50_000)):
            yield pd.DataFrame({"block": block, "place": np.arange(known, known + len(part)), "word": part})
            known += len(part)


def _take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `flat` that begin at `starts`, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class _WordIds:
    """The token ids of a block's words, by the place of the word."""

    def __init__(self, words: pd.DataFrame) -> None:
        places, sizes, self.flat = (
            np.concatenate([_unpack(x) for x in words[c]] or [np.empty(0, np.uint32)]).astype(np.int64)
            for c in ("places", "sizes", "ids")
        )
        self.sizes, self.starts = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        self.sizes[places], self.starts[places] = sizes, np.cumsum(sizes) - sizes

    def join(self, places: np.ndarray) -> np.ndarray:
        return _take(self.flat, self.starts[places], self.sizes[places]).astype(np.int32)


class TokenBytes:
    """The table that decodes: the bytes of every token, by id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(x) for x in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return _take(self.flat, self.starts[ids], self.sizes[ids]).tobytes()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text and the bytes they decode to: doc_id, ids
    (array of int), decoded (binary).

    Ids are those of encoding the text at once, without special tokens; null and
    empty texts have none.  Each row gives one row, repeated ids and rows
    included; other columns are ignored.  `docs` is read twice and has to give the
    same rows in the same order, as files do; otherwise the job fails on a
    checksum instead of returning wrong ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @gives_back
    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoding(shared.value)
        for rows in batches:
            new = (rows["word"] != rows["word"].shift()).to_numpy()
            ids = np.array([np.array(model.encode_ordinary(x), np.uint32) for x in rows["word"][new]] + [None], object)
            rows["ids"] = ids[:-1][np.cumsum(new) - 1]
            for block, part in rows.groupby("block"):
                yield pd.DataFrame(
                    {
                        "block": [block],
                        "places": [_pack(part["place"])],
                        "sizes": [_pack([len(x) for x in part["ids"]])],
                        "ids": [_pack(np.concatenate(list(part["ids"])))],
                    }
                )

    @gives_back
    def reassemble(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of a block come together, its words first."""
        table, block, words, lists = TokenBytes(shared.value), None, [], None
        for rows in batches:
            for (of, is_text), part in rows.groupby(["block", "is_text"]):
                if of != block:
                    block, words, lists = of, [], None
                if not is_text:
                    words.append(part[["places", "sizes", "ids"]])
                    continue
                lists = lists or _WordIds(pd.concat(words) if words else part.iloc[:0])
                for start in range(0, len(part), 500):
                    texts = part.iloc[start : start + 500]
                    ids = [lists.join(_unpack(x)) for x in texts["places"]]
                    decoded = [table.decode(x) for x in ids]
                    if [zlib.crc32(x) for x in decoded] != texts["check"].tolist():
                        raise ValueError("the documents changed between two reads; write them to a table first")
                    yield pd.DataFrame({"doc_id": texts["doc_id"].to_numpy(), "ids": ids, "decoded": decoded})

    rows = docs.select(
        F.col(doc_id).cast("string").alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.spark_partition_id().alias("task"),
    )
    texts = rows.mapInPandas(_texts, "doc_id string, block long, places binary, check long")
    words = (
        rows.mapInPandas(_words, "block long, place int, word string")
        .repartition(F.col("word"))
        .sortWithinPartitions("word")
        .mapInPandas(encode, "block long, places binary, sizes binary, ids binary")
    )
    return (
        texts.withColumn("is_text", F.lit(True))
        .unionByName(words.withColumn("is_text", F.lit(False)), allowMissingColumns=True)
        .repartition(F.col("block"))
        .sortWithinPartitions("block", "is_text")
        .mapInPandas(reassemble, "doc_id string, ids array<int>, decoded binary")
        .select(F.col("doc_id").cast(docs.schema[doc_id].dataType).alias(doc_id), "ids", "decoded")
    )
