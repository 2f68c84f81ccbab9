"""Conversations rendered for training, with a loss mask over the assistant's words.

A conversation becomes one string, is encoded once, and the places of its tokens
are intersected with those of the turns.  Control strings mark the turns and are
tokens of their own, so that no token reaches from one turn into the next.  Texts
that hold control strings are escaped and cannot pretend to be turns.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Characters of the conversations that a task holds with their tokens, but for one
#: that is longer.
PIECE = 1 << 20


def escape(text: str) -> str:
    """`text` without "<|", which every control string begins with: a backslash
    goes between, after any that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The string of a conversation of (role, text) turns, and where the texts to
    learn begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that `render` made a string of."""
    turns = [x.removeprefix(START).partition(MIDDLE) for x in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Whether each token, from starts to ends, shares characters with a span; both
    are sorted, so the first span that ends after a token begins decides."""
    if not spans:
        return np.zeros(len(starts), bool)
    first, last = np.array(spans).T
    at = np.searchsorted(last, starts, "right")
    return (at < len(spans)) & (first[np.minimum(at, len(spans) - 1)] < ends) & (starts < ends)


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The characters under the mask, each once and unescaped."""
    covered = np.zeros(len(formatted) + 1, np.int64)
    np.add.at(covered, starts[mask], 1)
    np.add.at(covered, ends[mask], -1)
    inside = np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)
    runs = zip(np.flatnonzero(inside == 1), np.flatnonzero(inside == -1), strict=True)
    return "".join(unescape(formatted[a:b]) for a, b in runs)


@functools.cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str | None, list[tuple[str, str]]]]:
    """Each conversation's id and (role, text) turns, from rows that are sorted by
    conversation; one may reach over several batches."""
    rows = (x for of in batches for x in zip(of["conv_id"], of["alone"], of["role"], of["text"], strict=True))
    for (conv_id, _), turns in itertools.groupby(rows, lambda x: x[:2]):
        yield conv_id, [x[2:] for x in turns]


def _encoded(conversations: Iterable[tuple[str | None, list[tuple[str, str]]]], tokenizer: Tokenizer) -> Iterator[pd.DataFrame]:
    """Rows of `format_conversations`, in pieces of about `PIECE` characters."""
    columns = ["conv_id", "formatted", "ids", "starts", "ends", "loss"]
    out, size = [], 0
    for conv_id, turns in conversations:
        formatted, spans = render(turns)
        tokens = tokenizer.encode(formatted)
        starts, ends = np.array(tokens.offsets, np.int32).reshape(-1, 2).T
        out.append((conv_id, formatted, np.array(tokens.ids, np.int32), starts, ends, loss_mask(starts, ends, spans)))
        size += len(formatted)
        if size >= PIECE:
            yield pd.DataFrame(out, columns=columns)
            out, size = [], 0
    yield pd.DataFrame(out, columns=columns)


def format_conversations(turns: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text):
    conv_id, formatted, ids, starts, ends (place of each token in characters) and
    loss (whether it is to be learned).

    Turns are in the order of their numbers, then of role and text where these
    tie; repeated rows are repeated turns.  A null role or text counts as empty.  A
    row without conv_id is a conversation of its own.  Other columns are ignored.
    The file on this machine defines a byte-level tokenizer; its vocabulary gets
    the three control strings as further tokens.

    Sorted turns stream through the tasks, which hold `PIECE` characters with their
    tokens at a time, however many conversations there are.
    """
    shared = turns.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _encoded(_conversations(batches), _tokenizer(shared.value))

    role, text = (F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("role", "text"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text").cast("string"))
    return (
        turns.select(F.col("conv_id").cast("string").alias("conv_id"), alone.alias("alone"), "turn", role, text)
        .repartition("conv_id", "alone")
        .sortWithinPartitions("conv_id", "alone", "turn", "role", "text")
        .mapInPandas(
            encode,
            "conv_id string, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>",
        )
        .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
    )


def checksums(formatted: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations say when read back: conv_id,
    n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars
    and loss_sha256 (the text under the loss mask), formatted_chars."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (of.iloc[i : i + 500] for of in batches for i in range(0, len(of), 500)):
            turns = [read_turns(x) for x in rows["formatted"]]
            learned = [
                masked_text(*x) for x in zip(rows["formatted"], rows["starts"], rows["ends"], rows["loss"], strict=True)
            ]
            yield pd.DataFrame(
                {
                    "conv_id": rows["conv_id"],
                    "n_turns": [len(x) for x in turns],
                    "turns": ["".join(f"{role}\n{text}\n" for role, text in x) for x in turns],
                    "learned": learned,
                    "loss_chars": [len(x) for x in learned],
                    "formatted_chars": [len(x) for x in rows["formatted"]],
                }
            )

    read_back = formatted.select(F.col("conv_id").cast("string").alias("conv_id"), "formatted", "starts", "ends", "loss")
    return read_back.mapInPandas(
        read, "conv_id string, n_turns long, turns string, learned string, loss_chars long, formatted_chars long"
    ).select(
        F.col("conv_id").cast(formatted.schema["conv_id"].dataType).alias("conv_id"),
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
