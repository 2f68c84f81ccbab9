"""Words and shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z are lower-cased first, all other characters stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time: bounds the memory of the arrays, whatever the text's length.
PIECE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of `data`."""
    raw = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[raw]
    first = ~space
    first[1:] &= space[:-1]
    letters = np.flatnonzero(~space)
    if not len(letters):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts = np.flatnonzero(first)
    offset = letters - starts[np.cumsum(first)[letters] - 1]
    codes = _BYTE_CODE[raw[letters]] * _powers(int(offset.max()) + 1)[offset]
    return mix(np.add.reduceat(codes, np.flatnonzero(offset == 0))), starts


def _pieces(data: bytes) -> Iterator[bytes]:
    """`data` in pieces of about PIECE_BYTES, cut only at white space."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = next((i for i in range(at + PIECE_BYTES, len(data)) if data[i] in SPACES), len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of an encoded text; here case counts."""
    found, at = [], 0
    for piece in _pieces(data):
        hashes, starts = _hash_piece(piece)
        found.append((hashes, starts + at))
        at += len(piece)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def word_hashes(texts: Iterable[str | None], fold: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for null and blank texts.
    Without `fold`, case counts."""
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, starts = _hash_piece(b"\n".join(waiting))
        ends = np.cumsum([len(x) + 1 for x in waiting])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if fold:
            data = data.lower()
        if waiting and size + len(data) > PIECE_BYTES:
            yield from flush()
            waiting, size = [], 0
        if len(data) > PIECE_BYTES:
            yield np.concatenate([_hash_piece(x)[0] for x in _pieces(data)])
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield from flush()


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of k words, in text order; a shorter text is one run."""
    if not len(words):
        return np.empty(0, np.int64)
    k = min(k, len(words))
    out = np.full(len(words) - k + 1, np.uint64(k))
    for i in range(k):
        out = out * _STEP + words[i : len(words) - k + 1 + i]
    return mix(out).view(np.int64)
