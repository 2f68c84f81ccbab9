"""Later occurrences of windows that repeat across a corpus.

Line dedup and substring dedup cut texts into different windows, but look for
repeats alike: every window is hashed, the first occurrence of each hash stays, and
all later ones are reported to their documents.

Each task settles what it can by itself: of the windows that it meets more than
once, only the first can be the first of the corpus, so only that one is shuffled.
However often a passage occurs, its windows reach the shuffle about once a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.memory import gives_back

#: Of some texts, in text order: number of the text, 64-bit hash, 32-bit hash, place in the text.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Characters cut into windows at a time, windows compared within a task, and rows returned at a
#: time: bounds on memory.
_CHARS = 1 << 19
_WINDOWS = 1 << 21
_ROWS = 1 << 16
#: A mark holds a window's place and how many of its first units stay.
_STAY = 32
#: Documents with marks are told from others by 2^_SLOT_BITS longs of 64 bits.
_SLOT_BITS = 16


def _slices(texts: pa.Array, order: np.ndarray) -> Iterator[tuple[int, list[str]]]:
    """Texts of about _CHARS characters together, taken in this order, and the number of the first."""
    start, size = 0, 0
    held: list[str] = []
    for i, place in enumerate(order.tolist()):
        held.append(texts[place].as_py())
        size += len(held[-1])
        if size >= _CHARS:
            yield start, held
            start, size, held = i + 1, 0, []
    if held:
        yield start, held


def _settle(rows: pa.RecordBatch, same: np.ndarray, found: list[Windows], span: int) -> Iterator[pa.RecordBatch]:
    """First occurrences among some windows as rows of their own, and the later ones
    as marks of their documents.  `same` numbers the rows, equal ones alike.  Empties `found`."""
    row, hashes, check, at = (np.concatenate([x[i] for x in found]) for i in range(4))
    found.clear()
    names = ["doc", "version", "hash", "check", "at", "marks"]
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(check[order]) != 0)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    own = same[row[order]] == same[row[first]]
    later = ~own | (at[order] != at[first])
    sent, late = order[~later], order[later]
    stay = np.where(own, np.maximum(at[first] + span - at[order], 0), 0)[later]
    del order, new, first, own, later
    for start in range(0, len(sent), _ROWS):
        part = sent[start : start + _ROWS]
        nothing = pa.nulls(len(part), pa.list_(pa.int64()))
        columns = [c.take(pa.array(row[part])) for c in rows.columns]
        yield pa.record_batch([*columns, hashes[part], check[part], at[part], nothing], names)
    if not len(late):
        return
    by_row = np.argsort(row[late], kind="stable")
    late, stay = late[by_row], stay[by_row]
    owner, starts = np.unique(row[late], return_index=True)
    marks = pa.array(at[late].astype(np.int64) * _STAY + stay)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(late)), pa.int32()), marks)
    none = pa.nulls(len(owner), pa.int32())
    columns = [c.take(pa.array(owner)) for c in rows.columns]
    yield pa.record_batch([*columns, hashes[late][starts], none, none, lists], names)


def find_repeats(
    docs: DataFrame, cut: Callable[[list[str]], Windows], key: str, text: str, span: int = 0
) -> DataFrame:
    """Later occurrences of the windows that `cut` makes: doc, version (hash of the
    text) and marks, to be read with `places`.

    The first occurrence is the one with the smallest key, then version, then place.
    Rows that repeat both key and text count as one.  With `span`, windows that
    overlap the first occurrence in the same text leave its `span` units alone.
    """

    @gives_back
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["doc", "version"])
            keys = [("doc", "ascending"), ("version", "ascending")]
            order = pc.sort_indices(rows, sort_keys=keys, null_placement="at_start")
            rows = rows.take(order)
            pairs = list(zip(*(c.to_pylist() for c in rows.columns), strict=True))
            same = np.cumsum([i > 0 and pairs[i] != pairs[i - 1] for i in range(len(pairs))])
            found: list[Windows] = []
            for start, texts in _slices(batch.column("text"), order.to_numpy()):
                owner, *rest = cut(texts)
                found.append(((owner + start).astype(np.int32), *rest))
                if sum(len(x[0]) for x in found) >= _WINDOWS:
                    yield from _settle(rows, same, found, span)
            if found:
                yield from _settle(rows, same, found, span)

    kind = docs.schema[key].dataType.simpleString()
    windows = (
        docs.filter(F.col(text).isNotNull())
        .select(F.col(key).alias("doc"), F.hash(text).alias("version"), F.col(text).alias("text"))
        .mapInArrow(search, f"doc {kind}, version int, hash long, check int, at int, marks array<long>")
    )
    alike = Window.partitionBy("hash", "check").orderBy("doc", "version", "at")
    own = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    stay = F.when(own, F.greatest(F.lit(0), F.col("first.at") + span - F.col("at"))).otherwise(0)
    return (
        windows.withColumn("first", F.first(F.struct("doc", "version", "at")).over(alike))
        .filter(F.col("marks").isNotNull() | ~(own & (F.col("at") == F.col("first.at"))))
        .select("doc", "version", F.coalesce("marks", F.array(F.col("at").cast("long") * _STAY + stay)).alias("marks"))
        .groupBy("doc", "version")
        .agg(F.flatten(F.collect_list("marks")).alias("marks"))
    )


def places(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each marked window, and how many of its first units stay."""
    return np.divmod(np.asarray(marks, np.int64), _STAY)


def with_marks(docs: DataFrame, found: DataFrame, key: str, text: str, column: str = "__marks") -> DataFrame:
    """`docs` and the marks of each row, null where it has none.

    `found` should be a stored table.  Only rows that may have marks are shuffled to
    meet them; a bit table of fixed size lets the others pass.
    """

    def slot(code):
        return F.shiftrightunsigned(code, 64 - _SLOT_BITS).cast("int")

    def bit(code):
        return F.expr(f"shiftleft(1L, cast({code} & 63 as int))")

    slots = (
        found.select(F.xxhash64("doc", "version").alias("__code"))
        .groupBy(slot("__code").alias("__slot"))
        .agg(F.bit_or(bit("__code")).alias("__bits"))
    )
    coded = docs.withColumn("__version", F.hash(text)).withColumn("__code", F.xxhash64(F.col(key), F.col("__version")))
    marked = (F.col("__bits").bitwiseAND(bit("__code")) != 0) & F.col(text).isNotNull()
    coded = coded.join(F.broadcast(slots), slot("__code") == F.col("__slot"), "left").withColumn(
        "__near", F.coalesce(marked, F.lit(False))
    )
    right = found.select(F.col("doc").alias("__doc"), F.col("version").alias("__of"), F.col("marks").alias(column))
    met = coded.filter("__near").join(
        right, F.col(key).eqNullSafe(F.col("__doc")) & (F.col("__version") == F.col("__of")), "left"
    )
    names = [*docs.columns, column]
    kind = found.schema["marks"].dataType
    rest = coded.filter("not __near").withColumn(column, F.lit(None).cast(kind))
    return met.select(names).unionByName(rest.select(names))
