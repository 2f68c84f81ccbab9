"""Shards of a corpus by jump consistent hashing.

A stable key and the number of shards alone decide where a document goes; no ring
or lookup table is kept.  With one more shard, documents move only into the new
shard, and only its fair share of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.scratch import Scratch

_MULTIPLIER = np.uint64(2862933555777941757)
#: Bytes that a record needs besides its text.
RECORD_BYTES = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to shards - 1 (Lamping and Veach, 2014).

    Each key jumps from the shard it has to the next one at which it would move;
    the last jump below `shards` is its place.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = jump[moving]
        state[moving] = state[moving] * _MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((place[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return place


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of `docs` into one of `shards` shards by its key.

    Returns the key, size (UTF-8 bytes of the text plus 8), text_crc32, law
    (`key`), shard, slot (place within the shard, gapless from 0) and grown_shard
    (the shard if there were one more).  Rows with the same key share a shard and
    get slots of their own; a null key counts as a key of its own.  A null text
    has the size 8 and a null checksum.  Other columns are ignored.

    Slots need no sort: each task numbers the rows it writes, and the counts of
    the tasks, one small row for each task and shard, shift these numbers.
    """
    scratch = Scratch(docs.sparkSession, "shards")

    def place(batches):
        seen = np.zeros(shards, np.int64)
        for rows in batches:
            keys = rows.pop("hashed").to_numpy(np.int64).view(np.uint64)
            rows["shard"] = jump_hash(keys, shards).astype(np.int32)
            rows["grown_shard"] = jump_hash(keys, shards + 1).astype(np.int32)
            rows["place"] = rows.groupby("shard").cumcount() + seen[rows["shard"]]
            seen += np.bincount(rows["shard"], minlength=shards)
            yield rows

    rows = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.col(key)).alias("hashed"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
        F.spark_partition_id().alias("task"),
    )
    kind = docs.schema[key].dataType.simpleString()
    placed = scratch.table(
        rows.mapInPandas(
            place, f"key {kind}, size long, text_crc32 long, task int, shard int, grown_shard int, place long"
        ),
        "placed",
    )
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("shard", "task")
        .count()
        .select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    )
    return placed.join(shifts, ["shard", "task"]).select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("place") + F.col("shift")).alias("slot"),
        "grown_shard",
    )
