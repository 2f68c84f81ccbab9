import zlib
from collections import defaultdict

import numpy as np

from martlet.llm.sharding import assign_shards, jump_hash


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shards in (1, 5, 24):
        old, new = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = old != new
        assert set(new[moved]) == {shards}
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02


def test_slots_are_gapless_and_every_row_is_placed(documents, odd_rows):
    rows = assign_shards(documents(odd_rows).repartition(3), 4).collect()
    assert len(rows) == len(odd_rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shards.values())
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[3].size, by_id[3].text_crc32) == (8, None)
    text = dict(odd_rows)[8].encode()
    assert (by_id[8].size, by_id[8].text_crc32) == (len(text) + 8, zlib.crc32(text))


def test_empty_table(documents):
    assert assign_shards(documents([]), 3).collect() == []
