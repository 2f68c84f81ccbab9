import numpy as np

from martlet.llm.decontamination import find_leaks, tile, without_leaks

ITEM = " ".join(f"question{i}" for i in range(40))


def test_tiles_are_the_longest_matches_first_and_use_words_once():
    item = np.arange(1, 41, dtype=np.uint64)
    doc = np.concatenate([item[20:40], np.array([99], np.uint64), item[:12], item[:12], item[14:18]])
    assert tile(item, doc) == [(20, 0, 20), (0, 21, 12)]
    same = np.ones(30, np.uint64)
    assert sum(x[2] for x in tile(same, same[:17])) == 17
    assert tile(item[:4], doc) == []


def test_reordered_passages_are_found(spark, documents):
    words = ITEM.split()
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    rows = [
        (1, "before " + ITEM.upper() + " after"),
        (2, " ".join(["a", *words[20:], "b c", *words[:20], "d"])),
        (3, " ".join(["x", *words[:10], "y"])),
        (4, " ".join(w for pair in zip(words, words[::-1]) for w in pair)),
        (5, None),
        (6, ""),
        (7, "word " * 300_000),
        (8, "too short"),
        (None, ITEM),
    ]
    docs = documents(rows)
    found = {r.doc_id: (r.item_id, r.tiles, r.covered_words, r.coverage) for r in find_leaks(docs, items).collect()}
    assert found == {1: (1, 1, 40, 1.0), 2: (1, 2, 40, 1.0), None: (1, 1, 40, 1.0)}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]
    assert find_leaks(documents([]), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_a_copy_of_a_repetitive_item_is_found(spark, documents):
    item = "one two three four five six seven eight nine ten\n" * 12
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(documents([(1, f"Before it. {item} After it.")]), items).collect()
    assert [(x.doc_id, x.item_id, x.coverage) for x in found] == [(1, 1, 1.0)]
