import random

import pytest

from martlet.llm import jaccard
from martlet.llm.jaccard import near_duplicates, without_near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def copies():
    """Texts of random words: chains of near copies, exact copies and a passage many share."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    passage = [word() for _ in range(60)]
    rows, doc = [], 0
    for size in (4, 6, 30, 120, 300):
        for _ in range(4):
            words = [word() for _ in range(size)]
            for _ in range(9):
                rows.append((doc, " ".join(words)))
                doc += 1
                for _ in range(rng.randrange(1 + size // 40)):
                    words[rng.randrange(size)] = word()
    for _ in range(30):
        rows.append((doc, " ".join([word() for _ in range(25)] + passage)))
        doc += 1
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [jaccard.BLOCK_TOKENS, 700])
def test_equals_brute_force(documents, copies, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", block)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(copies).repartition(5)).collect()}
    assert found == brute_force(copies)


def test_odd_rows(documents, odd_rows):
    found = near_duplicates(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {r.component_id for r in found if r.doc_id in (None, 1, 2)} == {1}
    assert {r.doc_id: r.component_id for r in found if (r.doc_id or 0) > 2} == {i: i for i in range(3, 9)}
    assert {r.n_shingles for r in found if r.doc_id in (3, 4, 5)} == {0}
    docs = documents(odd_rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]
    assert near_duplicates(documents([])).collect() == []
