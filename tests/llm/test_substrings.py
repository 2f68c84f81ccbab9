import random

import pytest

from martlet.llm.substrings import dedup_substrings


def plain(rows, length):
    """The words that stay in each text: every run of words looked up among the earlier ones."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            run = tuple(words[i : i + length])
            if run in seen:
                gone[i : i + length] = [True] * length
            seen.add(run)
        out[key] = [w for w, g in zip(words, gone, strict=True) if not g], sum(gone)
    return out


@pytest.mark.parametrize("length", [20, 7, 2])
def test_equals_brute_force(documents, length):
    """Made-up texts of few different words, pasted together from shared passages."""
    draw = random.Random(length)
    words = ["ha", "he", "Ha", "été", "x", "y."]
    pool = [[draw.choice(words) for _ in range(draw.randrange(1, 3 * length))] for _ in range(12)]
    rows = []
    for i in range(300):
        parts = [w for _ in range(draw.randrange(6)) for w in draw.choice((pool[draw.randrange(12)], [draw.choice(words)]))]
        rows.append((i, "".join(w + draw.choice((" ", "\n", "  ")) for w in parts)))
    rows += [(300, "a " * 500), (301, "a " * 30 + "b"), (302, None), (303, "")]
    found = {r.doc_id: ((r.text or "").split(), r.words_removed) for r in dedup_substrings(documents(rows), length=length).collect()}
    assert found == plain(rows, length)


def test_white_space_of_what_stays_is_kept(documents):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), (2, f"  Start\there.\n{passage}\n\nEnd  here. ")]
    assert {r.doc_id: r.text for r in dedup_substrings(documents(rows)).collect()}[2] == "  Start\there.\nEnd  here. "


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    out = dedup_substrings(docs)
    assert out.columns == [*docs.columns, "words_removed"]
    rows = out.collect()
    assert len(rows) == len(odd_rows)
    story = dict(odd_rows)[1]
    assert [r.text for r in rows if r.doc_id is None] == [story]
    assert [r.text for r in rows if r.doc_id in (1, 2)] == ["", "", ""]
    assert {r.doc_id: r.text for r in rows if r.doc_id in (3, 4, 5, 6, 8)} == {i: t for i, t in odd_rows if i in (3, 4, 5, 6, 8)}
    assert [r.text for r in rows if r.doc_id == 7] == ["word "]
    assert dedup_substrings(documents([])).collect() == []
