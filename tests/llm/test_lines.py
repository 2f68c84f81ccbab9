import random
import tracemalloc

import numpy as np
import pyarrow as pa

from martlet.llm.lines import dedup_lines, split_lines
from martlet.llm.repeats import _settle
from tests.llm.conftest import SENTENCES


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_lines_join_to_the_text():
    for text in ("", "a", "a\n", "\n\na. b! c?\nd. ", "no end. "):
        assert "".join(split_lines(text)) == text


def test_later_passages_go_and_the_rest_stays(documents):
    passage = " ".join(SENTENCES[:4])
    first, second = f"Start here.\n{passage}\nEnd here.", f"Other start.\nMore of it. {passage}\nOther end."
    two_lines = f"{SENTENCES[0]}\n{SENTENCES[1]}\nSomething else follows them in this text."
    found = texts(dedup_lines(documents([(1, first), (2, second), (3, two_lines)])))
    assert found[1] == first
    assert found[2] == "Other start.\nMore of it. Other end."
    assert found[3] == two_lines


def test_a_repeated_line_keeps_its_first_window(documents):
    line = "The same words again and again.\n"
    out = dedup_lines(documents([(1, line * 9)])).first()
    assert (out.text, out.lines_removed) == (line * 3, 6)


def test_odd_rows_stay_and_columns_keep_their_order(documents, odd_rows):
    docs = documents(odd_rows)
    out = dedup_lines(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(odd_rows)
    story = dict(odd_rows)[1]
    assert sorted(r.text for r in rows if r.doc_id in (None, 1, 2)) == ["", "", "", story]
    assert [r.text for r in rows if r.doc_id is None] == [story]
    assert {r.doc_id: r.text for r in rows if r.doc_id in (3, 4, 5, 6, 7, 8)} == {
        i: t for i, t in odd_rows if i in (3, 4, 5, 6, 7, 8)
    }
    assert dedup_lines(documents([])).collect() == []


def test_fifty_copied_words_are_found_wherever_they_begin_and_end(documents):
    """Made-up words; the copies lie inside sentences without an end, or among short ones."""
    draw = random.Random(5)

    def words(count):
        return [f"{draw.choice('abcdefgh')}{draw.randrange(10**6)}" for _ in range(count)]

    rows, kept = [], {}
    for i in range(0, 600, 2):
        passage = words(50)
        for at in range(draw.randrange(9), 50, draw.choice((4, 9, 17, 60))):
            passage[at] += "."
        around = [" ".join(words(draw.randrange(30))) for _ in range(4)]
        copy = " ".join(passage)
        rows += [(i, f"{around[0]} {copy} {around[1]}"), (i + 1, f"{around[2]} {copy} {around[3]}")]
        kept[i + 1] = len(rows[-1][1].split()) - 25
    found = texts(dedup_lines(documents(rows)))
    assert all(found[i] == text for i, text in rows if i % 2 == 0)
    assert all(len(found[i].split()) <= most for i, most in kept.items())


def test_short_phrases_inside_sentences_stay(documents):
    phrase = "in the northern provinces of the old kingdom and in all of its many harbour towns along the coast"
    rows = [(1, f"Trade grew {phrase} for years."), (2, f"Nobody had expected snow {phrase} that week.")]
    assert texts(dedup_lines(documents(rows))) == dict(rows)


def test_search_holds_little_more_than_its_windows():
    count = 1 << 20
    rows = pa.record_batch({"doc": [1], "version": pa.array([1], pa.int32())})
    tracemalloc.start()
    try:
        at = np.arange(count, dtype=np.int32)
        found = [(np.zeros(count, np.int32), np.arange(count), at, at)]
        del at
        first = next(iter(_settle(rows, np.zeros(1, np.int64), found, 3)))
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert first.num_rows < count / 8
    assert held < 40 * count and most < 80 * count
