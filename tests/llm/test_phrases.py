import random
import re
from collections import Counter

import pytest

from martlet.llm import phrases
from martlet.llm.phrases import collocations, frequent_phrases


def plain_counts(rows):
    counts = {}
    for lang, text in rows:
        of = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            of[()] += len(words)
            of.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def plain(rows, support, top):
    out = []
    for lang, f in plain_counts(rows).items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in frequent.items():
            inside = any(
                len(q) > len(p) and b >= a and p in {q[i : i + len(p)] for i in range(len(q))} for q, b in frequent.items()
            )
            if not inside:
                score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts from few words, so that phrases repeat."""
    draw = random.Random(3)
    words = ["the", "The", "new", "york", "of", "état", "ÉTAT", "x", "a-b", "city"]
    texts = [
        "".join(draw.choice(words[: draw.randrange(2, 11)]) + draw.choice((" ", " ", "\t", "  ", ", ", ".\n", "?")) for _ in range(draw.randrange(60)))
        for _ in range(400)
    ]
    return [(draw.choice(("en", "fr", None, "und")), t) for t in texts] + [("en", None), ("es", ""), ("en", "new " * 3000)]


@pytest.mark.parametrize("sample", [0.0, 0.1, 1.0])
def test_equals_brute_force(documents, rows, sample):
    """Also where the sample proposes nothing, so that every border fails."""
    docs = documents(rows, "lang string, text string").repartition(3)
    found = collocations(docs, top=40, support=12, sample=sample).collect()
    assert sorted(map(tuple, found)) == plain(rows, 12, 40)


def test_chance_hits_in_the_bit_table_lose_nothing(documents, monkeypatch):
    """Half of the made-up phrases are in single documents that the sample mostly lacks,
    and the table is so small that many of these seem to be proposed."""
    monkeypatch.setattr(phrases, "_BITS", 15)
    draw = random.Random(5)
    rows = []
    for i in range(300):
        own = [f"w{i}-{k}" for k in range(6)]
        rows.append(("en", " . ".join(" ".join(draw.choice((own, own[::-1]))) for _ in range(30))))
    found = frequent_phrases(documents(rows, "lang string, text string").repartition(3), support=10, sample=0.3).collect()
    expected = {" ".join(p): a for p, a in plain_counts(rows)["en"].items() if a >= 10 or not p}
    expected[""] = sum(len(text.replace(".", " ").split()) for _, text in rows)
    assert sorted((r.phrase, r.times) for r in found) == sorted(expected.items())


def test_counts_are_complete(documents, rows):
    found = frequent_phrases(documents(rows, "lang string, text string"), support=5).collect()
    expected = {
        (lang, " ".join(p)): a for lang, of in plain_counts(rows).items() for p, a in of.items() if a >= 5 or not p
    }
    assert {(r.lang, r.phrase): r.times for r in found} == {k: v for k, v in expected.items() if k[0] != "es"} | {("es", ""): 0}
    assert len(found) == len({(r.lang, r.phrase) for r in found})


def test_empty_tables(documents):
    assert collocations(documents([], "lang string, text string")).collect() == []
