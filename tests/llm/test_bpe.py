import os
import random

import pytest

from martlet.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_words_are_encoded_as_in_the_text(ranks):
    rng, model = random.Random(3), bpe.encoding(ranks)
    parts = ["a", "B", "é", "1", "½", " ", " ", "\n", "\t", "\r", "'s", "'", "!", "..", ",", ".", "\xa0", "\x1c", "\0", "中", "_"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        words = bpe.split_words(text)
        assert "".join(words) == text
        assert sum((model.encode_ordinary(x) for x in words), []) == model.encode_ordinary(text)


@pytest.mark.parametrize("block", [bpe.BLOCK_CHARS, 1])
def test_round_trip(documents, odd_rows, ranks, monkeypatch, block):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block)
    model = bpe.encoding(ranks)
    found = bpe.encode_documents(documents(odd_rows), ranks).collect()
    key = lambda x: (x[0] or 0, x[2])
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=key) == sorted(
        ((i, model.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_rows), key=key
    )
    assert bpe.encode_documents(documents([]), ranks).collect() == []
