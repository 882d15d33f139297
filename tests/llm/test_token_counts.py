"""Counts after edits equal those of encoding the edited text anew."""

import random

import pytest

from ratewatch.llm import token_counts
from ratewatch.llm.tokens import default_tokenizer, word_tokenizer


@pytest.mark.parametrize("seed", range(5))
def test_edits(monkeypatch, seed):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 7)
    rng, path = random.Random(seed), default_tokenizer()
    text = lambda n: "".join(rng.choice(["word", "it's", " ", " ", "\n", "é", "42", ", "]) for _ in range(n))
    for _ in range(60):
        now = text(rng.randrange(80))
        tree = token_counts.CountTree(now, path)
        for _ in range(12):
            a = rng.randint(0, len(now))
            b, new = rng.randint(a, min(len(now), a + rng.choice([0, 3, 40]))), text(rng.choice([0, 1, 5]))
            tree.edit(a, b, new)
            now = now[:a] + new + now[b:]
            assert tree.text == now and tree.total == len(word_tokenizer(path).encode(now)) // 4


def test_repeated_lines(spark):
    long = "some words here " * 400
    rows = [(1, f"{long}\nsame line\nother\nsame line\n\n\nsame line"), (2, None), (3, ""), (4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_with_edits(docs).collect()}
    assert (got[1].n_edits, got[1].n_tokens - got[1].n_tokens_after) == (2, 4)
    assert 0 < got[1].encoded_chars < len(long) / 2
    assert [got[i].n_tokens for i in (2, 3, 4)] == [0, 0, 1]
    assert token_counts.count_with_edits(docs.limit(0)).count() == 0
