"""Near-duplicate groups equal those of a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pytest

from ratewatch.llm import ngram_join


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    for a, b in pairs:
        common = len(sets[a] & sets[b])
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(df).collect()}


def variants(seed, n, length):
    """Made-up texts in families whose members differ in a few words."""
    rng = random.Random(seed)
    rows = []
    while len(rows) < n:
        base = [rng.choice("abcdefghij") + str(rng.randrange(30)) for _ in range(rng.randrange(length))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            words = [w if rng.random() > 0.03 else "x" + str(rng.randrange(99)) for w in base]
            rows.append((len(rows) + 1, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows


@pytest.mark.parametrize("block", [2000, 5])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    rows = variants(block, 250, 120)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One\tTWO"), (905, "one"), (906, "é " * 7), (907, "É " * 7)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == all_pairs(rows)


def test_landed_documents_and_empty_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(docs.withColumnRenamed("source", "class")) == all_pairs(rows)
    assert found(docs.limit(0)) == {}


def test_bitmaps_keep_every_link():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 1 << 63, rng.choice([1, 3, 40, 300, 700])).astype(np.uint64) for _ in range(12)]
    sets = base + [np.concatenate([b[: int(len(b) * share)], rng.integers(0, 1 << 63, len(b) // 9).astype(np.uint64)]) for b in base for share in (0.3, 0.8, 0.9, 1)]
    sets = [np.unique(s) for s in sets if len(s)]
    queries = rng.random(len(sets)) < 0.6
    asked, given = ngram_join.may_link(np.array([len(s) for s in sets]), [np.frombuffer(ngram_join.bitmap(s), np.uint64) for s in sets], queries)
    links = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    for i in np.flatnonzero(queries):
        partners = [k for k in range(len(sets)) if k != i and links(sets[i], sets[k])]
        assert not partners or (asked[i] and given[partners].all())
    # Sets that share a third of their shingles at most leave the block.
    assert not (asked | given).all()
