"""Stages keep every clean document, whatever its id, and sequences hold the tokens of the cleaned texts."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from ratewatch.llm.tokens import default_tokenizer


def test_null_and_repeated_ids(spark, tmp_path):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    spark.createDataFrame([("q", text("item", 30))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, text("a"), 1), (None, text("b"), 2), (5, text("c"), 3), (5, text("item", 30), 4), (5, text("d"), 5), (6, text("c"), 6), (None, text("d"), 7), (8, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = lambda stage: sorted(r.component_id for r in stage(spark, docs, str(tmp_path)).collect())
    assert kept(corpus_pipeline.keep_one_of_each_group) == [1, 2, 3, 4, 5, 8]
    assert kept(corpus_pipeline.drop_contaminated) == [1, 2, 3, 5, 6, 7, 8]


def test_sequences_hold_the_cleaned_texts(spark, data_root):
    cleaned, packed = corpus_pipeline.prepare(spark, os.path.join(data_root, "sf0.001"))
    tokenizer, tokens, sequences = Tokenizer.from_file(default_tokenizer()), {}, {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(tokens.get(r.doc_id, [])) and r.length == len(r.ids)
        tokens[r.doc_id] = tokens.get(r.doc_id, []) + r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts and tokens == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 2048
