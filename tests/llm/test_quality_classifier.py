"""Held-out accuracy, and tables without labels."""

import os

import numpy as np

from ratewatch.llm import quality_classifier as quality


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert ranked > 0.95 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, labels).collect()] == [0.5] * 4
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 4)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, labels).collect())


def test_isotonic():
    assert quality.isotonic(np.array([1.0, 0.0, 2.0]), np.array([1.0, 3.0, 1.0])).tolist() == [0.25, 0.25, 2.0]
