"""License names and notices in texts, found by voting along diagonals.

Hashes of all two-word runs of the documents are joined to the places of the
same runs in license templates. Matches of one template at one offset lie on a
diagonal; a name matches where its diagonal is full. For longer notices,
neighbouring diagonals are merged, which allows for words put in or left out,
and a span counts if it covers enough of the template. Votes are the different
places of the template that were met, as a bit mask.

Defined results: a null or wordless text has no matches and score 0; repeated
rows are counted apart only if their ids differ; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.words import ALPHANUMERIC, hashed_words, shingles
from ratewatch.work import WorkTables

RUN_WORDS = 2
# Neighbouring diagonals up to this far apart belong to one copy of a notice.
DIAGONAL_GAP = 4
COVERAGE = 0.6

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of common notices.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word, run, n_words): a row per two-word run, and one at word -1 per document."""

    def runs(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, words, bounds in hashed_words(batch.column("text"), ALPHANUMERIC):
            counts = np.diff(bounds)
            own = np.repeat(ids[first : first + len(counts)], counts)
            word = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
            run = shingles(words, RUN_WORDS)
            inside = word[1:] > 0  # both words belong to one document
            yield {
                "doc_id": np.concatenate([ids[first : first + len(counts)], own[:-1][inside]]),
                "word": np.concatenate([np.full(len(counts), -1), word[:-1][inside]]),
                "run": np.concatenate([np.zeros(len(counts), np.int64), run[inside].view(np.int64)]),
                "n_words": np.concatenate([counts, np.zeros(int(inside.sum()), np.int64)]),
            }

    return map_arrow(docs.select("doc_id", "text"), runs, "doc_id long, word int, run long, n_words int")


def template_runs(spark: SparkSession) -> DataFrame:
    """(run, template, place, runs): every two-word run of the names and notices."""
    rows = []
    for text, label in [*NAMES.items(), *((text, label) for label, text in NOTICES.items())]:
        for _, words, _ in hashed_words(pa.array([text]), ALPHANUMERIC):
            run = shingles(words, RUN_WORDS).view(np.int64).tolist()
            rows += [(r, label, i, len(run)) for i, r in enumerate(run)]
    return spark.createDataFrame(rows, "run long, template string, place int, runs int")


def license_matches(docs: DataFrame) -> DataFrame:
    """Per document its matches: (template, start, coverage), and its word count."""
    votes = word_runs(docs).join(F.broadcast(template_runs(docs.sparkSession)), "run", "left").where("template is not null or word < 0")
    diagonals = votes.groupBy("doc_id", "template", "runs", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.max("n_words").alias("n_words")
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_name = F.col("template").isin(*NAMES.values())
    fresh = is_name | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DIAGONAL_GAP, F.lit(True))
    spans = diagonals.withColumn("span", F.sum(fresh.cast("int")).over(order))
    spans = spans.groupBy("doc_id", "template", "runs", "span").agg(
        F.min("diagonal").alias("start"), F.bit_count(F.bit_or("places")).alias("votes"), F.max("n_words").alias("n_words")
    )
    share = F.least(F.lit(1.0), F.col("votes") / F.col("runs"))
    verified = F.when(is_name, F.col("votes") == F.col("runs")).otherwise(share >= COVERAGE)
    match = F.when(F.col("template").isNotNull() & verified, F.struct("template", "start", share.alias("coverage"), is_name.alias("is_name")))
    return spans.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_list(match).alias("matches"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License names and notices per document; a written table."""
    names = F.filter("matches", lambda m: m.is_name)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.template))), ",")
    starts = F.transform(names, lambda m: m.start.cast("long"))
    found = license_matches(docs).select(
        "doc_id", "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.coverage)), F.lit(0.0)).alias("score"),
    )
    return WorkTables(docs.sparkSession, "licenses").finish(found)


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table."""
    return scan_licenses(read(spark, data_dir, "documents"))
