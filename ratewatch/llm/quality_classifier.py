"""A quality score for documents, learnt from labelled ones.

Document statistics go through random Fourier features, which approximate a
Gaussian kernel. Ridge regression on them needs only sums over the training
rows (the normal equations), which every partition adds up by itself. Isotonic
regression then turns raw scores into shares of good documents.

Labelled documents are split by a checksum of their id: one third fits the
scores, one third calibrates them, and one third is held out.

Defined results: a null text counts as empty and gets a score; without labels
every score is 0.5; repeated rows get equal scores; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.words import NON_SPACE, hashed_words, shingles
from ratewatch.work import WorkTables

FOURIER_FEATURES = 256
RIDGE = 1e-3
SCORE_BINS = 1000
HELD_OUT = 1  # remainder of the checksum by 3
# Groups in which partition sums meet before they reach the driver.
SUM_GROUPS = 8

_BYTES = np.arange(256)
# One column per kind of byte.
_KINDS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES >= 128,
        (_BYTES == 32) | (_BYTES == 9),
        _BYTES == 10,
        np.isin(_BYTES, list(b".,;:?'")),
        _BYTES == ord("!"),
        np.isin(_BYTES, list(b"#*$%&|<>@=_~^")),
    ],
    axis=1,
).astype(np.float64)


def statistics(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Statistics of one document from its UTF-8 bytes and word hashes."""
    n, size = len(words), len(text)
    kinds = np.bincount(text, minlength=256) @ _KINDS / max(size, 1)
    runs = shingles(words, 3)
    distinct = len(np.unique(words)) / n if n else 1.0
    fresh_runs = len(np.unique(runs)) / len(runs) if len(runs) else 1.0
    return np.array([*np.sqrt(kinds), np.log1p(n), np.log1p(size / max(n, 1)), distinct, fresh_runs])


def document_statistics(docs: DataFrame) -> DataFrame:
    def measure(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        rows = []
        for first, words, bounds in hashed_words(texts, NON_SPACE):
            for i in range(len(bounds) - 1):
                raw = np.frombuffer(texts[first + i].as_buffer(), dtype=np.uint8)
                rows.append(statistics(raw, words[bounds[i] : bounds[i + 1]]))
        yield {"doc_id": batch.column("doc_id"), "x": rows}

    return map_arrow(docs.select("doc_id", "text"), measure, "doc_id long, x array<double>")


def summed(df: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum of ``terms`` over all batches of ``df``: by partition, by group, then on the driver."""

    def add(function):
        def run(batches):
            total = None
            for batch in batches:
                for part in function(batch):
                    total = part if total is None else total + part
            yield pa.RecordBatch.from_arrays([pa.array([] if total is None else [total.tobytes()], pa.binary())], ["total"])

        return run

    stored = lambda batch: (np.frombuffer(x.as_buffer()) for x in batch.column("total"))
    parts = df.mapInArrow(add(lambda batch: [terms(batch)] if batch.num_rows else []), "total binary")
    rows = parts.repartition(SUM_GROUPS).mapInArrow(add(stored), "total binary").collect()
    return sum(np.frombuffer(r.total) for r in rows) if rows else None


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing fit of ``values`` with the least weighted squared error."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


class QualityModel:
    """Scores rows of document statistics between 0 and 1."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        # The kernel's width grows with the number of statistics.
        self.directions = rng.normal(size=(len(mean), FOURIER_FEATURES)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)
        self.levels = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(np.clip((x - self.mean) / self.scale, -5, 5) @ self.directions + self.phases)
        return np.hstack([z * np.sqrt(2 / FOURIER_FEATURES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.levels)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows (x, y, part): part 0 for the scores, part 2 to calibrate them."""
    train, calibrate = labelled.where("part = 0").select("x", "y"), labelled.where("part = 2").select("x", "y")
    moments = summed(train, lambda b: np.concatenate([[b.num_rows], _matrix(b).sum(0), (_matrix(b) ** 2).sum(0)]))
    if moments is None:
        return None
    n, (total, squares) = moments[0], np.split(moments[1:], 2)
    model = QualityModel(total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 1e-6)))
    size = FOURIER_FEATURES + 1

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = model.features(_matrix(batch))
        return np.concatenate([(z.T @ z).ravel(), z.T @ batch.column("y").to_numpy()])

    sums = summed(train, equations)
    model.weights = np.linalg.solve(sums[: size * size].reshape(size, size) + RIDGE * n * np.eye(size), sums[size * size :])

    def binned(batch: pa.RecordBatch) -> np.ndarray:
        bins = np.minimum((model.raw(_matrix(batch)) * SCORE_BINS).astype(int), SCORE_BINS - 1)
        y = batch.column("y").to_numpy()
        return np.concatenate([np.bincount(bins, minlength=SCORE_BINS), np.bincount(bins, y, SCORE_BINS)]).astype(float)

    sums = summed(calibrate, binned)
    if sums is not None:
        rows, good = np.split(sums, 2)
        used = np.flatnonzero(rows)
        model.levels = ((used + 0.5) / SCORE_BINS, isotonic(good[used] / rows[used], rows[used]))
    else:
        model.levels = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns doc_id, held_out, score, predicted for every document; a written table."""
    work = WorkTables(docs.sparkSession, "quality")
    measured = work.write(document_statistics(docs), "statistics")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labelled = measured.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("y")), "doc_id")
    model = fit(work.write(labelled.select("x", "y", part.alias("part")).where(F.col("part") != HELD_OUT), "labelled"))

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        values = model.score(_matrix(batch)) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
        yield {"doc_id": batch.column("doc_id"), "score": values}

    scored = map_arrow(measured, score, "doc_id long, score double")
    return work.finish(
        scored.select("doc_id", (part == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table with a model fitted on its ``labels``."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
