"""Benchmark passages in training documents, found in a positional inverted index.

The index is split by documents: each block holds, for every indexed word, the
sorted list of its positions in the block. A benchmark window is looked up by
intersecting the lists of its words, each shifted by the word's offset in the
window, from the rarest word of the block on; most windows end at an empty
list. Exact phrases are what is left; windows whose three rarest words stand
within ``slop`` places of a phrase match are reported as near.

Defined results: a null or wordless text has no words and no hits; a wordless
benchmark item matches nothing; repeated item ids count once; extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.words import ALPHANUMERIC, hashed_words
from ratewatch.work import WorkTables

WINDOW_WORDS = 13
SLOP = 3
BLOCK_WORDS = 1 << 20
# Benchmark text looked up in one pass; a larger benchmark takes several.
PASS_CHARS = 1 << 26
INDEX = "doc_ids array<long>, n_words array<int>, terms binary, ends binary, positions binary"


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Index blocks of ``docs``; with a sorted ``vocabulary`` of word hashes, of those words only."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(ids: list, counts: list, words: list) -> dict:
        known = shared.value
        lengths, tokens = np.concatenate(counts), np.concatenate(words)
        # A gap after each document keeps phrases and near matches inside it.
        gaps = np.repeat(np.arange(len(lengths)) * (WINDOW_WORDS + SLOP), lengths)
        positions = np.arange(len(tokens)) + gaps
        if known is not None:
            at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            keep = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            tokens, positions = tokens[keep], positions[keep]
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        last = np.flatnonzero(np.concatenate([tokens[1:] != tokens[:-1], np.ones(min(1, len(tokens)), bool)]))
        return {
            "doc_ids": [pa.concat_arrays(ids).to_pylist()],
            "n_words": [lengths],
            "terms": [tokens[last].tobytes()],
            "ends": [(last + 1).astype(np.int64).tobytes()],
            "positions": [positions[order].astype(np.int64).tobytes()],
        }

    def blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, counts, words, held = [], [], [], 0
        for first, hashes, bounds in hashed_words(batch.column("text"), ALPHANUMERIC):
            ids.append(batch.column("doc_id").slice(first, len(bounds) - 1))
            counts.append(np.diff(bounds))
            words.append(hashes)
            held += len(hashes)
            if held >= BLOCK_WORDS:
                yield block(ids, counts, words)
                ids, counts, words, held = [], [], [], 0
        if ids:
            yield block(ids, counts, words)

    return map_arrow(docs.select("doc_id", "text"), blocks, INDEX)


def benchmark_windows(items: pa.Table, size: int = WINDOW_WORDS) -> list[tuple[str, np.ndarray]]:
    """(item id, word hashes of its windows as rows); an item of fewer words is one window."""
    windows = []
    texts = items.column("text").combine_chunks()
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        ids = items.column("item_id").to_pylist()
        for first, hashes, bounds in hashed_words(array, ALPHANUMERIC):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b > a:
                    windows.append((ids[first + i], np.lib.stride_tricks.sliding_window_view(hashes[a:b], min(size, b - a))))
    return windows


def search_index(index: DataFrame, windows: list[tuple[str, np.ndarray]], slop: int = SLOP) -> DataFrame:
    """Per document its word count and matches: (item, start, words, exact)."""
    terms = np.unique(np.concatenate([w.ravel() for _, w in windows] or [np.zeros(0, np.uint64)]))
    by_length: dict[int, tuple[list, list]] = {}
    for item, rows in windows:
        owners, codes = by_length.setdefault(rows.shape[1], ([], []))
        owners += [item] * len(rows)
        codes.append(np.searchsorted(terms, rows))
    queries = [(owners, np.concatenate(codes)) for owners, codes in by_length.values()]
    shared = index.sparkSession.sparkContext.broadcast((terms, queries))

    def matches(terms_here, ends, positions) -> Iterator[tuple[str, int, int, bool]]:
        terms, queries = shared.value
        at = np.minimum(np.searchsorted(terms_here, terms), max(len(terms_here) - 1, 0))
        there = terms_here[at] == terms if len(terms_here) else np.zeros(len(terms), bool)
        stop = np.where(there, ends[at], 0) if len(ends) else np.zeros(len(terms), int)
        start = np.where(there & (at > 0), ends[at - 1], 0) if len(ends) else stop
        lengths = stop - start
        for owners, codes in queries:
            sizes = lengths[codes]
            for w in np.flatnonzero(sizes.min(axis=1) > 0):
                found = near = None
                for turn, k in enumerate(np.argsort(sizes[w], kind="stable")):
                    starts = positions[start[codes[w, k]] : stop[codes[w, k]]] - k
                    if found is None:
                        found = near = starts
                        continue
                    if turn < 3:
                        right = np.minimum(np.searchsorted(starts, near), len(starts) - 1)
                        left = np.maximum(right - 1, 0)
                        near = near[np.minimum(abs(starts[right] - near), abs(starts[left] - near)) <= slop]
                    if len(found):
                        found = found[starts[np.minimum(np.searchsorted(starts, found), len(starts) - 1)] == found]
                    if not len(found) and (turn >= 2 or not len(near)):
                        break
                for p in found:
                    yield owners[w], int(p), codes.shape[1], True
                if codes.shape[1] >= 3:
                    for p in near[~np.isin(near, found)]:
                        yield owners[w], int(p), codes.shape[1], False

    def search(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            n_words = np.array(row["n_words"], dtype=np.int64)
            first = np.concatenate([[0], np.cumsum(n_words + WINDOW_WORDS + SLOP)])
            found: list[list] = [[] for _ in n_words]
            arrays = (np.frombuffer(row[k], t) for k, t in (("terms", np.uint64), ("ends", np.int64), ("positions", np.int64)))
            for item, p, size, exact in matches(*arrays):
                doc = max(0, int(np.searchsorted(first, p, side="right")) - 1)
                found[doc].append({"item_id": item, "start": p - int(first[doc]), "words": size, "exact": exact})
            yield {"doc_id": row["doc_ids"], "n_words": n_words, "matches": found}

    return map_arrow(index, search, "doc_id long, n_words long, matches array<struct<item_id: string, start: long, words: int, exact: boolean>>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words covered by benchmark windows and the items they come from.

    A document is contaminated if at least a twentieth of its words is covered.
    The result is a written table.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes, found = -(-chars // PASS_CHARS) or 1, None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i) if passes > 1 else items
        windows = benchmark_windows(part.toArrow())
        vocabulary = np.unique(np.concatenate([w.ravel() for _, w in windows] or [np.zeros(0, np.uint64)]))
        index = work.write(build_index(docs, vocabulary), f"index{i}")
        one = search_index(index, windows)
        found = one if found is None else found.unionByName(one)
    if passes > 1:
        found = found.groupBy("doc_id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return work.finish(map_arrow(found, _coverage, COVERAGE))


COVERAGE = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_near_items long"


def _coverage(batch: pa.RecordBatch) -> Iterator[dict]:
    rows = []
    for doc_id, n_words, matches in zip(*(c.to_pylist() for c in batch.columns)):
        hit = end = 0
        for start, stop in sorted((m["start"], m["start"] + m["words"]) for m in matches if m["exact"]):
            hit += max(0, stop - max(start, end))
            end = max(end, stop)
        items = sorted({m["item_id"] for m in matches if m["exact"]})
        near = {m["item_id"] for m in matches}.difference(items)
        rows.append((doc_id, n_words, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0 and 20 * hit >= n_words, len(near)))
    names = [c.split()[0] for c in COVERAGE.split(", ")]
    yield dict(zip(names, zip(*rows) if rows else [()] * len(names)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the whole ``documents`` table against the whole ``benchmark`` table."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
