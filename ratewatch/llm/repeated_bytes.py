"""Removal of every byte that lies in a string of ``PASSAGE`` bytes found more than once.

The search is a suffix sort by prefix doubling, over places that are thinned out
first. A place is where an 8-byte string has the smallest hash among ``SPAN``
neighbours; such places depend on the bytes around them only, so equal passages
have equal places. The stretch from one place to the next is a phrase. Every
passage of ``PASSAGE`` bytes holds ``PHRASES`` whole phrases from its first place on.

1. A place's first rank is the hash of its phrase. Spark sorts the places by rank,
   those with a rank of their own drop out, and the others are ranked anew by the
   pair of their rank and that of the place one, then two phrases on.
2. A place stands for up to ``SPAN`` passages, those with their first place there. All
   of them hold the ``AHEAD`` bytes from the place on, so these are its last rank. If
   the whole stretch of text that the passages cover occurs again, all of them are
   repeated. Where only ranks agree, one example of each stretch lists its passages one
   by one, and equal ones are counted.

Texts are grouped first, so copies are searched once, and a text with copies is
repeated as a whole. Strings are compared by two 64-bit hashes of their bytes.

Defined results: a null text counts as empty; a text below ``PASSAGE`` bytes stays
whole; rows with equal ids are judged by their own texts, and repeated rows are copies
of each other; extra columns are ignored. The kept bytes are binary, since a cut may
fall inside a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.words import mix
from ratewatch.work import WorkTables

PASSAGE = 400
GRAM = 8
# Passages of one place fit the bits of a long.
SPAN = 64
AHEAD = PASSAGE - SPAN + 1
# Of the bytes between a passage's first and last place, a phrase takes SPAN at most.
PHRASES = 4
assert PASSAGE - GRAM + 2 - 2 * SPAN > PHRASES * SPAN

# Long texts are read in pieces, with enough of their neighbours for every string that starts in them.
PIECE = 1 << 16
CUT_BYTES = 1 << 24
MARGIN = PASSAGE + 2 * SPAN
_PLACES = np.uint64((1 << 17) - 1)
_POWERS = np.multiply.accumulate(np.full(PIECE + 2 * MARGIN, 0x9E3779B97F4A7C15, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(PIECE + 2 * MARGIN, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    grams = np.empty(max(len(raw) - GRAM + 1, 0), np.uint64)
    for shift in range(min(GRAM, len(grams))):
        whole = (len(raw) - shift) // GRAM * GRAM
        grams[shift::GRAM] = raw[shift : shift + whole].view("<u8")
    return mix(grams + np.uint64(1))


class Piece:
    """Hashes of the strings that start in ``raw[start:start + PIECE]``."""

    def __init__(self, raw: np.ndarray, start: int) -> None:
        self.low = max(0, start - SPAN)
        self.grams = _gram_hashes(raw[self.low : start + PIECE + MARGIN])
        self.sums = np.zeros(len(self.grams) + 1, np.uint64)
        np.cumsum(self.grams * _POWERS[: len(self.grams)], out=self.sums[1:])

    def strings(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings whose 8-byte parts start from ``first`` to before ``end``."""
        first, end = first - self.low, end - self.low
        return mix((self.sums[end] - self.sums[first]) * _INVERSES[first])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """The places, and for each the first of the spans that have their smallest hash there."""
        least = (self.grams & ~_PLACES) | np.arange(len(self.grams), dtype=np.uint64)
        have = 1
        while have < SPAN:
            step = min(have, SPAN - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        at = (least & _PLACES).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        return at[first] + self.low, first + self.low


def places(raw: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The places of a text: the hash of their phrase, and the passages that they stand for."""
    for start in range(0, len(raw) - PASSAGE + 1, PIECE):
        piece = Piece(raw, start)
        at, first = piece.places()
        after = np.minimum(first[1:], len(raw) - PASSAGE + 1)
        own = np.flatnonzero((at[:-1] >= start) & (at[:-1] < start + PIECE))
        if len(own):
            width = np.maximum(after[own] - first[own], 0)
            end = np.where(width > 0, first[own] + width + PASSAGE - GRAM, first[own])
            ahead = np.minimum(at[own] + AHEAD, len(raw)) - GRAM + 1
            yield {
                "rank": piece.strings(at[own], at[own + 1]).view(np.int64),
                "ahead": piece.strings(at[own], np.maximum(ahead, at[own])).view(np.int64),
                "whole": piece.strings(first[own], end).view(np.int64),
                "first": first[own],
                "width": width,
            }


def _text_places(batch: pa.RecordBatch) -> Iterator[dict]:
    waiting, size = [], 0
    for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
        place = 0
        for found in places(np.frombuffer(text.as_buffer(), np.uint8)):
            n = len(found["rank"])
            waiting.append(found | {"doc": np.full(n, doc), "place": np.arange(place, place + n)})
            place, size = place + n, size + n
            if size >= PIECE:
                yield {k: np.concatenate([w[k] for w in waiting]) for k in waiting[0]}
                waiting, size = [], 0
    if waiting:
        yield {k: np.concatenate([w[k] for w in waiting]) for k in waiting[0]}


def with_shared_rank(ranked: DataFrame) -> DataFrame:
    """Sort the places by rank and drop those that share theirs with no other.

    Rows at either end of a partition stay, as their neighbours are out of sight.
    The order is by rank and place, so a frequent rank spreads over many partitions.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, linked = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            rank = rows.column("rank").to_numpy()
            equal = np.concatenate([[linked], rank[1:] == rank[:-1]])
            yield rows.slice(0, len(rank) - 1).filter(pa.array(equal[:-1] | equal[1:]))
            held, linked = rows.slice(len(rank) - 1), bool(equal[-1])
        if held is not None:
            yield held

    return ranked.repartitionByRange("rank", "doc", "place").sortWithinPartitions("rank").mapInArrow(shared, ranked.schema)


def candidates(found: DataFrame, work: WorkTables) -> DataFrame:
    """The places whose next PHRASES phrases occur again elsewhere, by prefix doubling."""
    length = 1
    while True:
        found = work.write(with_shared_rank(found), f"rank{length}")
        work.drop("places" if length == 1 else f"rank{length // 2}")
        if length == PHRASES:
            return found
        further = Window.partitionBy("doc").orderBy("place").rangeBetween(length, length)
        found = found.withColumn("further", F.max("rank").over(further)).where("further IS NOT NULL")
        found = found.withColumn("rank", F.xxhash64("rank", "further")).drop("further")
        length *= 2


def _listed_passages(batch: pa.RecordBatch) -> Iterator[dict]:
    """Every passage of the listed places, with a hash of its bytes."""
    for doc, text, listed in zip(*(batch.column(k) for k in ("doc", "text", "listed"))):
        raw = np.frombuffer(text.as_buffer(), np.uint8)
        rank, first, width, known = (listed.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        order = np.argsort(first, kind="stable")
        for start in range(0, len(raw), PIECE):
            some = order[np.searchsorted(first, start, sorter=order) : np.searchsorted(first, start + PIECE, sorter=order)]
            if not len(some):
                continue
            one = np.repeat(some, width[some])
            bit = np.arange(len(one)) - np.repeat(np.cumsum(width[some]) - width[some], width[some])
            at = first[one].astype(np.int64) + bit
            yield {
                "rank": rank[one],
                "passage": Piece(raw, start).strings(at, at + PASSAGE - GRAM + 1).view(np.int64),
                "doc": np.full(len(one), doc.as_py()),
                "first": first[one],
                "bit": bit,
                "known": known[one],
            }


def repeated_starts(texts: DataFrame, work: WorkTables) -> DataFrame:
    """(doc, first, starts): bit k of ``starts`` is set if the passage from byte ``first + k`` on occurs again."""
    schema = "doc long, place long, first int, width int, rank long, ahead long, whole long"
    found = work.write(map_arrow(texts.select("doc", "text"), _text_places, schema), "places")
    found = candidates(found, work).where("width > 0").withColumn("rank", F.col("ahead")).drop("ahead", "place")

    stretches = found.groupBy("rank", "whole").agg(F.min(F.struct("doc", "first", "width")).alias("at"), (F.count("*") > 1).alias("known"))
    stretches = work.write(stretches, "stretches")
    again = found.join(stretches.where("known"), ["rank", "whole"], "left_semi")
    again = again.select("doc", "first", F.expr("shiftrightunsigned(-1L, 64 - width)").alias("starts"))

    open_ranks = stretches.groupBy("rank").agg(F.count("*").alias("n"), F.every("known").alias("all_known")).where("n > 1 AND NOT all_known")
    listed = stretches.join(open_ranks, "rank", "left_semi").select("at.doc", F.struct("rank", "at.first", "at.width", "known").alias("one"))
    listed = listed.groupBy("doc").agg(F.collect_list("one").alias("listed"))
    schema = "rank long, passage long, doc long, first int, bit int, known boolean"
    passages = work.write(map_arrow(texts.select("doc", "text").join(listed, "doc"), _listed_passages, schema), "passages")
    equal = passages.groupBy("rank", "passage").agg(F.count("*").alias("n"), F.every("known").alias("all_known")).where("n > 1 AND NOT all_known")
    some = passages.where("NOT known").join(equal, ["rank", "passage"], "left_semi")
    some = some.groupBy("doc", "first").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("starts"))
    return again.unionByName(some)


def _without(raw: np.ndarray, starts: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes and runs, and the rest, for the passages that begin at ``starts``."""
    edges = np.zeros(len(raw) + 1, np.int32)
    edges[starts] += 1
    edges[starts + PASSAGE] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), raw[~gone].tobytes()


def _cut(batch: pa.RecordBatch) -> Iterator[dict]:
    """Remove the bytes of the repeated passages from each text."""
    digests, rows, size = batch.column("digest"), [], 0
    for row, (text, copies, found) in enumerate(zip(*(batch.column(k) for k in ("text", "copies", "found"))), 1):
        raw = np.frombuffer(text.as_buffer(), np.uint8)
        if copies.as_py() > 1:
            cut = len(raw), 1, b""
        elif found.is_valid:
            first, starts = found.values.field(0).to_numpy(), found.values.field(1).to_numpy()
            place, bit = np.nonzero(starts[:, None] >> np.arange(SPAN) & 1)
            cut = _without(raw, np.unique(first[place].astype(np.int64) + bit))
        else:
            cut = 0, 0, raw.tobytes()
        rows.append((*cut, hashlib.sha256(cut[2]).hexdigest()))
        size += len(raw)
        if size > CUT_BYTES or row == batch.num_rows:
            names = ("n_removed", "n_spans", "kept", "kept_sha256")
            yield {"digest": digests.slice(row - len(rows), len(rows)), **dict(zip(names, zip(*rows)))}
            rows, size = [], 0


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's remaining bytes (``kept``), with their digest and the removed bytes and runs."""
    work = WorkTables(docs.sparkSession, "repeated_bytes")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    long_enough = F.col("n_bytes") >= PASSAGE
    texts = rows.where(long_enough).groupBy("text").agg(F.count("*").alias("copies"))
    texts = work.write(texts.select(F.monotonically_increasing_id().alias("doc"), "text", "copies"), "texts")

    found = repeated_starts(texts, work).groupBy("doc").agg(F.collect_list(F.struct("first", "starts")).alias("found"))
    cut = texts.join(found, "doc", "left").withColumn("digest", F.sha2("text", 256))
    cut = work.finish(map_arrow(cut, _cut, "digest string, n_removed long, n_spans long, kept binary, kept_sha256 string"))

    short = rows.where(~long_enough).select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.col("text").cast("binary").alias("kept"), F.sha2("text", 256).alias("kept_sha256"),
    )
    others = rows.where(long_enough).select("doc_id", "n_bytes", F.sha2("text", 256).alias("digest"))
    return others.join(cut, "digest").select(*short.columns).unionByName(short)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document of the whole ``documents`` table."""
    return without_repeated_passages(read(spark, data_dir, "documents")).drop("kept")
