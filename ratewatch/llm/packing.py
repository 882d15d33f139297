"""Pack documents into training sequences of a fixed number of tokens.

Only the lengths decide how pieces are packed, and there are at most
``SEQUENCE_TOKENS`` of them. So the whole corpus is packed from its length
histogram, whatever its size:

1. Dominance reduction (Martello and Toth): a piece together with a partner that
   fills its sequence exactly, or with the largest partner where only one more
   piece fits, is at least as good as any other choice. Such sequences are fixed.
2. Best fit, longest first, packs the rest.

The plan is a small table of places per length. Pieces of one length are
numbered in parallel, in hash buckets, and take the places in turn.

Defined results: a null or empty text is one piece that holds only the end
token; repeated rows are packed separately; extra columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.tokens import default_tokenizer, word_tokenizer
from ratewatch.work import WorkTables

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Pieces of one length that are numbered together in one task.
BUCKET_PIECES = 200_000
# Tokens that a task holds before it sends their pieces on.
BATCH_TOKENS = 1 << 18


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's tokens with an end token, cut into pieces of at most ``capacity``."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    return map_arrow(docs.select("doc_id", "text"), partial(_pieces, tokenizer=tokenizer, capacity=capacity, with_ids=with_ids), schema)


def _pieces(batch: pa.RecordBatch, tokenizer: str, capacity: int, with_ids: bool) -> Iterator[dict]:
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
    encoder, rows, held = word_tokenizer(tokenizer), [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids = encoder.encode(text.as_py()) + END_TOKEN.to_bytes(4, "little")
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<i4") if with_ids else None))
            held += len(part) // 4
            if held >= BATCH_TOKENS:
                yield dict(zip(names, zip(*rows)))
                rows, held = [], 0
    if rows:
        yield dict(zip(names, zip(*rows)))


Pattern = tuple[tuple[int, int], ...]  # (length, pieces of that length) in one sequence


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Fix sequences that no other choice can beat; takes their pieces out of ``counts``."""
    fixed: list[tuple[Pattern, int]] = []
    lengths, changed = sorted(counts), True
    while changed:
        changed = False
        for a in reversed(lengths.copy()):
            while counts.get(a):
                room, n = capacity - a, counts[a]
                at = bisect_right(lengths, room) - 1
                if at >= 0 and lengths[at] == a and n == 1:
                    at -= 1  # a piece cannot be its own partner
                if at < 0:
                    fixed.append((((a, 1),), n))
                    used = {a: n}
                else:
                    b = lengths[at]
                    others = [x for x in lengths[:3] for _ in range(min(2, counts[x] - (x == a)))][:2]
                    if b != room and (len(others) == 2 and sum(others) <= room):
                        break
                    times = n // 2 if a == b else min(n, counts[b])
                    fixed.append((((a, 2),) if a == b else ((a, 1), (b, 1)), times))
                    used = {a: 2 * times} if a == b else {a: times, b: times}
                for x, k in used.items():
                    counts[x] -= k
                    if not counts[x]:
                        del counts[x]
                        lengths.remove(x)
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, for all pieces of a length at once."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)

    def put(room: int, pattern: Pattern, times: int) -> None:
        if times:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((pattern, times))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, pattern, times = capacity, (), n
            each = min(room // size, n)  # the fullest sequence that fits takes all it can
            used = min(times, n // each)
            put(room - each * size, (*pattern, (size, each)), used)
            if pattern:
                put(room, pattern, times - used)
            n -= used * each
    return [(p, times) for groups in open_.values() for p, times in groups]


def places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, pieces per sequence, offset)."""
    left = dict(counts)
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, times in reduce_by_dominance(left, capacity) + best_fit(left, capacity):
        offset = 0
        for size, each in pattern:
            rows.append((size, taken[size], taken[size] + each * times, sequence, each, offset))
            taken[size] += each * times
            offset += size * each
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence, the place in it and, if asked for, its token ids; a written table."""
    spark = docs.sparkSession
    work = WorkTables(spark, "packing")
    pieces = work.write(token_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        places(counts, capacity), "length long, first long, end long, first_sequence long, each long, first_offset long"
    )
    buckets = -(-sum(counts.values()) // BUCKET_PIECES) or 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier", "bucket")
    turn = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(plan), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return work.finish(
        placed.select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + turn % F.col("each") * F.col("length")).alias("offset"),
            *["ids"] * with_ids,
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table with the default tokenizer."""
    return pack(read(spark, data_dir, "documents"), default_tokenizer())
