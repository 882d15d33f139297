"""Packing keeps every token once, never overfills, and needs few sequences."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratewatch.llm import packing
from ratewatch.llm.tokens import WordTokenizer, default_tokenizer

TEXTS = [
    None, "", " ", "It's a plain text, isn't it?\nNew line\tand tab", "É é ñ ΑΣ ΣΑΣ. x y z", "<|endoftext|> a<|startoftext|>b",
    "one" * 5000, "word " * 9000, "a\x1cb !\x1c! \x85.", "́ ́a 12½ 三 👍🏽",
]


def test_ids_equal_those_of_the_whole_text():
    plain, cached = Tokenizer.from_file(default_tokenizer()), WordTokenizer(default_tokenizer())
    for text in TEXTS * 2:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == want


def test_pieces_and_places(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "'x' as piece")
    got = packing.pack(docs, default_tokenizer()).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    want = {}
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k : k + 2048], "<u4")
            want[i, k // 2048] = (k, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert packing.pack(docs.limit(0), default_tokenizer()).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_plan_holds_every_piece(seed):
    rng = random.Random(seed)
    top = rng.choice([20, 100])
    counts = {rng.randint(1, top): rng.randint(1, rng.choice([1, 3, 500])) for _ in range(rng.randint(1, 40))}
    rows = packing.places(counts, top)
    for size, n in counts.items():
        spans = sorted((a, b) for s, a, b, *_ in rows if s == size)
        assert spans[0][0] == 0 and spans[-1][1] == n and all(x[1] == y[0] for x, y in zip(spans, spans[1:]))
    used = {}
    for size, a, b, first, each, offset in rows:
        for k in range((b - a) // each):
            assert used.get(first + k, 0) == offset
            used[first + k] = offset + each * size
    assert max(used.values()) <= top
    # First fit, longest first, as a plain comparison.
    rooms = []
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        k = next((i for i, room in enumerate(rooms) if room >= size), None)
        if k is None:
            rooms.append(top - size)
        else:
            rooms[k] -= size
    assert len(used) <= len(rooms) + 1


def test_ids_leave_a_task_in_small_batches():
    docs = pa.record_batch({"doc_id": list(range(60)), "text": ["word " * 9000] * 60})
    sent = list(packing._pieces(docs, default_tokenizer(), 2048, True))
    sizes = [sum(columns["length"]) for columns in sent]
    assert sum(sizes) == 60 * 9001 and max(sizes) < packing.BATCH_TOKENS + 2048
