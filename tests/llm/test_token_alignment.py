"""Groups, links and counts equal those of whole texts, encoded at once and compared byte by byte."""

import os
import random
from collections import Counter, defaultdict

from ratewatch.llm import token_alignment as ta

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_ends(ids, token_bytes):
    ends, at = [], 0
    for i in ids:
        at += len(token_bytes[i])
        ends.append(at)
    return ends


def whole_text(tool, text):
    """(A ids, B ids) of each group."""
    raw = (" " + text).encode()
    a, b = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
    if not text or b"".join(tool.a_bytes[i] for i in a) != raw or b"".join(tool.b_bytes[i] for i in b) != raw:
        return []
    a_ends, b_ends = token_ends(a, tool.a_bytes), token_ends(b, tool.b_bytes)
    groups, start = [], 0
    for end in range(1, len(raw) + 1):
        if end in a_ends and end in b_ends:
            pick = lambda ids, ends: [i for i, e in zip(ids, ends) if start < e <= end]
            groups.append((pick(a, a_ends), pick(b, b_ends)))
            start = end
    return groups


def test_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(ta, "PART_CHARS", 60)
    monkeypatch.setattr(ta, "PART_PAIRS", 40)
    monkeypatch.setattr(ta, "CACHED_WORDS", 50)
    tool = ta.Aligner(*FILES)
    rng = random.Random(9)
    # Made-up texts with split characters, white space of all kinds, and strings of special tokens.
    bits = ["the", "Zürich", "straße", "语言模型", "𝄞𝄞", "é", "é", "1234567", "don't", "x" * 30, "\n", "\n\n", "\t", "  ", " ", "　", "\x1c",
            "\x85", "!?", "...", "<|endoftext|>", "<s>", "<0x41>", "👩‍🚀", "of", "and", "\r\n", "नमस्ते", "\x00", "'s", "​"]
    texts = [None, "", " ", "  ", "a ", " a", "\n", "mark ▁ here", "a▁", "word " * 40]
    texts += ["".join(rng.choice(bits) + " " * rng.choice([0, 1, 1, 2]) for _ in range(rng.randrange(1, 30))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = {r.doc_id: r for r in ta.with_pair_counts(ta.aligned(docs, *FILES), tool.b_size).collect()}

    groups = [whole_text(tool, t or "") for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for some in links for pair in some)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, (g, some) in enumerate(zip(groups, links)):
        r = got[i]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g), repr(texts[i])
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert r.n_links == sum(some.values())
        assert r.n_best == sum(n for p, n in some.items() if counts[p] == highest[p[0]])
        assert r.count_sum == sum(n * counts[p] for p, n in some.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.with_pair_counts(ta.aligned(docs, *FILES), 32000).count() == 0
    blank = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [r.n_links for r in ta.with_pair_counts(ta.aligned(blank, *FILES), 32000).collect()] == [0, 0]


def test_plain_words_need_only_the_model():
    tool, asked = ta.Aligner(*FILES), []
    whole = tool.a

    class Recorder:
        def encode(self, text, **options):
            asked.append(text)
            return whole.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    tool.a = Recorder()
    words = ["word", "word,", "Words", "it's", "(and)", "end.)", "Zürich"]
    assert tool.first_ids(words) == [whole.encode(" " + word, add_special_tokens=False).ids for word in words]
    assert sorted(asked) == ["", " (and)", " Zürich", " it's", ",", ".)"]
