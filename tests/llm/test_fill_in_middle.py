"""Training texts equal those of a plain rule, and give back the texts they were made from."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ratewatch.llm import fill_in_middle as fim


def expected(doc_id, text, rate, suffix_first):
    text = text or ""
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * k : 8 * k + 8], 16) for k in range(4))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_rule(spark, monkeypatch):
    monkeypatch.setattr(fim, "SLICE_BYTES", 50)
    rng = random.Random(3)
    # Made-up texts: line breaks in odd places, marks and pieces of marks, letters of several bytes.
    bits = ["\n", "\n\n", "a b", "é𝄞", "<", "<P", ">", "S>", "\r\n", " ", "x" * 40]
    texts = [None, "", "\n", "a", "a\n", "has <P> inside", "<M>", "\n<S>\n", *("".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(300))]
    rows = [(i, t, "form") for i, t in enumerate(texts)] + [(None, "a\nb\nc", ""), (5, "x\ny", ""), (5, "x\ny", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for rate, suffix_first in ((100, 50), (60, 20)):
        made = fim.fill_in_middle(docs, rate, suffix_first).withColumn("text", fim.restored(F.col("output"), F.col("form")))
        got = sorted(map(repr, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in made.collect())))
        assert got == sorted(repr((i, *expected(i, t, rate, suffix_first), t or "")) for i, t, _ in rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
