"""Archives return every page's payload and record."""

import base64
import hashlib
import os
import random

from ratewatch.llm import web_archive as archive


def test_round_trip(spark):
    rng = random.Random(1)
    html = [None, "", "é" * 10, "x" * 200_000] + ["<p>" + " ".join(rng.choice(["some", "page", "<b>"]) for _ in range(300)) for _ in range(400)]
    pages = [(i * 7 - 50, rng.choice([None, "http://a.example/b c\r\nd"]), rng.choice(html)) for i in range(900)]
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up")
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as refers_to").repartition(3).write.mode("overwrite").parquet(f"{folder}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archive.archived_pages(spark, folder).collect()}
    first = {}
    for page_id, _, text in sorted(pages):
        first.setdefault(text or "", page_id)
    want = {}
    for page_id, _, text in pages:
        payload, other = (text or "").encode(), first[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[page_id] = (len(payload), digest, "response" if other == page_id else "revisit", None if other == page_id else other)
    assert got == want


def test_frames():
    records = [os.urandom(k) for k in (0, 1, 5000, 20_000)] + [b"WARC/1.1 same " * 50] * 300
    separator = archive.SEPARATOR.encode()
    data = b"".join(frame + separator for frame in archive.archive_frames(iter(records)))
    assert list(archive.read_frames(data)) == records
    assert list(archive.archive_frames(iter([]))) == [] and list(archive.read_frames(b"")) == []


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archive.archived_pages(spark, scratch).count() == 0
