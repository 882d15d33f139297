"""License names equal those of a plain word search; notices are found with small changes."""

import random
import re

from ratewatch.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_names_and_notices(spark):
    rng = random.Random(5)
    pieces = ["GNU General Public License", "MIT-License", "cc by", "CC", "by", "apache\nlicense", "license", "mit", "é", "general public", "..."]
    rows = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randrange(14)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "mit"), (303, "word " * 50_000 + "mit license")]
    notice = licenses.NOTICES["mit-notice"].replace("free of charge", "free of any charge")
    docs = spark.createDataFrame([*rows, (400, f"x {notice} y")], "doc_id long, text string").selectExpr("*", "1 as run")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(got) == len(rows) + 1
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
    assert got[400].labels == "mit-notice" and got[400].base_labels == "" and 0.6 < got[400].score <= 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    notice = licenses.NOTICES["mit-notice"].split()
    rows = [(1, "under the MIT License"), (2, " ".join(notice[: len(notice) // 2])), (3, " ".join(notice))]
    scan = lambda rows: sorted(map(tuple, licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    once = scan(rows)
    assert [r[-2] for r in once] == ["mit", "", "mit-notice"]
    assert scan(rows * 2) == once
