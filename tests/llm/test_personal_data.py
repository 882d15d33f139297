"""Plain finds equal the patterns' own; disguised ones map back to the source. All data is made up."""

import random
import re

import pytest

from ratewatch.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_plain_finds(seed):
    rng = random.Random(seed)
    pieces = ["a@b.c", "@", ".", "_", "x", " ", "-", "1", "23", "192.168.0.1", "300.1.1.1", "+1 (055) 555-0588", "4111 1111 1111 1111", "+", "é", "0001.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert pd_.find_plain(text) == plain(text), text


@pytest.mark.parametrize(
    "text, want",
    [
        ("write to jane.doe (at) mail5 [dot] example dot com now", [("email", "jane.doe (at) mail5 [dot] example dot com")]),
        ("аnnа@exаmple.com", [("email", "аnnа@exаmple.com")]),
        ("call +１ 055 five five five zero five eight eight", [("phone", "+１ 055 five five five zero five eight eight")]),
        ("to mаria@example.com", [("email", "mаria@example.com")]),
        ("maria@example.cоm", [("email", "maria@example.cоm")]),
        ("192.168.0.1 and аnn@b.org", [("email", "аnn@b.org")]),
        ("we met at noon, the dot was one of two", []),
        ("plain a@b.org", []),
        ("", []),
    ],
)
def test_disguised(text, want):
    found = pd_.find_disguised(text, pd_.find_plain(text))
    assert [(k, text[a:b]) for k, a, b in found] == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("john ( at ) example.com", [("email", "john ( at ) example.com")]),
        ("john [ at ] example.com", [("email", "john [ at ] example.com")]),
        ("+49 30 one 234567", [("phone", "+49 30 one 234567")]),
        ("192.168.one.5", [("ip", "192.168.one.5")]),
        ("ſix and fıve are no digits, " + " " * 200_000 + "x", []),
    ],
)
def test_every_spelling_of_a_disguise(text, want):
    found = pd_.find_disguised(text, pd_.find_plain(text))
    assert [(k, text[a:b]) for k, a, b in found] == want


@pytest.mark.parametrize("text", ["mаria@example.com", "maria@example.cоm", "maria@example.com"])
def test_whole_address_is_redacted(text):
    assert pd_.redacted(f"to {text}, please") == "to <email>, please"


def test_tables(spark):
    rows = [(1, "x a@b.org y", 5), (2, None, 6), (3, "", 7), (3, "", 7), (4, "9" * 50000 + "a" * 50000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: (r.n_email, r.spans) for r in pd_.find_personal_data(docs).collect()}
    assert found == {1: (1, "email:2:9"), 2: (0, ""), 3: (0, ""), 4: (0, "")}
    assert [tuple(r)[1:] for r in pd_.redact(docs).orderBy("doc_id").take(2)] == [("x <email> y", 5), (None, 6)]
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
