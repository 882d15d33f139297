"""Personal data in texts, also where its spelling is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text itself. Then small transducers undo disguises: look-alike characters,
spelled digits, and "at" and "dot" in brackets or words. Each keeps the source
position of every piece it rewrites, so that what is found in the normalised
text is reported by its place in the source.

Defined results: a null or empty text holds nothing; repeated rows get equal
results; extra columns are ignored (``redact`` keeps them).
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is tried once, from its start: no later start in it can match.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Characters that look like the ASCII character beside them.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһκονАВЕКМНОРСТХ•․‐‑–＠．＋", "aeopcyxijsdhkovABEKMHOPCTX..---@.+"))
LOOK_ALIKES |= {chr(0xFF10 + i): str(i) for i in range(10)}
LOOK_ALIKES |= {chr(0xFF21 + i + 32 * low): chr(65 + i + 32 * low) for i in range(26) for low in (0, 1)}
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}

_WORDED = r"\s(?ai:dot|punkt|punto|point)\s"
# White space before a bracket is taken from its start only, so long runs of it are read once.
_OPEN = r"(?:(?<!\s)\s++)?[(\[{<]"
_AT = re.compile(rf"{_OPEN}\s*at\s*[)\]}}>]\s*|\sat\s(?=[\w-]+(?:{_WORDED}|\s*[(\[{{<]\s*dot))", re.I)
_DOT = re.compile(rf"{_OPEN}\s*dot\s*[)\]}}>]\s*|{_WORDED}(?=\w)", re.I)
_DIGIT = re.compile(rf"\b(?=[{''.join(sorted({c for w in DIGIT_WORDS for c in (w[0], w[0].upper())}))}])(?ai:{'|'.join(DIGIT_WORDS)})\b")
_ALIKE = re.compile(f"[{''.join(map(re.escape, LOOK_ALIKES))}]")
# Every match of a pattern needs one of the strings beside it in the lower-case text; they are quicker to look for.
_DOTS = ("dot", "punkt", "punto", "point")
_REWRITES = (
    (_AT, (*"([{<", *_DOTS), lambda m: "@"),
    (_DOT, _DOTS, lambda m: "."),
    (_DIGIT, tuple(DIGIT_WORDS), lambda m: DIGIT_WORDS[m[0].lower()]),
)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Spans (kind, start, end) of undisguised personal data, by kind and place."""
    spans: list[Span] = [("email", *span) for span in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


class Rewritten:
    """A text whose rewritten pieces know where they came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        # Piece k starts at starts[k] here and at sources[k] in the source text.
        self.starts, self.sources, self.changed = [0], [0], [False]

    def source(self, at: int, end: bool = False) -> int:
        """Source position of a boundary of the text; ``end`` takes the piece before it."""
        k = bisect_right(self.starts, at - end) - 1
        if self.changed[k]:
            return self.sources[k + 1] if end else self.sources[k]
        return self.sources[k] + at - self.starts[k]

    def replace(self, pattern: re.Pattern, by) -> Rewritten:
        """Replace matches by ``by(match)``, keeping track of their places."""
        out, parts, last, at = Rewritten(""), [], 0, 0
        out.starts, out.sources, out.changed = [], [], []

        def keep(a: int, b: int) -> None:
            nonlocal at
            k = bisect_right(self.starts, a) - 1
            while a < b:
                stop = min(b, self.starts[k + 1] if k + 1 < len(self.starts) else b)
                out.starts.append(at)
                out.sources.append(self.source(a))
                out.changed.append(self.changed[k])
                at += stop - a
                a, k = stop, k + 1

        for m in pattern.finditer(self.text):
            keep(last, m.start())
            parts += [self.text[last : m.start()], new := by(m)]
            out.starts.append(at)
            out.sources.append(self.source(m.start()))
            out.changed.append(True)
            at += len(new)
            last = m.end()
        keep(last, len(self.text))
        out.text = "".join([*parts, self.text[last:]])
        out.starts.append(at)
        out.sources.append(self.source(len(self.text), end=True) if self.text else 0)
        out.changed.append(False)
        return out


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans found only after undoing disguises; one may reach beyond a plain span of its kind."""
    seen = Rewritten(text)
    if not text.isascii() and _ALIKE.search(text):
        seen = seen.replace(_ALIKE, lambda m: LOOK_ALIKES[m[0]])
    lower = seen.text.lower()
    for pattern, needed, by in _REWRITES:
        if any(part in lower for part in needed) and pattern.search(seen.text):
            seen = seen.replace(pattern, by)
    if seen.text == text:
        return []
    # Plain spans of one kind do not overlap, so the last one that starts before a find decides.
    taken = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
    found = []
    for kind, a, b in find_plain(seen.text):
        a, b = seen.source(a), seen.source(b, end=True)
        k = bisect_right(taken[kind], a, key=lambda span: span[0]) - 1
        if k < 0 or taken[kind][k][1] < b:
            found.append((kind, a, b))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of plain finds of each kind, their digest, and all spans."""

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            plain = find_plain(text := text.as_py() or "")
            kinds = [k for k, *_ in plain]
            spans = plain + find_disguised(text, plain)
            rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(spans)))
        names = [c.split()[0] for c in FOUND.split(", ")]
        yield dict(zip(names, zip(*rows) if rows else [()] * len(names)))

    return map_arrow(docs.select("doc_id", "text"), find, FOUND)


def redacted(text: str | None) -> str | None:
    """``text`` with each find replaced by its kind in angle brackets."""
    if not text:
        return text
    plain = find_plain(text)
    parts, last = [], 0
    for a, b, kind in sorted((a, b, k) for k, a, b in plain + find_disguised(text, plain)):
        if b > last:
            parts += [text[last:a], f"<{kind}>"] if a >= last else []
            last = b
    return "".join([*parts, text[last:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all columns stay."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn("text", clean("text"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole ``documents`` table."""
    return find_personal_data(read(spark, data_dir, "documents"))
