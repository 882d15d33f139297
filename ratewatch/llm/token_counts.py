"""Token counts that follow edits without encoding whole documents again.

A document's text is cut at spaces into short leaves. A segment tree holds the
tokens and characters of all leaves, so a leaf is found by its place in the text
and the total is at the root. An edit encodes only the leaves it touches, and
the next leaf where the edit joins words, and updates the sums above them.

Defined results: a null or empty text has no tokens; edits of one document are
given in order and don't overlap; repeated rows get equal results; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.tokens import default_tokenizer, word_tokenizer

LEAF_CHARS = 512

Edit = tuple[int, int, str]  # (start, end, new text) in the text before the edits


def leaves(text: str) -> list[str]:
    """``text`` in parts of about LEAF_CHARS characters; each but the last ends with a space."""
    parts, at = [], 0
    while at < len(text):
        cut = text.find(" ", at + LEAF_CHARS - 1) + 1 or len(text)
        parts.append(text[at:cut])
        at = cut
    return parts


class CountTree:
    """Segment tree over the leaves of a text: (characters, tokens) below each node."""

    def __init__(self, text: str, tokenizer: str) -> None:
        self.tokenizer = word_tokenizer(tokenizer)
        self.texts = leaves(text)
        self.size = 1 << max(len(self.texts) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        self.encoded = 0
        for i, part in enumerate(self.texts):
            self.chars[self.size + i], self.tokens[self.size + i] = len(part), self.count(part)
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.tokenizer.encode(text)) // 4

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at``, and the leaf's first character."""
        node, first = 1, 0
        while node < self.size:
            node *= 2
            if at - first >= self.chars[node] and self.chars[node + 1]:
                first += self.chars[node]
                node += 1
        return node - self.size, first

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end`` of the current text."""
        if not self.texts:
            self.texts = [""]
        i, first = self.find(start)
        j, last = self.find(max(start, end - 1))
        text = "".join(self.texts[i : j + 1])
        text = text[: start - first] + new + text[end - first :]
        # Without a space at its end, the part runs on into the next leaf that has text.
        while text[-1:] != " " and j + 1 < len(self.texts):
            j += 1
            text += self.texts[j]
        # An empty part leaves its neighbours as they are: the one before ends with a space.
        for k in range(i, j + 1):
            part = text if k == i else ""
            self.texts[k] = part
            node = self.size + k
            self.chars[node], self.tokens[node] = len(part), self.count(part) if part else 0
            while node > 1:
                node //= 2
                self._add_up(node)

    def apply(self, edits: list[Edit]) -> None:
        for start, end, new in reversed(edits):
            self.edit(start, end, new)


def repeated_line_edits(text: str) -> list[Edit]:
    """Edits that remove every line with text that equals an earlier one."""
    seen, edits, at = set(), [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            edits.append((max(at - 1, 0), at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return edits


COUNTS = "doc_id long, n_tokens long, n_edits long, n_tokens_after long, encoded_chars long"


def count_with_edits(docs: DataFrame, edits_of=repeated_line_edits, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document before and after the edits that ``edits_of`` finds in its text.

    ``encoded_chars`` is how much text the edits had to encode again.
    """
    path = tokenizer or default_tokenizer()

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            tree = CountTree(text := text.as_py() or "", path)
            before, tree.encoded = tree.total, 0
            tree.apply(edits := edits_of(text))
            rows.append((doc_id, before, len(edits), tree.total, tree.encoded))
        names = [c.split()[0] for c in COUNTS.split(", ")]
        yield dict(zip(names, zip(*rows) if rows else [()] * len(names)))

    return map_arrow(docs.select("doc_id", "text"), count, COUNTS)


def counts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated lines from the whole ``documents`` table saves in tokens."""
    return count_with_edits(read(spark, data_dir, "documents"))
