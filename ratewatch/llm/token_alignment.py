"""Which tokens of one tokenizer stand for which tokens of another.

Token bytes of both tokenizers add up to the same text, so the places where a token
of each ends cut both token lists into groups that cover the same bytes. Tokens that
share a group are linked, and a pair of ids is as common as the number of documents
that hold it linked.

Tokens end where the bytes of their vocabulary entries do, also inside a character that
is split over several tokens. The bytes of many words are added up and compared at once.

Neither tokenizer joins text across a space between words, so the groups of a text
are those of its words in turn. Each process keeps the groups of the words that it has
seen, and drops those that were not used for longest.

Pair counts are looked up in parts of at most ``PART_PAIRS`` pairs, each with all pairs of
its first ids, so the sums are complete for a table of any size.

Defined results: null and empty texts, and texts whose token bytes differ from the text,
have no tokens, zeros and an empty group list; repeated rows each count as a document; extra
columns are ignored.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read
from ratewatch.llm.tokens import byte_values
from ratewatch.work import WorkTables

# Words whose groups a process keeps, in each of two generations.
CACHED_WORDS = 100_000
# Words that go through the tokenizers at once.
BATCH_WORDS = 10_000
# Longer texts are aligned in parts that end between words.
PART_CHARS = 1 << 18
# Texts whose words go through the tokenizers together, which is faster than one by one.
TEXTS = 1000
# Pair counts that are sent to every task at once, 17 bytes each.
PART_PAIRS = 1 << 21

# A space between words: what follows is never joined with what stands before.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
# A word of plain letters with punctuation at its end.
LETTERS_AND_END = re.compile(rf"([A-Za-z]+)([{re.escape(string.punctuation)}]*)")


# The aligned tokens of a word: numbers of tokens of both kinds and of groups, the groups as text, the linked
# pairs and their numbers of links. Plain tuples, since the garbage collector looks at named ones again and again.
Groups = tuple[int, int, int, str, bytes, bytes]


class _Tokens:
    """The tokens of several words, one after the other, and the bytes where they end."""

    def __init__(self, lists: list[list[int]], known: dict[int, bytes] | list[bytes]) -> None:
        self.counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.fromiter(chain.from_iterable(lists), np.int64, int(self.counts.sum()))
        self.bytes = [known[i] for i in self.ids.tolist()]
        self.ends = np.cumsum(np.fromiter(map(len, self.bytes), np.int64, len(self.bytes)))

    def word_ends(self) -> np.ndarray:
        return np.concatenate([[0], self.ends])[np.cumsum(self.counts)]

    def spell(self, words: list[bytes]) -> bool:
        """Whether each word's tokens give back its bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return np.array_equal(self.word_ends(), np.cumsum(sizes)) and b"".join(self.bytes) == b"".join(words)


class Aligner:
    def __init__(self, byte_level: str, sentence_piece: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=sentence_piece)
        values = byte_values()
        self.model = self.a.model
        self.space = next(letter for letter, byte in values.items() if byte == ord(" "))
        self.a_bytes = {i: bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t, i in self.a.get_vocab().items()}
        self.b_size = self.b.get_piece_size()
        pieces = (self.b.id_to_piece(i) for i in range(self.b_size))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.recent: dict[str, Groups | None] = {}
        self.older: dict[str, Groups | None] = {}

    def first_ids(self, words: list[str]) -> list[list[int]]:
        """The byte-level ids of each word with a space in front. Letters are never joined with the punctuation
        after them, and need only the BPE model itself."""
        parts = [LETTERS_AND_END.fullmatch(word) for word in words]
        others = [" " + word for word, part in zip(words, parts) if not part]
        other_ids = (encoding.ids for encoding in self.a.encode_batch_fast(others, add_special_tokens=False))
        letters = {part[1] for part in parts if part}
        letters = {word: [token.id for token in self.model.tokenize(self.space + word)] for word in letters}
        ends = {part[2] for part in parts if part}
        ends = {end: self.a.encode(end, add_special_tokens=False).ids for end in ends}
        return [letters[part[1]] + ends[part[2]] if part else next(other_ids) for part in parts]

    def groups(self, words: list[str]) -> list[Groups | None]:
        """The groups of each word with a space in front, None if its tokens don't give back its bytes."""
        raw = [b" " + word.encode() for word in words]
        ids = self.first_ids(words), self.b.encode(words, num_threads=1)
        tokens = [_Tokens(lists, known) for lists, known in zip(ids, (self.a_bytes, self.b_bytes))]
        if not all(t.spell(raw) for t in tokens):
            pairs = zip(*ids, raw)
            whole = [b"".join(map(self.a_bytes.__getitem__, a)) == r == b"".join(map(self.b_bytes.__getitem__, b)) for a, b, r in pairs]
            ids = [[x if ok else [] for x, ok in zip(lists, whole)] for lists in ids]
            tokens = [_Tokens(lists, known) for lists, known in zip(ids, (self.a_bytes, self.b_bytes))]
        return self._grouped(*tokens)

    def _grouped(self, first: _Tokens, second: _Tokens) -> list[Groups | None]:
        """Groups of the words whose tokens stand one after the other."""
        ids, ends, counts = [first.ids, second.ids], [first.ends, second.ends], np.array([first.counts, second.counts])
        cuts = np.intersect1d(*ends, assume_unique=True)
        last = np.searchsorted(cuts, first.word_ends(), side="right")
        # Both kinds of tokens in the order of the text: by group, the first kind in front.
        side = np.concatenate([2 * np.searchsorted(cuts, e) + k for k, e in enumerate(ends)])
        order = np.argsort(side, kind="stable")
        both, side = np.concatenate(ids)[order], side[order]
        marks = np.full(len(both), ";")
        marks[:-1] = np.where(side[1:] == side[:-1], ",", np.where(side[1:] == (side[:-1] | 1), "|", ";"))
        tokens = np.cumsum(counts.sum(axis=0))
        marks[tokens[tokens > 0] - 1] = ""
        texts = list(map(add, map(str, both.tolist()), marks.tolist()))

        # Distinct ids of each side of a group, then all pairs of the two sides.
        width = max(len(self.a_bytes), self.b_size)
        distinct, times = np.unique(side * width + both, return_counts=True)
        group, second = np.divmod(distinct // width, 2)
        a, b = np.flatnonzero(second == 0), np.flatnonzero(second == 1)
        others = np.bincount(group[b], minlength=len(cuts))
        repeat = others[group[a]]
        one = np.repeat(a, repeat)
        other = b[np.arange(len(one)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat((np.cumsum(others) - others)[group[a]], repeat)]
        pairs = (distinct[one] % width * self.b_size + distinct[other] % width).tobytes()
        links = (times[one] * times[other]).astype(np.int64).tobytes()
        pair_ends = 8 * np.searchsorted(group[one], last)

        found: list[Groups | None] = []
        token, pair, cut = 0, 0, 0
        for n_a, n_b, t, p, c in zip(*counts.tolist(), tokens.tolist(), pair_ends.tolist(), last.tolist()):
            found.append((n_a, n_b, c - cut, "".join(texts[token:t]), pairs[pair:p], links[pair:p]) if n_a else None)
            token, pair, cut = t, p, c
        return found

    def learn(self, words: set[str]) -> None:
        """Make sure that ``recent`` holds the words."""
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        new = []
        for word in words.difference(self.recent):
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                new.append(word)
        for at in range(0, len(new), BATCH_WORDS):
            some = new[at : at + BATCH_WORDS]
            self.recent.update(zip(some, self.groups(some)))


def text_parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS and (gap := BETWEEN_WORDS.search(text, at + PART_CHARS)):
        yield text[at : gap.start()]
        at = gap.end()
    yield text[at:]


@lru_cache(maxsize=1)
def aligner(byte_level: str, sentence_piece: str) -> Aligner:
    """The process's aligner for two tokenizer files, with the words it has seen so far."""
    return Aligner(byte_level, sentence_piece)


def _sums(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs and how often each is linked."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else times


class Row:
    """What the parts of one text add up to."""

    def __init__(self) -> None:
        self.sizes, self.groups, self.whole = np.zeros(3, np.int64), [], True
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: list[Groups | None]) -> None:
        self.whole = self.whole and None not in words
        if self.whole:
            n_a, n_b, n, groups, pairs, times = zip(*words)
            self.sizes += (sum(n_a), sum(n_b), sum(n))
            self.groups.append(";".join(groups))
            pairs, times = (np.frombuffer(b"".join(x), np.int64) for x in (pairs, times))
            self.pairs, self.times = _sums(np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times]))

    def values(self) -> tuple:
        if not self.whole:
            return Row().values()
        return *self.sizes.tolist(), int(self.times.sum()), ";".join(self.groups), self.pairs, self.times


def _word_lists(texts: pa.Array) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The words of parts of texts, with the places of their texts, a few million characters at a time."""
    owners, parts, size = [], [], 0
    for k, text in enumerate(texts.to_pylist()):
        for part in text_parts(text) if text else ():
            owners.append(k)
            parts.append(BETWEEN_WORDS.split(part))
            size += len(part)
            if size > 8 * PART_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    yield owners, parts


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<bigint>, times array<bigint>"


def aligned(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Each document's groups, as ``a1,a2|b1;a3|b2,b3`` in ids, and its linked pairs with their numbers of links.

    A pair is the first id times the size of the second vocabulary, plus the second id.
    """

    def align(batch: pa.RecordBatch) -> Iterator[dict]:
        tool = aligner(byte_level, sentence_piece)
        for at in range(0, batch.num_rows, TEXTS):
            some = batch.slice(at, TEXTS)
            rows = [Row() for _ in range(some.num_rows)]
            for owners, parts in _word_lists(some.column("text")):
                tool.learn(set().union(*parts))
                for k, words in zip(owners, parts):
                    rows[k].add([tool.recent[word] for word in words])
            n_a, n_b, n, links, groups, codes, counts = zip(*(row.values() for row in rows))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in codes])]), pa.int32())
            yield {
                "doc_id": some.column("doc_id"),
                "n_a": n_a, "n_b": n_b, "n_groups": n, "n_links": links, "groups": groups,
                "pairs": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(codes))),
                "times": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts))),
            }

    return map_arrow(docs.select("doc_id", "text"), align, ALIGNED)


def _parts_of(counts: DataFrame) -> Iterator[DataFrame]:
    """The pair counts in parts of PART_PAIRS or less; all pairs of a first id are in one part."""
    sizes = counts.groupBy("a").count().orderBy("a").toArrow()  # at most one row for each id of a vocabulary
    ids, ends = sizes.column("a").to_numpy(), np.cumsum(sizes.column("count").to_numpy())
    at = 0
    while at < len(ids):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + PART_PAIRS, side="right")))
        yield counts.where(F.col("a").between(int(ids[at]), int(ids[stop - 1])))
        at = stop


def _add_counts(rows: DataFrame, part: DataFrame) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the pairs of one part contribute."""
    table = part.select("pair", "docs", "best").orderBy("pair").toArrow()
    known = rows.sparkSession.sparkContext.broadcast([table.column(k).to_numpy() for k in ("pair", "docs", "best")])

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        pair, docs, best = known.value
        columns = {name: batch.column(name) for name in batch.schema.names}
        pairs, times = (columns[k].flatten().to_numpy() for k in ("pairs", "times"))
        at = np.minimum(np.searchsorted(pair, pairs), len(pair) - 1)
        times = np.where(pair[at] == pairs, times, 0)
        owner = np.repeat(np.arange(batch.num_rows), columns["pairs"].value_lengths().to_numpy())
        for name, values in (("n_best", times * best[at]), ("count_sum", times * docs[at])):
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, owner, values)
            columns[name] = pa.array(columns[name].to_numpy() + sums)
        yield columns

    return map_arrow(rows, add, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def with_pair_counts(found: DataFrame, second_ids: int) -> DataFrame:
    """Aligned documents with ``count_sum``, the summed counts of their links, and ``n_best``, the
    links whose count is the highest of their first id.

    ``second_ids`` is the size of the second vocabulary. The result is a written table.
    """
    work = WorkTables(found.sparkSession, "alignment")
    zero = F.lit(0).cast("long")
    rows = work.write(found.withColumns({"n_best": zero, "count_sum": zero}), "part0")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = work.write(counts.withColumn("a", F.floor(F.col("pair") / second_ids)), "counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = work.write(counts.join(highest, "a").withColumn("best", F.col("docs") == F.col("highest")), "marked")
    for k, part in enumerate(_parts_of(counts)):
        if k:
            rows = work.write(rows, f"part{k}")
            work.drop(f"part{k - 1}")
        rows = _add_counts(rows, part)
    return work.finish(rows.drop("pairs", "times"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in the whole ``documents`` table."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_level, sentence_piece = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = aligned(read(spark, data_dir, "documents"), byte_level, sentence_piece)
    found = found.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    counted = with_pair_counts(found, aligner(byte_level, sentence_piece).b_size)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
