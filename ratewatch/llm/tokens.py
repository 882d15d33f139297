"""Token ids of whole texts with a public word-level BPE tokenizer file.

The tokenizer never joins text across white space, so a text's ids are those of
its space-separated words in turn. It also separates letters from punctuation, so
"word," has the ids of "word" and ",". Letters alone need only lower case and the
BPE model itself; all other parts go through the whole tokenizer. Each process keeps
the ids of the parts that it has seen.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

# Parts whose ids a process keeps. A full cache goes on with its first KEPT_PARTS:
# frequent words come early, and most later ones are never seen again.
CACHED_PARTS = 200_000
KEPT_PARTS = 60_000
# Longer texts are encoded in parts that end at a space.
PART_CHARS = 1 << 20

# Beyond these letters, or where one has several in lower case, normalization can join a
# character to the next or change its class.
LETTERS = "".join(c for c in map(chr, range(0x300)) if c.isalpha() and len(c.lower()) == 1)
# The letters that a word begins with, if white space or punctuation follows, or else the rest of the word.
WORD_PARTS = re.compile(rf"(?<![^ \n])[{LETTERS}]++(?![^ \n{re.escape(string.punctuation)}])|[^ \n]+")
ONLY_LETTERS = re.compile(f"[{LETTERS}]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_values() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class PartIds(dict):
    """Little-endian 32-bit ids by part of a word; those of a new part are looked up when it is asked for."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_values().items()}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            kept = dict(islice(self.items(), KEPT_PARTS))
            self.clear()
            self.update(kept)
        if ONLY_LETTERS.fullmatch(part):
            lower = part.lower()
            if not lower.isascii():
                lower = lower.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(lower)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordTokenizer:
    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = PartIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text."""
        return b"".join(b"".join(map(self.known.__getitem__, WORD_PARTS.findall(part))) for part in parts(text or ""))


def parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS:
        cut = text.rfind(" ", at, at + PART_CHARS)
        cut = text.find(" ", at + PART_CHARS) if cut < 0 else cut
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:] if at else text


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file, with the words it has seen so far."""
    return WordTokenizer(path)
