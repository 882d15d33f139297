"""Ids put together from parts of words equal those of the tokenizer itself."""

import struct

from ratewatch.llm import tokens
from ratewatch.llm.tokens import WordTokenizer, default_tokenizer, word_tokenizer

# Made-up texts with letters, marks and punctuation whose order could matter.
ODD_TEXTS = [
    "Σίσυφος, ΣΑΣ! İstanbul. ʼn.", "it's 'Stuff's! don'T! a' 'st.", "x_ _x_ 5th, K9. A.b. ...", "á. é! שׁ!! €!! ª. ǅ!",
    "<|endoftext|> a<|endoftext|>, <|startoftext|>. GELDİ. İ! <|EndOfText|>",
    "straße?! ÅB... K. THE the The, the,", "", " ", "a\n\nB,\nb",
]


def test_ids_equal_the_tokenizers():
    words = word_tokenizer(default_tokenizer())
    for text in [*ODD_TEXTS, " ".join(ODD_TEXTS)]:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_only_parts_with_other_characters_need_the_whole_tokenizer():
    words = WordTokenizer(default_tokenizer())
    whole, asked = words.tokenizer, []

    class Recorder:
        def encode(self, part, **options):
            asked.append(part)
            return whole.encode(part, **options)

    words.known.tokenizer = Recorder()
    text = "Plain words, and Größe; plain words, and isn't 5th"
    ids = whole.encode(text, add_special_tokens=False).ids
    assert words.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert asked == [",", ";", "'t", "5th"]


def test_a_full_cache_keeps_its_first_parts(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PARTS", 20)
    monkeypatch.setattr(tokens, "KEPT_PARTS", 5)
    words = WordTokenizer(default_tokenizer())
    text = " ".join(["often", *(f"{a}{b}" for a in "abcdef" for b in "ghijkl")] * 2)
    ids = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert words.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert "often" in words.known and len(words.known) <= 20
