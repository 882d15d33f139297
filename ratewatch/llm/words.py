"""Word hashes of whole text columns, computed with numpy over UTF-8 bytes.

A word is a run of bytes of one class. Both classes used here are unions of
whole characters (every byte of a non-ASCII character is 0x80 or above), so
splitting bytes gives the same words as splitting characters. ASCII letters
are lower-cased first. A word is represented by a 64-bit hash of its bytes.

Texts are hashed in slices of at most ``SLICE_BYTES`` bytes that end between
words, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90))
# Runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = _LETTERS | (_BYTES >= 128)
# Runs of anything but ASCII white space.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), SLICE_BYTES + 1)
# A random 64-bit value for each byte; capital letters share that of the small letter.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_VALUES[65:91] = _VALUES[97:123]


def _slice_words(raw: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start bytes of the words in one slice."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = word_bytes[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * _POWERS[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts]), starts


def _long_text(raw: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """Word hashes of a text longer than a slice."""
    found, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + SLICE_BYTES)
        if end < len(raw):
            gaps = np.flatnonzero(~word_bytes[raw[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word fills the slice: hash it piece by piece
                tail = np.flatnonzero(~word_bytes[raw[end:]])
                stop = end + int(tail[0]) if len(tail) else len(raw)
                value = np.zeros(1, dtype=np.uint64)
                for piece in range(at, stop, SLICE_BYTES):
                    part = raw[piece : min(stop, piece + SLICE_BYTES)]
                    value = mix(value + (_VALUES[part] * _POWERS[: len(part)]).sum(dtype=np.uint64))
                found.append(value)
                at = stop
                continue
        found.append(_slice_words(raw[at:end], word_bytes)[0])
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for groups of consecutive rows.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``. A null text
    has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :] if n else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if n and buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES // 2, side="right")) - 1
        if last <= row:
            hashes = _long_text(data[offsets[row] : offsets[row + 1]], word_bytes)
            yield row, hashes, np.array([0, len(hashes)])
            row += 1
            continue
        last = min(last, n)
        # A gap byte after each text keeps words of neighbouring texts apart.
        lengths = np.diff(offsets[row : last + 1])
        raw = np.zeros(int(lengths.sum()) + len(lengths), dtype=np.uint8)
        keep = np.ones(len(raw), dtype=bool)
        ends = np.cumsum(lengths + 1)
        keep[ends - 1] = False
        raw[keep] = data[offsets[row] : offsets[last]]
        raw[~keep] = 32
        if len(raw) > SLICE_BYTES:
            last = row + max(1, (last - row) // 2)
            raw = raw[: ends[last - row - 1]]
            ends = ends[: last - row]
        hashes, starts = _slice_words(raw, word_bytes)
        yield row, hashes, np.concatenate([[0], np.searchsorted(starts, ends)])
        row = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] * _POWERS[1]
    for k in range(1, size):
        total += words[k : k + n] * _POWERS[k + 1]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, shingles, bounds): each row's distinct shingles, sorted.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as its only shingle.
    """
    for first, words, bounds in hashed_words(texts, NON_SPACE):
        counts = np.diff(bounds)
        own = np.maximum(counts - size + 1, np.minimum(counts, 1))
        ends = np.concatenate([[0], np.cumsum(own)])
        found = np.empty(ends[-1], dtype=np.uint64)
        runs = shingles(words, size)
        for i in np.flatnonzero(counts):
            a, b = ends[i], ends[i + 1]
            found[a:b] = runs[bounds[i] : bounds[i] + b - a] if counts[i] >= size else shingles(words[bounds[i] : bounds[i + 1]], int(counts[i]))
            found[a:b].sort()
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = found[1:] != found[:-1]
        fresh[ends[:-1][counts > 0]] = True
        yield first, found[fresh], np.concatenate([[0], np.cumsum(fresh)])[ends]
