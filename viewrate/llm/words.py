"""Words of whole text columns as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return (``[^\\x20\\x09-\\x0D]+``).  A batch of texts becomes one array of 64-bit word hashes plus the
index of each text's first word, so n-grams over millions of words are a handful of vector
operations and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 22
#: Odd multipliers of the hash functions (any odd 64-bit constants do).
MIX_1, MIX_2, GRAM = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)
#: Words of more bytes than this are rare (encoded blobs) and hashed one by one.
LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass
class Words:
    """Hashes and byte ranges of all words of a batch; text ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * MIX_1
    x = (x ^ (x >> np.uint64(29))) * MIX_2
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``SLICE_BYTES`` of text or a single row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), np.int64)
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and where each begins (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(offsets) and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` folds A-Z to a-z first and leaves other letters alone."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << np.uint8(5))
    n = len(data)
    space = np.ones(n + 1, bool)
    space[:n] = _SPACE[data]
    opens, closes = np.ones(n + 1, bool), np.ones(n + 1, bool)
    opens[1:], closes[:n] = space[:n], space[1:]
    inner = offsets[1:-1]
    opens[inner] = True
    closes[inner[inner > 0] - 1] = True
    start = np.flatnonzero(opens[:n] & ~space[:n])
    end = np.flatnonzero(closes[:n] & ~space[:n]) + 1
    return Words(_hash_words(data, start, end), np.searchsorted(start, offsets), start, end, data)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each position on
    length = end - start
    hashes = mix((eights[start] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * GRAM)
    rest = np.flatnonzero(length > 8)
    for at in range(8, LONG_WORD, 8):
        left = length[rest] - at
        rest = rest[left > 0]
        if not len(rest):
            return hashes
        left = np.minimum(length[rest] - at, 8)
        hashes[rest] = mix(hashes[rest] * GRAM + (eights[start[rest] + at] & _KEEP[left]))
    for i in rest[length[rest] > LONG_WORD]:
        hashes[i] = int.from_bytes(blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words (``len(hashes) - n + 1`` values), in about log2(n) passes."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, size = None, 0
    power, width = hashes, 1  # hashes of runs of `width` words
    while True:
        if n & width:
            if done is None:
                done, size = power, width
            else:
                done = done[: len(hashes) - size - width + 1] * _raised(width) + power[size : size + len(hashes) - size - width + 1]
                size += width
        if size == n:
            return mix(done)
        power = power[: len(power) - width] * _raised(width) + power[width:]
        width *= 2


def _raised(exponent: int) -> np.uint64:
    return np.uint64(pow(int(GRAM), exponent, 1 << 64))


def same_text(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the run of ``n`` words from each word on stays inside one text."""
    total = int(first[-1])
    inside = np.ones(max(0, total - n + 1), bool)
    for at in range(1, n):  # a text border `at` words after the start
        border = first[1:-1] - at
        inside[border[(border >= 0) & (border < len(inside))]] = False
    return inside


def word_lists(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of a text whose only white space is the space, those of about ``size`` bytes at a time."""
    at = 0
    while at < len(data):
        to = data.find(b" ", at + size)
        to = len(data) if to < 0 else to
        yield data[at:to].split()
        at = to
