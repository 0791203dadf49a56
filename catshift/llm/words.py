"""Words and word sequences of whole Arrow text columns as 64-bit hashes, without Python loops.

A word is a run of bytes other than space and the control characters 0x09-0x0D.  All hashes are
polynomials modulo 2**64, so the hash of any run of bytes or words is a difference of two prefix
sums, and every run costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the byte and the word polynomial.
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
#: Small enough for a block's arrays to stay in a core's cache.
BLOCK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]
_POWERS: dict[tuple[int, bool], np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int, inverse: bool = False) -> np.ndarray:
    key = (int(base), inverse)
    have = _POWERS.get(key)
    if have is None or len(have) < count:
        step = np.uint64(pow(int(base), -1, 1 << 64)) if inverse else base
        have = np.full(max(count, BLOCK_BYTES + 1), step, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if len(have) <= 32 * BLOCK_BYTES:
            _POWERS[key] = have
    return have[:count]


def runs(codes: np.ndarray, base: np.uint64, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for arrays of bounds; equal runs hash alike anywhere."""
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base, len(codes)), dtype=np.uint64, out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * _powers(base, len(codes) + 1, True)[start])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about BLOCK_BYTES: first row, UTF-8 bytes, row bounds in them.

    Null texts count as empty.  A longer text forms a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of a block, and the byte behind it; no word spans two texts."""
    word = ~_SPACE[data]
    texts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[texts] = word[texts]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[texts[1:] - 1] = word[texts[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the bounds of each text's words among them."""
    begins, ends = word_bounds(data, bounds)
    codes = (_FOLDED_CODES if fold_case else _CODES)[data]
    return runs(codes, BYTE_BASE, begins, ends), np.searchsorted(begins, bounds)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` consecutive words that lies in one text."""
    starts = np.arange(max(0, len(words) - size + 1))
    text = np.searchsorted(bounds, starts, "right") - 1
    starts = starts[starts + size <= bounds[text + 1]]
    return starts, runs(words, WORD_BASE, starts, starts + size)


def shingle_sets(texts: pa.Array, size: int, fold_case: bool = True
                 ) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, in order: its index and the sorted distinct hashes of its word shingles.

    A text with fewer than ``size`` words has its whole sequence as one shingle, a text without
    words none.
    """
    for first, data, bounds in text_blocks(texts):
        words, at = hashed_words(data, bounds, fold_case)
        starts, hashes = windows(words, at, size)
        per_text = np.searchsorted(starts, at)
        short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < size))
        whole = dict(zip(short.tolist(), runs(words, WORD_BASE, at[short], at[short + 1])
                         + np.diff(at)[short].astype(np.uint64)))
        for row in range(len(at) - 1):
            if row in whole:
                yield first + row, np.array([whole[row]], np.uint64)
            else:
                yield first + row, np.unique(hashes[per_text[row]:per_text[row + 1]])
