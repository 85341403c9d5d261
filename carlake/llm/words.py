"""Vectorised word splitting and hashing for tasks that work on whole texts.

A word's hash is a polynomial over its bytes, taken as the difference of two
prefix sums, so a text of any length is hashed in a handful of NumPy passes
without a Python loop over its words. All hashes are 64 bits wide and the same
on every machine and run.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                          0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
_NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_tables = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["power"]) < length:
        size = 1 << max(16, int(length - 1).bit_length())
        for name, base in (("power", _BASE), ("inverse", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _tables[name] = np.cumprod(factors)
    return _tables["power"], _tables["inverse"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, bare: bool = False) -> np.ndarray:
    """Hashes of the words, in order, with A-Z lower-cased.

    White space separates words; with ``bare``, so does all ASCII punctuation.
    """
    return _hashed((text or "").encode("utf-8", "replace"), _NOT_ALPHANUMERIC if bare else _SPACE)[0]


def _hashed(text: bytes, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words, in bytes, and the lower-cased bytes."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), data
    edges = np.flatnonzero(np.diff(~separates[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, data


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, code of the last two bytes, text) of the words of several UTF-8 texts, in order, as signed numbers.

    White space separates words, and A-Z count as lower case. A word of one byte has its own codes.
    """
    hashes, starts, ends, data = _hashed(b" ".join(texts), _SPACE)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    endings = data[ends - 1] + 256 * np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64)
    return hashes.view(np.int64), endings, np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words that white space separates start and end, in characters."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False)) if len(data) else np.zeros(0, np.int64)
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return before[edges[::2]], before[edges[1::2]]


def gram_hashes(words: np.ndarray, size: int, skip: int = 0) -> np.ndarray:
    """Hashes of the runs of ``size`` words, with ``skip`` words left out between neighbours.

    A text with fewer words than a run needs gives none.
    """
    step = skip + 1
    count = len(words) - (size - 1) * step
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size * 1_000_003 + skip, np.uint64)
    for k in range(size):
        total += words[k * step : k * step + count] * _GRAM_FACTORS[k]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(words, min(size, len(words))))
