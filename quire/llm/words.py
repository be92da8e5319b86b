"""Words of a text and their 64-bit hashes, computed with numpy per text.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Hashes depend only on the words' bytes, so every
task, run and machine gives the same values.
"""

from __future__ import annotations

import re

import numpy as np

_IS_SPACE = bytes(byte in b"\t\n\v\f\r " for byte in range(256))
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_TURN = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 22
_GAP = re.compile(rb"[\t-\r ]")
_tables: dict[int, np.ndarray] = {}


def powers(count: int, base: int = _STEP) -> np.ndarray:
    """The first ``count`` powers of an odd constant, modulo 2**64."""
    table = _tables.get(base)
    if table is None or table.size < count:
        table = np.full(max(2 * count, 1024), base, dtype=np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * _TURN
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_STEP)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if values.size else values


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of every word."""
    gaps = np.flatnonzero(np.frombuffer(data.translate(_IS_SPACE), dtype=bool))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    words = ends > starts
    return starts[words], ends[words]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in text order."""
    parts, start = [], 0
    while len(data) - start > _BLOCK:  # very long texts go in blocks that end at a space
        gap = _GAP.search(data, start + _BLOCK)
        if not gap:
            break
        parts.append(_block_hashes(data[start:gap.start()]))
        start = gap.start()
    last = _block_hashes(data[start:] if start else data)
    return np.concatenate([*parts, last]) if parts else last


def _block_hashes(data: bytes) -> np.ndarray:
    """A word's hash sums its bytes times powers of their places in the word."""
    starts, ends = word_bounds(data)
    if not starts.size:
        return np.empty(0, dtype=np.uint64)
    terms = (np.frombuffer(data, dtype=np.uint8) + np.uint64(1)) * powers(len(data))
    sums = np.cumsum(terms)
    return mix((sums[ends - 1] - sums[starts] + terms[starts]) * powers(len(data), _BACK)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbouring words (none if there are fewer)."""
    count = words.size - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k, power in enumerate(powers(width)):
        total += words[k:k + count] * power
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles.

    ASCII letters are lower-cased first.  A text with fewer words is one
    shingle; a null text or one without words gives an empty set.
    """
    words = word_hashes((text or "").encode().lower())
    if 0 < words.size < width:
        return mix(np.sum(words * powers(words.size), dtype=np.uint64, keepdims=True)
                   + np.uint64(words.size))
    return distinct(window_hashes(words, width))
