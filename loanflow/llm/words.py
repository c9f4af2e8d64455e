"""Word, shingle and window hashes of UTF-8 text, one document at a time.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Every hash depends on content alone, so equal words, shingles
and windows get equal 64-bit hashes in every task and run; they stand for the
text they were made from.
"""

from __future__ import annotations

import numpy as np

_random = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end (exclusive) of each word."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word, in order; ``lower`` treats A-Z as a-z."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    # Each byte weighs by its place in its word; bytes between words weigh nothing.
    begins = np.append(starts, len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(begins))
    values = (_BYTE_LOWER if lower else _BYTE)[data[starts[0] :]] * _powers(_STEP, int(place.max()) + 1)[place]
    values[_SPACE[data[starts[0] :]]] = 0
    return mix(np.add.reduceat(values, starts - starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words, by first word; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_STEP, len(words)), dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _powers(_STEP_INVERSE, n))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased ``size``-word shingles.

    A text with fewer words is one shingle of all its words; one without words,
    or null, has none.
    """
    words = word_hashes(text, lower=True) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out
