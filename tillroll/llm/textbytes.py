"""Words of many texts at once, read as numpy arrays over their UTF-8 bytes.

Works on slices of up to a megabyte, so memory stays bounded by the slice or,
beyond it, by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1 << 18

SPACES = bytes([32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about `limit` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


@lru_cache(maxsize=1)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to 2**exponent of them."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(1 << exponent, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def joined_bytes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a line break after each, and where each text starts (one more for the end)."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=starts[1:])
    return np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8), starts


def word_bounds(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each run of True and the byte after it; the last value must be False."""
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if in_word[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the index of each text's first word (one more for the end).

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    """
    data, text_starts = joined_bytes(texts)
    is_word = np.ones(256, bool)
    is_word[list(SPACES)] = False
    starts, ends = word_bounds(is_word[data])
    first_words = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.empty(0, np.uint64), first_words
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER][data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), first_words
