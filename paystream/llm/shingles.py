"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays.

Words are runs of bytes other than ASCII white space, after lower-casing A-Z.
A text's set holds its distinct runs of five words; a shorter text gives its
whole word sequence as one element, and a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed together up to so many bytes, to stay in the CPU's cache.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, SLICE_BYTES + 1)
_BACKWARD = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    forward, backward = (_FORWARD, _BACKWARD) if len(data) <= SLICE_BYTES else (
        _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1))
    space = _SPACE[data]
    gap_before = np.empty(len(data) + 1, bool)
    gap_before[0] = gap_before[-1] = True
    gap_before[1:-1] = space[:-1]
    gap_before[offsets] = True
    starts = np.flatnonzero(~space & gap_before[:-1])
    gap_after = np.empty(len(data) + 1, bool)
    gap_after[:-1] = space
    gap_after[offsets] = True
    ends = np.flatnonzero(~space & gap_after[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * forward[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * backward[starts]), np.searchsorted(starts, offsets)


def _sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    words, at = _word_hashes(data, offsets)
    if len(words) >= WORDS:
        runs = words[: len(words) - WORDS + 1] * _MULTIPLIERS[0]
        for k in range(1, WORDS):
            runs += words[k : len(words) - WORDS + 1 + k] * _MULTIPLIERS[k]
        runs = mixed(runs)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(runs[a : b - WORDS + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * _MULTIPLIERS[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    >>> [len(s) for s in shingle_sets(pa.array(["a b c d e f", "A  b", " ", ""]))]
    [2, 1, 0, 0]
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield from _sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j
