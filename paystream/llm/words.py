"""Words of letters and digits in whole texts, found on byte arrays.

Words are runs of ASCII letters, digits and all characters beyond ASCII, after
lower-casing A-Z. In UTF-8 the latter are just the bytes from 128 on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paystream.llm.shingles import mixed

#: Texts are read together up to so many bytes, which bounds the memory for short ones.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts as binary arrays of about ``size`` bytes, or of one longer text."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        after = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield texts.slice(at, after - at)
        at = after


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words before each text and after the last.

    >>> found, at = words(pa.array(["It's 2 Ä-b", "", "c"]))
    >>> [w.decode() for w in found.to_pylist()], at.tolist()
    (['it', 's', '2', 'Ä', 'b', 'c'], [0, 5, 5, 6])
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    inside = _IN_WORD[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = ~inside[:-1]
    begins[offsets - offsets[0]] = True
    begins = begins[:-1] & inside
    letters = data[inside]
    edges = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    return found, np.searchsorted(np.flatnonzero(begins), offsets - offsets[0])


def hashes(found: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of the words."""
    if not len(found):
        return np.empty(0, np.uint64)
    edges, letters = np.frombuffer(found.buffers()[1], np.int64), np.frombuffer(found.buffers()[2], np.uint8)
    lengths = np.diff(edges)
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE, np.uint64))
    place = np.arange(len(letters)) - np.repeat(edges[:-1], lengths)
    return mixed(np.add.reduceat((letters + np.uint64(1)) * powers[place], edges[:-1]))
