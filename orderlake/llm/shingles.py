"""Word shingles of whole batches of texts, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than the ASCII white space characters
(0x20 and 0x09-0x0D). Upper-case A-Z counts as lower case; all other
characters stand for themselves. Everything here works on a batch's joined
UTF-8 bytes at once, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's lower-cased bytes and each text's start among them (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return _LOWER[raw[starts[0] : starts[-1]]], starts - starts[0]


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of the batch, and for each text the index of its first word (one more entry for the end)."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(raw)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    # A word's polynomial is summed at its place in the batch, then divided by the power of its start.
    terms = (raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw))
    terms[~inside] = 0
    hashes = np.add.reduceat(terms, at) * _powers(_INVERSE, len(raw))[at]
    return mix(hashes), np.searchsorted(at, starts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text, sorted, and each text's start among them.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words, or a null one, has none.
    """
    raw, starts = text_bytes(texts)
    words, first = word_hashes(raw, starts)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    value = np.zeros(len(words), dtype=np.uint64)
    used = np.zeros(len(words), dtype=np.int64)
    for k in range(width):
        here = np.flatnonzero(left > k)
        value[here] = mix(value[here] * np.uint64(_BASE) + words[here + k] + np.uint64(k + 1))
        used[here] += 1
    keep = (left >= width) | ((counts[owner] < width) & (np.arange(len(words)) == first[owner]))
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner)) if len(value) else np.zeros(0, dtype=np.int64)
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[fresh], owner[fresh]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))
