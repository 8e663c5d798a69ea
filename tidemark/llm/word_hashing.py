"""Hash every word of many texts at once with numpy, straight from Arrow's UTF-8 buffers.

A word's hash is a polynomial over its bytes modulo 2**64, read off one running sum per batch,
so the cost is a few array passes per byte whatever the number of words. Work is cut into
slices of about SLICE_BYTES so that memory does not depend on the Arrow batch size; a text
longer than that is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space only: words are [^\x20\x09-\x0D]+.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# ASCII white space, punctuation and symbols: words are runs of letters, digits and non-ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of consecutive texts: those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# One random value per byte; upper-case ASCII letters share the value of their lower case.
_BYTE_VALUES = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1))
_powers = _inverses = np.ones(1, dtype=np.uint64)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for texts of ordinary size."""
    global _powers, _inverses
    if size <= len(_powers):
        return _powers, _inverses
    tables = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(max(size, SLICE_BYTES + 1), factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size <= 4 * SLICE_BYTES:
        _powers, _inverses = tables
    return tables[0], tables[1]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut ``texts`` into consecutive slices of about SLICE_BYTES, each with its first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first, taken = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, taken + SLICE_BYTES, side="right")))
        yield first, texts.slice(first, last - first)
        first, taken = last, int(ends[last - 1])


def hash_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Hashes of all words of ``texts`` (null: none), ASCII case folded."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~separators[data]
    # A byte opens a word if it is in one and the byte before is not, or belongs to another text.
    breaks = np.ones(size + 1, dtype=bool)
    breaks[1:-1] = ~inside[:-1]
    breaks[bounds] = True
    starts = np.flatnonzero(inside & breaks[:-1])
    breaks[1:-1] = ~inside[1:]
    breaks[bounds] = True
    ends = np.flatnonzero(inside & breaks[1:]) + 1
    powers, inverses = power_tables(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:size], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the text of each, and the index of its first word.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(words.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), made)
    firsts = np.arange(len(rows)) - np.repeat(np.cumsum(made) - made, made) + words.bounds[:-1][rows]
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(rows), dtype=np.uint64)
    short = counts[rows] < size
    for k in range(size):
        step = padded[firsts + k]
        if short.any():
            step[short & (k >= counts[rows])] = 0
        out = (out + step) * np.uint64(_BASE)
    return mix(out), rows, firsts
