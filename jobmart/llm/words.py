"""Words of whole Arrow batches as numpy arrays of 64-bit hashes.

Texts stay UTF-8 bytes: a table of 256 entries tells which bytes belong to a
word, and a polynomial prefix sum yields the hash of every word without a loop
over words.  Equal words have equal hashes everywhere, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words between white space: ``[^\x20\x09-\x0D]+``.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of letters and digits: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; those of a usual block are kept."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = kept
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts in reading order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, which holds all texts end to end.
    """

    data: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the ``n + 1`` offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def segment_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``start:end``; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, letters: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of the bytes marked in ``letters``; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), segment_hashes(data, start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words inside one text, in reading order."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[k : n - size + 1 + k]
    fits = np.ones(n - size + 1, dtype=bool)
    for k in range(1, size):
        edges = words.bounds[1:-1] - k
        fits[edges[(edges >= 0) & (edges < len(fits))]] = False
    at = np.flatnonzero(fits)
    return at, mix(total[at])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most ``BLOCK_BYTES``, or one text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])) if len(texts) else []
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
