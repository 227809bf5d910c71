"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. Hashes come from prefix sums of byte values times powers of an
odd number, so all words of a batch, and every run of n words, are hashed
without a Python loop. They depend only on the words, never on the process,
the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 4_000_000
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that all its bits depend on all others."""
    out = values ^ (values >> np.uint64(30))
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out = out * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


BLOCK = 1 << 16
_BASE = 0xD1342543DE82EF95


def _powers(base: int) -> np.ndarray:
    """Powers 0 to ``BLOCK`` of an odd number modulo 2**64."""
    steps = np.full(BLOCK + 1, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hasher:
    """One independent family of word and word-run hashes."""

    def __init__(self, seed: int) -> None:
        random = np.random.default_rng(seed)
        self._bytes = random.integers(1, _MASK, 256, dtype=np.uint64)

    @staticmethod
    def _ranges(values, starts, ends):
        # Powers start again in every block, so their table has a fixed size.
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        for first in range(0, len(values), BLOCK):
            part = values[first : first + BLOCK]
            np.multiply(part, _UP[: len(part)], out=sums[first + 1 : first + 1 + len(part)])
        np.cumsum(sums, out=sums)

        def inside(at, stop):
            return (sums[stop] - sums[at]) * _DOWN[at % BLOCK]

        stop = np.minimum(ends, (starts // BLOCK + 1) * BLOCK)
        out = inside(starts, stop)
        beyond = np.flatnonzero(stop < ends)
        at, scale = stop[beyond], _UP[stop[beyond] - starts[beyond]]
        while len(beyond):
            stop = np.minimum(ends[beyond], at + BLOCK)
            out[beyond] += inside(at, stop) * scale
            more = stop < ends[beyond]
            beyond, at, scale = beyond[more], stop[more], scale[more] * _UP[BLOCK]
        return mixed(out)

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._ranges(self._bytes[data], starts, ends)

    def runs(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to, not including, each end."""
        return self._ranges(words, starts, ends)


@dataclass
class Words:
    """Words of some texts: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``;
    a word's bytes are ``data[starts:ends]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text number of every run of ``length`` words inside one text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(len(text)) - before[text] + self.bounds[:-1][text], text


def words_of(texts: pa.Array) -> Words:
    """Words of a string column; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATORS[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = edges[(edges > 0) & (edges < len(data))]  # a word never spans two texts
    opens[cuts] |= inside[cuts + 1]
    closes[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, edges))


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES, most_rows: int = 60_000
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a piece holds about ``most_bytes`` of text; a
    longer single text is a piece of its own."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(total):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
            end = min(end, start + most_rows)
            yield batch.slice(start, end - start)
            start = end
