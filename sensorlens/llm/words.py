"""Words of whole batches of texts at once, found and hashed with NumPy.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes hashed at once; longer texts are hashed piece by piece, so memory stays bounded.
PIECE = 1 << 18
#: Bytes of text handled at once. A single longer text is handled alone.
SLICE_BYTES = 1 << 22


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_BASE = 0x2545F4914F6CDD1D
WORD_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """The words of a batch of texts.

    data: the bytes of all texts, each followed by a line feed; offsets: where
    each text starts in data, and the end; starts, ends: of each word in data;
    first: index of each text's first word, and the number of words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Whether `size` words of the same text begin at each word."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return left >= size


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Find the words of all texts, after each byte is replaced by its entry in `table`."""
    empty, line_feed = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), empty), empty, line_feed)
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended) or not offsets[-1]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64))
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if table is not None:
        data = table[data]
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), which are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    scale = powers(BYTE_BASE, PIECE + 1)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        if ends[at] - base > PIECE:
            out[at] = _long_hash(data[base : ends[at]], scale)
            at += 1
            continue
        piece = data[base : ends[stop - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * scale[: len(piece)], out=sums[1:])
        low = starts[at:stop] - base
        out[at:stop] = (sums[ends[at:stop] - base] - sums[low]) * scale[PIECE - low]
        at = stop
    return mix(out)


def _long_hash(data: np.ndarray, scale: np.ndarray) -> np.uint64:
    """The hash of one span longer than a piece."""
    total = np.uint64(0)
    with np.errstate(over="ignore"):
        for at in range(0, len(data), PIECE):
            part = data[at : at + PIECE]
            total = mix(np.array([total + np.sum(BYTE_VALUES[part] * scale[: len(part)])], np.uint64))[0]
    return total


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each `size` consecutive values; the last size - 1 positions wrap and have no meaning."""
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total *= WORD_BASE
        total[: max(len(hashes) - k, 0)] += hashes[k:]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text at most (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes + 1)
    at = 0
    while at < len(total):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def ordered_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each run values[first[i]:first[i + 1]], which depends on order; 0 for an empty run."""
    counts = np.diff(first)
    place = np.arange(len(values), dtype=np.uint64) - np.repeat(first[:-1], counts).astype(np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + place * WORD_BASE), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]])
