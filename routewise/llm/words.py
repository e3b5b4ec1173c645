"""Words of Arrow text columns and 64-bit hashes of words and word runs, in NumPy.

The texts of a batch lie one after the other in one byte buffer. Everything here
works on that buffer at once, so no Python object is made for a word. Words never
cross from one text into the next, and the hashes depend on the bytes alone: they
are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

SPACES = b" \t\n\v\f\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_RUN_BASE = 0xA0761D6478BD642F


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit words that spreads every input bit over the output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse, extended when a longer run needs them."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(self.up):
            return self.up[:n], self.down[:n]
        size = max(n, BLOCK_BYTES + 1)
        both = []
        for base in (self.base, self.inverse):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        if size <= 4 * BLOCK_BYTES:  # the powers for one huge text are not kept
            self.up, self.down = both
        return both[0][:n], both[1][:n]


_BYTE_POWERS, _RUN_POWERS = _Powers(_BASE), _Powers(_RUN_BASE)


def _range_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``values[first:end]`` for each pair, by differences of one running sum."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[first]) * down[first])


def word_mask(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


@dataclass
class Words:
    """The words of some texts: ``bounds[i]:bounds[i+1]`` are those of text ``i``."""

    first: np.ndarray  # start of each word in ``data``
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def run_starts(self, k: int) -> np.ndarray:
        """Indexes of the words at which ``k`` words of one text begin."""
        room = np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))
        return np.flatnonzero(room >= k)

    def run_hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words ``first:end`` for each pair of word indexes."""
        return _range_hashes(self.hashes, first, end, _RUN_POWERS)


def _byte_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``first:end``, block by block so that memory stays bounded."""
    hashes = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):
        stop = max(at + 1, int(np.searchsorted(end, first[at] + BLOCK_BYTES, side="right")))
        low = int(first[at])
        part = values[data[low : int(end[stop - 1])]]
        hashes[at:stop] = _range_hashes(part, first[at:stop] - low, end[at:stop] - low, _BYTE_POWERS)
        at = stop
    return hashes


def word_ranges(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts ``data[offsets[i]:offsets[i+1]]`` start and end; ``mask`` tells word bytes."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = mask[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[cuts] = inside[cuts]
    stops = inside[:-1] & ~inside[1:]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[ends] = inside[ends]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray, fold_case: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i+1]]``; ``mask`` tells word bytes.

    ``fold_case`` gives A-Z the hashes of a-z.
    """
    first, end = word_ranges(data, offsets, mask)
    hashes = _byte_hashes(data, first, end, _FOLDED_VALUES if fold_case else _BYTE_VALUES)
    return Words(first, end, np.searchsorted(first, offsets), hashes, data)


def numbered_words(data: np.ndarray, first: np.ndarray, end: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each word its index among the distinct ones, and these; words are compared in full."""
    bounds = np.concatenate(([0], np.cumsum(end - first)))
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[mask[data]])]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), buffers).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from, to, bytes, offsets)`` of consecutive rows with about ``limit`` bytes of text.

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, where, held = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
