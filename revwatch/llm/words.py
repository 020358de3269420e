"""Words of many texts at once, found and hashed in numpy.

Texts arrive in tasks as Arrow string arrays. Their UTF-8 bytes are scanned in
place, block by block, so no Python string is made for a word. A block holds
whole texts and about ``BLOCK_BYTES`` bytes; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20))
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def _table(members: bytes, inside: bool) -> np.ndarray:
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


#: Bytes of words that end at ASCII white space.
SPACED = _table(b" \t\n\v\f\r", inside=False)
#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]), inside=True)
#: Bytes of lines.
LINES = _table(b"\n", inside=False)
#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_SLAB = 1 << 18
_UP = _powers(BASE, _SLAB)
_DOWN = _powers(pow(BASE, -1, 1 << 64), _SLAB)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span ``data[start:end]``; spans are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SLAB, "right")))
        high = ends[to - 1]
        if high - low <= _SLAB:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(BYTE_CODES[data[low:high]] * _UP[:high - low], out=sums[1:])
            out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * _DOWN[starts[at:to] - low]
        else:  # one span beyond a slab, piece by piece
            total, scale = 0, 1
            for s in range(low, high, _SLAB):
                piece = BYTE_CODES[data[s:min(s + _SLAB, high)]]
                total += int((piece * _UP[:len(piece)]).sum(dtype=np.uint64)) * scale
                scale = scale * pow(BASE, _SLAB, 1 << 64) % (1 << 64)
            out[at] = total % (1 << 64)
        at = to
    return mixed(out + (ends - starts).astype(np.uint64))


class Block:
    """Consecutive texts: ``data`` holds their bytes, ``bounds`` where each begins and the last ends."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.n = len(bounds) - 1

    def spans(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of member bytes within a text."""
        inside = members[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = before[1:].copy()
        after[:-1] = inside[1:]
        after[-1:] = False
        cuts = self.bounds[self.bounds < len(inside)]
        before[cuts] = False
        after[self.bounds[self.bounds > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code points of each span."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=sums[1:])
        return sums[ends] - sums[starts]

    def total(self, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of weights (or count) by text number."""
        return np.bincount(texts, weights, self.n).astype(np.int64)


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Block]:
    """Cut an Arrow array of texts into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, where, content = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        part = data[bounds[at]:bounds[to]]
        yield Block(at, LOWER[part] if lower else part, bounds[at:to + 1] - bounds[at])
        at = to


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every ``n`` consecutive word hashes, across texts as well."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out *= GRAM_BASE
        out += words[k:len(words) - n + 1 + k]
    return out
