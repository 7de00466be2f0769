"""Word positions and hashes of whole texts, computed for many documents at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the UTF-8 bytes of a slice
of rows, so no Python loop runs per word or per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the polynomial hashes over bytes and over words (modulo 2**64).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of consecutive rows: ``hashes``/``start``/``end`` per word, ``offsets`` per row, ``sums`` per byte."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each run of bytes from ``start`` to ``end``."""
        return mix((self.sums[end] - self.sums[start]) * powers(BYTE_BASE, len(self.sums))[1][start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n at least."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have


def text_slices(texts: pa.Array, times: int = 1) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``times`` :data:`SLICE_BYTES` of text each (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + times * SLICE_BYTES, side="right")))
        yield at, to
        at = to


def split_words(texts: pa.Array, lower: bool = False, parting: bytes = b"") -> Words:
    """The words of every row of ``texts`` (null: none).

    ``lower`` folds A-Z to a-z first; the ASCII characters in ``parting`` part words too.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    row_at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[row_at[0] : row_at[-1]] if buffer else np.empty(0, np.uint8)
    row_at = row_at - row_at[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    if parting:
        inside &= ~np.isin(data, np.frombuffer(parting, np.uint8))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = row_at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(sums))[0][: len(data)], out=sums[1:])
    words = Words(np.empty(0, np.uint64), start, end, np.searchsorted(start, row_at), data, sums)
    return words._replace(hashes=words.span_hashes(start, end))


def window_hashes(hashes: np.ndarray, length: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the position of its first word."""
    n = len(hashes)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = powers(base, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: n - length + 1])


def whole_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` words lie within one row, by the position of their first word."""
    n = int(offsets[-1])
    if n < length:
        return np.empty(0, bool)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(n - length + 1) + length <= ends[: n - length + 1]
