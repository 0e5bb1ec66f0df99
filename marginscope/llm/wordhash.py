"""64-bit hashes of words and word windows for many texts at once, with numpy.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return.  A hash is a polynomial over the bytes (or over the hashes
of the words in a window) modulo 2**64, read off prefix sums and then mixed, so
the cost per byte is a few vector operations whatever the window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so that the temporary
# arrays (a few dozen bytes for each byte of text) stay small.  A longer text
# forms a slice of its own.
SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of ``base`` and of its inverse modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if size > 8 * SLICE_BYTES:  # a very long text: do not keep its tables
            return tables[0], tables[1]
        have = _powers[base] = (tables[0], tables[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit of ``h`` (uint64) over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Mixed hash of values[start:end] for every span."""
    up, down = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a run of texts: byte spans, hashes and the row each is in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        if len(data):
            edge[0], edge[-1] = inside[0], inside[-1]
        # a text boundary inside a run of word bytes both ends and starts a word
        cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        bounds = np.flatnonzero(edge)
        if len(cuts):
            bounds = np.sort(np.concatenate([bounds, cuts, cuts]))
        self.starts, self.ends = bounds[::2], bounds[1::2]
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1
        self.first = np.searchsorted(self.starts, offsets)  # first word of each row, and the end
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = _span_hashes(
                self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_BASE
            )
        return self._hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every ``size``-word window that
        lies within one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return at, _span_hashes(self.hashes, at, at + size, _WORD_BASE)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, UTF-8 bytes, row offsets) slices of
    about :data:`SLICE_BYTES`; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
