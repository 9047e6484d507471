"""Words of Arrow text batches as numpy arrays, for vectorised work inside tasks.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes that a 256-entry
table maps to a non-zero value, so separators must be ASCII.  Words and runs of words get
64-bit hashes from prefix sums: multiplying by the inverse of an odd base removes the
position, so equal words (or equal runs) have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def blank_separated() -> np.ndarray:
    """Byte table: everything but space and the ASCII controls 9 to 13 is kept as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1  # a zero byte is part of a word; any non-zero value marks it
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


def lowered_alphanumeric() -> np.ndarray:
    """Byte table: digits, ASCII letters in lower case, and all non-ASCII bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    kept = np.zeros(256, dtype=bool)
    kept[48:58] = kept[65:91] = kept[97:123] = kept[128:] = True
    table[~kept] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values so that any subset of bits is usable as a hash."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        inverse = pow(base, -1, 1 << 64)
        have = _POWERS[base] = tuple(
            np.concatenate([np.ones(1, np.uint64),
                            np.multiply.accumulate(np.full(size - 1, b, np.uint64))])
            for b in (base, inverse))
    return have


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal runs."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the documents of one slice, in order."""

    data: np.ndarray      # bytes of all texts
    bounds: np.ndarray    # byte offsets of the documents, one more than documents
    start: np.ndarray     # byte offset of each word
    end: np.ndarray
    hashes: np.ndarray    # uint64 per word
    first: np.ndarray     # index of each document's first word, one more than documents

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrases(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``k`` words inside one document."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        doc = self.doc
        at = np.flatnonzero(doc[:n - k + 1] == doc[k - 1:])
        return at, run_hashes(self.hashes, at, at + k, WORD_BASE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls count as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(column: pa.Array, table: np.ndarray, sides: np.ndarray | None = None) -> Words:
    """Words of each text; ``sides`` maps bytes to -1, 0 or 1 and also cuts between -1 and 1."""
    data, bounds = text_bytes(column)
    mapped = table[data]
    inside = mapped > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if sides is not None:
        side = sides[data]
        begins[1:] |= side[1:] * side[:-1] < 0
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]  # a word never runs from one document into the next
    start = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(stops) + 1
    return Words(data, bounds, start, end, run_hashes(mapped, start, end, BYTE_BASE),
                 np.searchsorted(start, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 2 << 20, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``max_bytes`` of text (or one longer document)
    and ``max_rows`` documents."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1
            to = min(max(to, at + 1), at + max_rows, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
