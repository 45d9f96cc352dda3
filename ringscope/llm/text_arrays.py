"""Words and shingles of many texts at once, as numpy arrays.

Inside a task the texts of an Arrow batch lie in one byte buffer. Words are
maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
their 64-bit hashes come from one running polynomial sum over the buffer, so
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds a task's
# memory; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a slice's length."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, min(1 << n.bit_length(), SLICE_BYTES + 1)), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def text_slices(batch: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of successive slices of up to `limit`
    bytes, or one longer text; a null text is empty."""
    values = batch.column(column)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) and values.num_chunks else values
    if not len(values):
        return
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds): byte spans of all words; text i has words bounds[i]:bounds[i+1]."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    edge = solid != before
    opens = edge & solid
    closes = edge & before
    inner = offsets[1:-1]
    joint = inner[solid[inner] & before[inner]]  # a text ends and the next begins without white space
    opens[joint] = closes[joint] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, or of wider integers; equal spans have equal hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    codes = _CODES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(_BASE))
    np.cumsum(codes * _power_table(_BASE, len(data)), out=total[1:])
    back = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of each text's runs of `width` words. A text of fewer
    words has its whole sequence as one shingle, a text without words none."""
    n = np.diff(bounds)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], count) + np.arange(out_bounds[-1])
    left = np.repeat(bounds[1:], count) - first  # words of the text from here on
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    acc = np.zeros(len(first), np.uint64)
    for k in range(width):
        word = padded[first + k]
        word[left <= k] = 0
        acc = mix(acc * np.uint64(0xD6E8FEB86659FD93) + word)
    return acc, out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their bounds."""
    parts = [np.unique(values[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    out = np.concatenate(parts) if parts else values
    return out, np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def ragged_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for none."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
