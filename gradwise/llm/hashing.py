"""Array kernels over Arrow text columns: words, hashes of words and of runs of tokens.

A text column arrives as one byte buffer with offsets, so words and n-grams are found
and hashed with whole-array NumPy steps instead of a Python loop over rows. Work goes
in chunks of about a million tokens, which bounds memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
SLICE = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that separate words where only letters and digits count; bytes of other scripts are letters.
SIGNS = np.zeros(256, bool)
SIGNS[:128] = True
SIGNS[48:58] = SIGNS[65:91] = SIGNS[97:123] = False
#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _MULTIPLIER if kind == "up" else pow(_MULTIPLIER, -1, 1 << 64)
        row = np.full(max(n, CHUNK + 4096), base, np.uint64)
        row[0] = 1
        _powers[kind] = np.multiply.accumulate(row)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offsets of its rows; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about `size` bytes of text, one row at least, which bounds the arrays made from them."""
    for batch in batches:
        _, rows = text_buffer(batch.column(column))
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(rows, rows[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def words(data: np.ndarray, rows: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of bytes that are no gaps (white space), and the offsets of rows in that list."""
    solid = ~gaps[data]
    first, last = solid.copy(), solid.copy()
    if len(data):
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = rows[:-1][rows[:-1] < rows[1:]]  # rows that are not empty
        first[edges] = solid[edges]
        ends = rows[1:][rows[:-1] < rows[1:]] - 1
        last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range; starts ascend. Bytes are looked up in BYTE_VALUES."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + CHUNK)))
        high = int(ends[i:j].max())
        part = values[low:high]
        part = BYTE_VALUES[part] if part.dtype == np.uint8 else part
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * _power("up", high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _power("down", high - low + 1)[a]
        i = j
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(range_hash(data, starts, ends))


def rolling_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return range_hash(values, at, at + size)


def within_rows(rows: np.ndarray, size: int) -> np.ndarray:
    """Which starts have `size` tokens left in their row; as many as there are tokens."""
    step = np.zeros(rows[-1] + 1, np.int8)
    long = rows[1:] - rows[:-1] >= size
    np.add.at(step, rows[:-1][long], 1)
    np.add.at(step, rows[1:][long] - size + 1, -1)
    return np.cumsum(step[:-1], dtype=np.int8).astype(bool)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of `size` words of each row, sorted, with the offsets of rows.

    A row with fewer words has its whole sequence as its one shingle; without words it has none.
    """
    count = rows[1:] - rows[:-1]
    full = np.flatnonzero(within_rows(rows, size)) if len(hashes) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    row = np.concatenate([np.searchsorted(rows, full, "right") - 1, short])
    starts = np.concatenate([full, rows[short]])
    ends = np.concatenate([full + size, rows[short + 1]])
    order = np.argsort(starts, kind="stable")
    value = mix(range_hash(hashes, starts[order], ends[order]))
    row = row[order]
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[keep], row[keep]
    return value, np.searchsorted(row, np.arange(len(rows)))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32)
