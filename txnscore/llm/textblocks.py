"""Words of Arrow text columns as hash arrays, without a Python object per word.

Tasks receive texts as Arrow batches. These helpers find and hash all words of
a batch with a few passes over its bytes. A word is a maximal run of the bytes
a table marks; bytes from 0x80 on (all of a non-ASCII character) can be marked
only together, so runs of bytes and runs of characters are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at once, and so the size of the temporary arrays.
PIECE_BYTES = 1 << 21

_BASE = pow(3, 41, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: list[np.ndarray] = []


def marked(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that are set for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~marked((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and all non-ASCII characters.
ALPHANUMERIC = marked((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added while the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column: row i is bytes[offsets[i]:offsets[i + 1]]; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that the text column of each holds about `most` bytes."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < length:
        size = max(length, 2 * PIECE_BYTES)
        _POWERS[:] = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` successive bytes."""
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[: max(0, len(data) - size + 1)])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each pair of positions; equal bytes have equal hashes."""
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(texts: pa.Array, word_byte: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): row i has the words hashes[bounds[i]:bounds[i + 1]], in order; lower folds A-Z."""
    data, offsets = text_bytes(texts)
    inside = word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    at = 0
    while at < len(starts):  # whole words, about PIECE_BYTES at a time
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        low, high = starts[at], ends[end - 1]
        power, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        hashes[at:end] = (sums[ends[at:end] - low] - sums[starts[at:end] - low]) * inverse[starts[at:end] - low]
        at = end
    return np.searchsorted(starts, offsets), mix(hashes)


def windows(bounds: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes) of each row's runs of `size` successive words; a shorter row with words is one run."""
    rolled = hashes.copy()
    for step in range(1, size):
        rolled[:-step] += hashes[step:] * np.uint64(pow(_BASE, 2 * step + 1, 1 << 64))
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    new_bounds = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(bounds[:-1] - new_bounds[:-1], counts) + np.arange(new_bounds[-1])
    out = rolled[at]
    for row in np.flatnonzero((lengths > 0) & (lengths < size)):
        value = int(lengths[row])
        for word in hashes[bounds[row] : bounds[row + 1]]:
            value = (value * _BASE + int(word)) % (1 << 64)
        out[new_bounds[row]] = value
    return new_bounds, mix(out)
