"""Words of Arrow text batches, shared by the text operators.

A batch is cut into slices of bounded size, so a worker's memory does not depend on how
many rows Spark puts in a batch. Words are looked at once per distinct spelling: each slice
yields the distinct words and, per running word, an index into them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once by a worker. A longer single text forms a slice of its own.
SLICE_BYTES = 8 << 20

# White space that separates words: space, tab, LF, VT, FF and CR.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    distinct: pa.Array  # distinct spellings of the slice
    codes: np.ndarray  # running words as indexes into ``distinct``
    starts: np.ndarray  # position in ``codes`` where each text begins, plus the end


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One ``large_string`` array; a null text becomes an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Pieces of the batches with at most ``limit`` bytes of text (or one row), and their texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = text_array(batch.column(column))
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(row, stop - row), texts.slice(row, stop - row)
            row = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, and where each begins in them, plus the end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def strings(raw: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``raw`` cut into strings of the given byte lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))


def words(texts: pa.Array) -> Words:
    """Words of the texts: maximal runs of anything but white space."""
    raw, bounds = buffers(texts)
    inside = ~SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = bounds[(bounds > 0) & (bounds < len(raw))]
    first[cut] = inside[cut]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    coded = strings(raw[inside], ends - starts).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.searchsorted(starts, bounds))


def hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every worker."""
    raw, bounds = buffers(distinct.cast(pa.large_string()))
    data, at = raw.tobytes(), bounds.tolist()
    return np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(at, at[1:])), np.uint64, len(distinct))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and products of them behave like hashes."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def per_text(reduce: np.ufunc, values: np.ndarray, starts: np.ndarray, empty: float = 0) -> np.ndarray:
    """``reduce`` (such as ``np.add``) over the values of each text; ``empty`` for a text without any."""
    out = np.full(len(starts) - 1, empty, dtype=values.dtype)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, starts[:-1][full])
    return out
