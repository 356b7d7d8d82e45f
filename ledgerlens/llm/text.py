"""Vectorised text handling for Arrow batches: words, hashes and windows.

Tasks hand whole texts to these functions as one byte buffer with document
offsets, and get arrays back with an entry per word or per byte. Nothing here
touches Spark. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes; one longer text is a group of its own.
GROUP_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte, so UTF-8 stays valid.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Stretches of the bytes (words or lines) in text order; those of row i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


#: Rows of a group at most, so that a row number fits in 14 bits.
GROUP_ROWS = 1 << 14


def grouped_texts(column: pa.Array, group_bytes: int = GROUP_BYTES, group_rows: int = GROUP_ROWS) -> Iterator[Texts]:
    """Split a text column into groups of whole rows, each of about ``group_bytes``."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + group_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + group_rows, len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def sliced(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 8 * GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text."""
    for rows in batches:
        for texts in grouped_texts(rows.column(column), most_bytes):
            yield rows.slice(texts.first_row, len(texts))


def words(texts: Texts, breaks: np.ndarray = WHITE_SPACE) -> Spans:
    """Maximal runs of bytes that are not breaks; runs never cross rows."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(breaks[texts.data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    bounds = texts.offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < n)]
    starts[bounds] = inside[1:-1][bounds]
    ends[bounds - 1] = inside[1:-1][bounds - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def lines(texts: Texts) -> Spans:
    """The pieces between line feeds; an empty text is one empty line."""
    feeds = np.flatnonzero(texts.data == 10)
    rows = np.searchsorted(texts.offsets, feeds, side="right") - 1
    before = np.bincount(rows, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(before + 1)])
    starts, ends = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    starts[first[:-1]], ends[first[1:] - 1] = texts.offsets[:-1], texts.offsets[1:]
    at = np.arange(len(feeds)) + rows
    ends[at], starts[at + 1] = feeds, feeds + 1
    return Spans(starts, ends, first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _with_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, GROUP_BYTES + 1)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers, _inverse_powers = both
    return _powers, _inverse_powers


class SpanHasher:
    """64-bit hashes of any stretches of one buffer, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _with_powers(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, words: Spans) -> np.ndarray:
    """Hashes of all words, a stretch of the text at a time, so that long input takes no more memory."""
    cuts = np.searchsorted(words.starts, np.arange(0, len(texts.data) + GROUP_BYTES, GROUP_BYTES))
    parts = [np.zeros(0, dtype=np.uint64)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            low, high = words.starts[a], words.ends[b - 1]
            parts.append(SpanHasher(texts.data[low:high])(words.starts[a:b] - low, words.ends[a:b] - low))
    return np.concatenate(parts)


def window_hashes(values: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Order-sensitive hashes of each ``size`` consecutive values; windows may cross rows."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((0xD6E8FEB86659FD93 + 2 * seed * 0x2545F4914F6CDD1D) % 2**64 | 1)
    total = np.full(count, seed + size, dtype=np.uint64)
    for i in range(size):
        total *= factor
        total += values[i : i + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting is several times faster here than numpy's hashing ``unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def windows_inside(spans: Spans, size: int) -> np.ndarray:
    """Indices of the words at which a window of ``size`` words of one row begins."""
    if len(spans.starts) < size:
        return np.zeros(0, dtype=np.int64)
    inside = np.ones(len(spans.starts), dtype=bool)
    for i in range(1, size):
        inside[np.maximum(spans.first[1:] - i, 0)[spans.first[1:] >= i]] = False
    return np.flatnonzero(inside[: len(spans.starts) - size + 1])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values, in time that doesn't depend on ``size``."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:count], upto[size - 1 : size - 1 + count])


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the given stretches."""
    steps = np.bincount(starts, minlength=length + 1).astype(np.int64)
    steps -= np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every stretch, one stretch after the other."""
    total = int(lengths.sum())
    steps = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return steps + np.arange(total)


def joined_words(texts: Texts, words: Spans, keep: np.ndarray) -> pa.Array:
    """Each row's kept words with one space between them."""
    lengths = (words.ends - words.starts + 1)[keep]
    joined = np.append(texts.data, np.uint8(32))[gathered(words.starts[keep], lengths)]
    after = np.cumsum(lengths)
    joined[after - 1] = 32
    last = np.cumsum(np.bincount(words.rows[keep], minlength=len(texts)))
    some = np.diff(last, prepend=0) > 0
    inside = np.ones(len(joined), dtype=bool)
    inside[after[last[some] - 1] - 1] = False
    offsets = np.append(0, after)[last] - np.cumsum(some)
    offsets = pa.py_buffer(np.append(0, offsets).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(joined[inside]))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, dealt out anew so that no key's rows are split."""
    waiting: list[pa.RecordBatch] = []
    for rows in batches:
        if not rows.num_rows:
            continue
        keys = np.asarray(rows.column(key))
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or keys[0] != waiting[-1].column(key)[-1].as_py()):
            ready = [*waiting, rows.slice(0, cut)]
            yield pa.concat_batches(ready)
            waiting = []
        elif cut:
            yield rows.slice(0, cut)
        waiting.append(rows.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)


def unpacked_values(column: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """How many numbers of a kind each row of a binary column holds, and all of them, one row after the other."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return np.diff(offsets) // values.itemsize, values


_ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
}


def arrow_schema(declared: str) -> pa.Schema:
    """The Arrow schema of a table declared as ``name type, name type``."""
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (part.split() for part in declared.split(","))])


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from numpy or Arrow columns; unsigned hashes are stored as signed longs."""
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        array = column if isinstance(column, pa.Array) else pa.array(column)
        arrays.append(array if array.type == field.type else array.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
