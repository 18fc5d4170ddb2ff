"""Shared pieces of the text operators: Arrow mapping, row keys, and hashes of words and byte windows in bulk."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at exactly these characters.
WORD_BREAKS = b" \t\n\r\x0b\x0c"

_BREAK = np.zeros(256, bool)
_BREAK[list(WORD_BREAKS)] = True
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class Memo(dict):
    """Remembers a function of a word; forgets everything at ``limit`` entries, so memory is bounded."""

    def __init__(self, fn: Callable, limit: int = 500_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.fn(word)
        return value


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key(*cols: str) -> Column:
    """64-bit key of a row by its columns; fully repeated rows share it and so share every decision."""
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in cols])


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null texts become empty."""
    return [b or b"" for b in batch.column(name).cast(pa.binary()).to_pylist()]


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` for a function from one batch to dictionaries of columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in fn(batch):
                yield pa.RecordBatch.from_arrays([column(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> _U(32))  # a new array, changed in place from here on
    for _ in range(2):
        x *= _U(0xD6E8FEB86659FD93)
        x ^= x >> _U(32)
    return x


def text_blocks(batch: pa.RecordBatch, name: str, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, end row, their bytes, and where each text starts and ends in them.

    Null texts are empty. A longer text forms a block of its own.
    """
    column = pc.fill_null(batch.column(name).cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class WindowHash:
    """Hashes of any windows of one byte array, from running sums of byte times base to the power of its place."""

    #: Length up to which powers are kept for the next array: that of a block of texts.
    KEPT = (1 << 20) + 1
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls, n = type(self), len(data) + 1
        powers, self.inverse = cls._powers, cls._inverse
        if len(powers) < n:
            powers, self.inverse = (np.full(n, _U(base)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
            for table in (powers, self.inverse):
                table[0] = 1
                np.multiply.accumulate(table, out=table)
            if n <= cls.KEPT:
                cls._powers, cls._inverse = powers, self.inverse
        self.sums = np.zeros(n, np.uint64)
        terms = data.astype(np.uint64)
        terms += _U(1)
        terms *= powers[: n - 1]
        np.cumsum(terms, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block of texts, and the place of each text's first word (and of the end)."""
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(_BREAK[data], out=word[1:-1])
    starts, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    inner = bounds[1:-1]  # a text's end cuts a word even where no white space does
    cut = inner[word[inner] & word[inner + 1]]
    starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return WindowHash(data)(starts, ends), np.searchsorted(starts, bounds)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the bounds of each row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``lists`` for 64-bit numbers, but each row is one binary value, which Spark moves and stores as a whole."""
    offsets = (np.asarray(bounds) * 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array) -> np.ndarray:
    """All numbers of a column made by ``packed``."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)
