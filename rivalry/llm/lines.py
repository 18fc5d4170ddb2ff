"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Every line is a set of character shingles.  A one-permutation MinHash sketch
puts lines into buckets that nearly all similar pairs share, candidate pairs
are compared by their whole shingle sets, and the connected components of
similar lines keep one line each: the first by document id and line number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import _BREAK, WindowHash, lists, map_arrow, mix, packed, read_table, row_key, text_blocks
from rivalry.llm.neighbours import shared_buckets, similar_groups
from rivalry.session import materialize

_U = np.uint64
FILTER_BITS = 24
#: Bytes of a shingle; one starts at every character.
WIDTH = 8
#: Stands where no shingle starts; no minimum takes it.
NONE = _U(2**64 - 1)
#: Bytes of text looked at together: arrays of this length stay in a core's cache.
BLOCK = 1 << 18


class Lines:
    """The lines of a block of texts: line bounds, keys, and which have any word."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        upper = data - np.uint8(ord("A")) < 26  # smaller bytes wrap around
        self.data = data | (upper.view(np.uint8) << 5)
        self.hash = WindowHash(self.data)
        self.breaks = np.flatnonzero(self.data == 10)
        self.starts = np.sort(np.r_[ends[:-1], self.breaks + 1])
        self.ends = np.sort(np.r_[self.breaks, ends[1:]])
        self.of_text = np.arange(len(ends)) + np.searchsorted(self.breaks, ends)
        word = np.zeros(len(data) + 1, bool)  # one more, as the last line may start at the end
        np.logical_not(_BREAK[self.data], out=word[:-1])
        self.filled = (self.ends > self.starts) & np.logical_or.reduceat(word, self.starts)
        self.keys = np.where(self.filled, self.hash(self.starts, self.ends) | _U(1), _U(0)).view(np.int64)

    def shingles(self) -> np.ndarray:
        """Hash of the shingle that starts at each byte, or ``NONE``; a line shorter than a shingle has one, of its key."""
        padded = np.r_[self.data, np.zeros(WIDTH, np.uint8)]
        value = mix(np.ndarray(len(self.data), "<u8", padded, strides=(1,)).copy())
        value[self.breaks] = NONE
        for k in range(1, WIDTH):
            late = self.ends - k
            value[late[late >= self.starts]] = NONE
        inside = (self.data & 0xC0) == 0x80
        if inside.any():
            value[inside] = NONE
        short = np.flatnonzero((self.ends > self.starts) & (self.ends - self.starts < WIDTH))
        value[self.starts[short]] = mix(self.keys[short].view(_U))
        return value

    def of_bytes(self, numbers: np.ndarray) -> np.ndarray:
        """The line's number out of ``numbers`` for each byte."""
        return np.repeat(numbers, np.diff(self.starts, append=len(self.data)))


def sketch_lines(lines: Lines, chosen: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket per band of every chosen line (one-permutation MinHash, empty bins filled from the next)."""
    bits = (bands * rows - 1).bit_length()
    value = lines.shingles()
    cell = (value >> _U(64 - bits)).view(np.int64)
    cell += lines.of_bytes(np.arange(len(lines.starts)) << bits)
    sketch = np.full(len(lines.starts) << bits, NONE, _U)
    np.minimum.at(sketch, cell, value)
    bins = np.ascontiguousarray(sketch.reshape(-1, 1 << bits)[chosen].T)
    for k in [*range(len(bins))][::-1] * 2:  # twice, as the first bins follow the last
        np.copyto(bins[k], bins[(k + 1) % len(bins)], where=bins[k] == NONE)
    value = np.broadcast_to(np.arange(bands, dtype=_U)[:, None], (bands, len(chosen)))
    for k in range(rows):
        value = mix(value * _U(0x9E3779B97F4A7C15) + bins[k * bands : (k + 1) * bands])
    return np.ascontiguousarray(value.T).view(np.int64)


def line_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of a column of lines."""
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    (_, _, data, ends), = text_blocks(batch, "text", 1 << 40)
    lines = Lines(data, ends)
    value = lines.shingles()
    there = value != NONE
    return lines.of_bytes(np.arange(len(column)))[there], value[there]


def line_similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of two columns of lines."""
    found = []
    for column in (a, b):
        line, value = line_values(column)
        keys = np.sort((line.astype(_U) << _U(48)) | (value >> _U(16)))  # far faster than np.unique
        found.append(keys[np.r_[True, keys[1:] != keys[:-1]]])
    every = np.sort(np.concatenate(found))
    twice = every[1:][every[1:] == every[:-1]]
    common, total = (np.bincount((x >> _U(48)).astype(np.int64), minlength=len(a)) for x in (twice, every))
    return common / np.maximum(total - common, 1)


def similar_lines(both: DataFrame, similarity: float) -> DataFrame:
    """The rows whose lines ``a`` and ``b`` have at least the given similarity."""

    def compare(batch: pa.RecordBatch):
        for first in range(0, len(batch), 400):
            part = batch.slice(first, 400)
            alike = pa.array(line_similarity(part.column("a"), part.column("b")) >= similarity)
            yield {c: part.column(c).filter(alike) for c in ("u", "v")}

    return map_arrow(both.select("u", "v", "a", "b"), compare, "u long, v long")


def _member_filter(shared: DataFrame) -> np.ndarray:
    """A fixed number of bits, eight to a byte, one of them set for each line that shares a bucket: most other lines need no comparison."""
    bit = F.pmod("member", F.lit(1 << FILTER_BITS))
    slots = (
        shared.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[slots.column("slot").to_numpy()] = slots.column("mask").to_numpy()
    return bits.view(np.uint8)


def repeated_lines(docs: DataFrame, similarity: float = 0.8, bands: int = 8, rows: int = 3) -> DataFrame:
    """``key, drop``: for each row key of ``docs`` that loses lines, their numbers from 0.

    Lines are compared without regard to ASCII case.  Lines without words are
    never dropped.  Lines shorter than a shingle only match equal ones.  Rows with the same ``doc_id`` and text are one document.
    """
    rows_in = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", "text")

    def sketch(batch: pa.RecordBatch):
        for first, last, data, ends in text_blocks(batch, "text", BLOCK):
            lines = Lines(data, ends)
            _, chosen = np.unique(lines.keys, return_index=True)
            chosen = np.sort(chosen[lines.filled[chosen]])
            buckets = sketch_lines(lines, chosen, bands, rows).reshape(-1)
            bounds = np.searchsorted(chosen, lines.of_text)
            span = slice(first, last)
            yield {
                "key": batch.column("key")[span], "doc_id": batch.column("doc_id")[span],
                "lines": lists(lines.keys, lines.of_text),
                "members": packed(lines.keys[chosen], bounds),
                "buckets": packed(buckets, bounds * bands),
            }

    schema = "key long, doc_id long, lines array<long>, members binary, buckets binary"
    sketched = materialize(map_arrow(rows_in, sketch, schema))
    shared = shared_buckets(sketched, bands)
    wanted = _member_filter(shared)

    def texts(batch: pa.RecordBatch):
        for _, _, data, ends in text_blocks(batch, "text", BLOCK):
            lines = Lines(data, ends)
            bit = lines.keys & ((1 << FILTER_BITS) - 1)
            chosen = np.flatnonzero(lines.filled & ((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool))
            _, once = np.unique(lines.keys[chosen], return_index=True)
            chosen = chosen[once]
            raw = lines.data.tobytes()
            yield {"member": lines.keys[chosen], "items": [raw[a:b] for a, b in zip(lines.starts[chosen], lines.ends[chosen])]}

    found = map_arrow(rows_in.select("text"), texts, "member long, items binary")
    items = materialize(found.groupBy("member").agg(F.first("items").alias("items")))
    classes = similar_groups(shared, items, similarity, similar_lines, line_values)

    places = sketched.select("key", "doc_id", F.posexplode("lines").alias("line", "member")).where("member <> 0")
    named = places.join(classes, F.col("member") == F.col("node"), "left").select(
        "key", F.coalesce("component", "member").alias("component"), F.struct(F.col("doc_id").isNull(), "doc_id", "key", "line").alias("place")
    )
    kept = materialize(named.groupBy("component").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1"))
    return (
        named.join(kept, "component").where("place <> kept")
        .groupBy("key").agg(F.collect_set("place.line").alias("drop"))
    )


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, **sketch: int) -> DataFrame:
    """``docs`` with every repeated line removed from ``text``, and ``n_dropped_lines`` added.

    All rows stay, also those left with an empty text; a null text stays null.
    See ``repeated_lines`` for what counts as repeated.  An
    ``n_dropped_lines`` column of the input is replaced.
    """
    drops = repeated_lines(docs, similarity, **sketch).select(F.col("key").alias("_key"), F.col("drop").alias("_drop"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_drop", k))
    return (
        docs.withColumn("_key", row_key("doc_id", "text")).join(drops, "_key", "left")
        .withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped_lines", F.coalesce(F.array_size("_drop"), F.lit(0)))
        .select(*[c for c in docs.columns if c != "n_dropped_lines"], "n_dropped_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the corpus with one copy left of every line that repeats."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
