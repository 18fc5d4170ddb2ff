"""Near-duplicate documents by DartMinHash signatures over weighted five-word shingles.

A text is a weighted set: its shingles, weighted by how often they occur.
Hashed darts are thrown at the area of (weight, time) of every shingle; only
darts early enough to matter are ever made, a number that depends on the
signature's length and not on the text's.  Each dart belongs to one of the
signature's coordinates, and the earliest dart of a coordinate is kept, so two
texts agree in a coordinate with a probability equal to their weighted Jaccard
similarity.  Bands of coordinates give the candidate pairs, which are compared
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import lists, map_arrow, mix, packed, read_table, row_key, text_blocks, word_hashes
from rivalry.llm.neighbours import shared_buckets, similar_groups
from rivalry.session import materialize

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def weighted_shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a block of texts as sets of units: the n-th time a shingle occurs is a unit of its own.

    ``first`` bounds each text's words.  A text shorter than ``width`` words is
    one shingle.  Returns the units' hashes and each text's bounds among them.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    bounds = np.r_[0, np.cumsum(counts)]
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(text)) - bounds[text] + first[text]
    last = first[text + 1] - 1
    shingle = np.zeros(len(text), np.uint64)
    for k in range(width):
        inside = start + k <= last
        shingle = np.where(inside, shingle * _BASE + words[np.minimum(start + k, last)], shingle)
    # Sorting by text and shingle brings repeats together.
    shift = _U(20)  # a block has fewer than 2**20 texts
    key = (text.astype(np.uint64) << (_U(64) - shift)) | (mix(shingle) >> shift)
    key.sort()
    place = np.arange(len(key))
    repeat = place - np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]][: len(key)], place, 0))
    return mix((key << shift) + repeat.astype(np.uint64) * _BASE), bounds


def dart_minhash(units: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures (texts x ``size``) of weighted sets given as hashed units; empty sets have zeros."""
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), size), np.uint64)
    late = (size * math.log(size) + 2 * size) / np.maximum(sizes, 1)  # so many darts are expected to fill all coordinates
    todo = np.flatnonzero(sizes)
    while len(todo):
        texts = np.repeat(todo, sizes[todo])
        unit = units if len(todo) == len(sizes) else np.concatenate([units[bounds[t] : bounds[t + 1]] for t in todo])
        time, throw = np.zeros(len(unit)), 0
        cells, times, darts = [], [], []
        while len(unit):
            throw += 1
            dart = mix(unit + np.multiply(_BASE, np.arange(throw, throw + 1, dtype=np.uint64)))
            # Times between darts are exponential: first drop by a threshold what is too late.
            part = (dart >> _U(11)).astype(np.float64) * 2.0**-53
            early = part < -np.expm1(time - late[texts])
            unit, texts, dart = unit[early], texts[early], dart[early]
            time = time[early] - np.log1p(-part[early])
            cells.append(texts * size + (mix(dart) % _U(size)).astype(np.int64))
            times.append(time)
            darts.append(dart)
        cell, time, dart = np.concatenate(cells), np.concatenate(times), np.concatenate(darts)
        best = np.full(out.size, np.inf)
        np.minimum.at(best, cell, time)
        won = time == best[cell]
        out.reshape(-1)[cell[won]] = dart[won] | _U(1)
        todo = todo[(out[todo] == 0).any(axis=1)]
        late[todo] *= 2
        out[todo] = 0
    return out


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` neighbouring coordinates, different for each band."""
    texts, size = signatures.shape
    bands = signatures.reshape(texts, size // rows, rows)
    value = np.broadcast_to(np.arange(size // rows, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        value = mix(value * _BASE + bands[:, :, k])
    return value


def sketch_documents(docs: DataFrame, width: int = 5, bands: int = 16, rows: int = 4) -> DataFrame:
    """``member`` (hash of the text) and ``items`` (hashed shingle units) of every row; ``members`` and ``buckets`` for ``shared_buckets``."""

    def sketch(batch: pa.RecordBatch):
        for first, last, data, ends in text_blocks(batch, "text"):
            units, bounds = weighted_shingles(*word_hashes(data, ends), width)
            buckets = band_hashes(dart_minhash(units, bounds, bands * rows), rows).view(np.int64)
            member, some = batch.column("member").slice(first, last - first), np.diff(bounds) > 0
            filled = np.r_[0, np.cumsum(some)]
            yield {
                "member": member,
                "members": packed(member.to_numpy()[some], filled),
                "buckets": packed(buckets[some].reshape(-1), filled * bands),
                "items": lists((units >> _U(32)).astype(np.uint32).view(np.int32), bounds),
            }

    return map_arrow(docs.select("member", "text"), sketch, "member long, members binary, buckets binary, items array<int>")


def group_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 16, rows: int = 4) -> DataFrame:
    """The class of every row's text: ``text_key, class_key`` once for each text that has a near duplicate.

    Two texts are linked if the weighted Jaccard similarity of their
    ``width``-word shingles is at least ``similarity``; a class is a connected
    component of links.  ``text_key`` is ``text_key_of("text")``.  Texts
    without a partner are left out; equal texts have equal keys.  Texts without words
    (null, empty or white space) are linked to no other text.
    """
    sketches = materialize(sketch_documents(docs.select(text_key_of("text").alias("member"), "text"), width, bands, rows))
    shared = shared_buckets(sketches, bands)
    # Only texts that share a bucket are ever compared; the others' shingles stay where they are.
    wanted = materialize(shared.select("member").distinct())
    sets = materialize(sketches.join(wanted, "member", "left_semi").groupBy("member").agg(F.first("items").alias("items")))
    return similar_groups(shared, sets, similarity).select(F.col("node").alias("text_key"), F.col("component").alias("class_key"))


def text_key_of(column: str):
    """Hash by which equal texts are known; a null text equals an empty one."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size, representative`` for every row of ``docs``.

    A class is named by its least ``doc_id``.  Exactly one row of each class is
    its representative, also among repeated rows; null ids come last.  Needs
    ``doc_id`` and ``text``; other columns are ignored.
    """
    classes = group_near_duplicates(docs, similarity)
    rows = docs.select("doc_id", text_key_of("text").alias("text_key"), F.monotonically_increasing_id().alias("row"))
    keyed = materialize(
        rows.join(classes, "text_key", "left").select("doc_id", "row", F.coalesce("class_key", "text_key").alias("class_key"))
    )
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    # Written, so that the join below is free to split a class that has very many rows.
    named = materialize(keyed.groupBy("class_key").agg(best, F.count("*").alias("class_size")))
    return keyed.join(named, "class_key").select(
        "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("representative")
    )


def keep_representatives(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, the one with the least ``doc_id``.

    Texts without words form one class for each distinct text.
    """
    classes = group_near_duplicates(docs, similarity)
    keyed = docs.select(text_key_of("text").alias("_text"), row_key("doc_id", "text").alias("_row"), "doc_id")
    named = keyed.join(classes.withColumnRenamed("text_key", "_text"), "_text", "left")
    best = named.groupBy(F.coalesce("class_key", "_text")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"))
    chosen = docs.withColumn("_row", row_key("doc_id", "text")).join(best.select("best._row"), "_row", "left_semi")
    return chosen.dropDuplicates(["_row"]).drop("_row")


def document_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
