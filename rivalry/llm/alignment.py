"""Alignment of two tokenizers: which tokens of one stand where the other's do, and how usual that is.

Every text is cut by a byte-level vocabulary (A) and by a SentencePiece
vocabulary (B).  Byte offsets where tokens of both end cut the text into
groups; the two tokens that end a group are linked.  Tokens can only end
together if one's bytes end with the other's, so the two vocabularies fix the
list of pairs that can ever occur: a few hundred thousand, whatever the size
of the corpus.  A minimal perfect hash numbers these pairs.  A first pass
counts links in one dense vector per task, the vectors are summed in a tree,
and a second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bpe import ByteVocabulary, PieceVocabulary, blocks, cut_text, numbered, ragged
from rivalry.llm.common import map_arrow, read_table
from rivalry.llm.perfect_hash import PerfectHash


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.r_[0, np.cumsum(values)][bounds])


class Aligned:
    """Distinct pieces of text, cut by both vocabularies."""

    def __init__(self, aligner: Aligner, pieces: list[str]):
        self.aligner = aligner
        (self.a, self.n_a), (self.b, self.n_b) = (
            (ids[ragged(starts, n)], n)
            for ids, starts, n in (aligner.a.tokens(pieces, special=False), aligner.b.tokens(pieces))
        )
        ends_a, ends_b = np.cumsum(aligner.sizes_a[self.a]), np.cumsum(aligner.b.sizes[self.b])
        at = np.searchsorted(ends_a, ends_b)
        self.last_b = np.flatnonzero(ends_a[np.minimum(at, len(ends_a) - 1)] == ends_b)  # last tokens of each group
        self.last_a = at[self.last_b]
        self.slots = aligner.pairs(pair_key(self.a[self.last_a], self.b[self.last_b]))
        self.bounds = np.searchsorted(self.last_a, np.r_[0, np.cumsum(self.n_a)])

    def groups(self) -> list[str]:
        """Groups of each piece as ``a1,a2|b1;a3|b2,b3;``."""
        sign_a, sign_b = self.aligner.signs
        in_a, in_b = np.arange(len(self.a)), np.arange(len(self.b))
        group_a, group_b = np.searchsorted(self.last_a, in_a), np.searchsorted(self.last_b, in_b)
        out = np.empty(len(in_a) + len(in_b), object)
        # Tokens of A stand behind those of B in all groups before; tokens of B also behind A's of their own group.
        out[in_a + np.r_[0, self.last_b + 1][group_a]] = sign_a[(self.last_a[group_a] == in_a).astype(int), self.a]
        out[in_b + self.last_a[group_b] + 1] = sign_b[(self.last_b[group_b] == in_b).astype(int), self.b]
        signs, ends = out.tolist(), np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(signs[i:j]) for i, j in zip([0, *ends], ends)]


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


class Aligner:
    """Both vocabularies, and the perfect hash of all token pairs that can end together."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteVocabulary(byte_file), PieceVocabulary(piece_file)
        self.sizes_a = np.array([len(t) for t in self.a.bytes])
        by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for found, tokens in zip(by_bytes, (self.a.bytes, self.b.bytes)):
            for i, token in enumerate(tokens):
                found.setdefault(token, []).append(i)
        keys = []
        for side, tokens in enumerate((self.a.bytes, self.b.bytes)):
            for i, token in enumerate(tokens):
                for start in range(len(token)):
                    for other in by_bytes[1 - side].get(token[start:], ()):
                        keys.append((i << 32 | other) if side == 0 else (other << 32 | i))
        self.pairs = PerfectHash(np.array(keys, np.uint64))

    @property
    def signs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number with the sign behind it: within a group, and as the last of its side."""
        if not hasattr(self, "_signs"):
            self._signs = tuple(
                np.array([[f"{i}{sign}" for i in range(len(tokens))] for sign in ("," + end)], object)
                for tokens, end in ((self.a.bytes, "|"), (self.b.bytes, ";"))
            )
        return self._signs

    def read(self, texts: list[str | None]) -> Iterator[tuple[int, int, Aligned, np.ndarray, np.ndarray]]:
        """Blocks of texts: first and end row, their distinct pieces, the order of pieces, and each text's bounds in it."""
        # A text with B's own sign for a space doesn't come back from its tokens, so it has none.
        texts = [" " + t if t and "▁" not in t else "" for t in texts]
        for first, end in blocks(texts):
            pieces, order, bounds = numbered([cut_text(t) if t else [] for t in texts[first:end]])
            yield first, end, Aligned(self, pieces), order, bounds


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_file, piece_file)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for vector in batch.column("counts"):
            counts = np.frombuffer(vector.as_buffer(), np.int64)
            total = counts.copy() if total is None else total + counts
    if total is not None:
        yield pa.RecordBatch.from_pydict({"leaf": pa.array([0], pa.int32()), "counts": [total.tobytes()]})


def count_links(docs: DataFrame, byte_file: str, piece_file: str) -> np.ndarray:
    """How often each pair is linked in all texts, by its slot in the aligner's perfect hash.

    Each task sends one vector, whose length depends on the vocabularies
    alone; about as many tasks as the root of their number sum them first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        total = np.zeros(len(both.pairs), np.int64)
        for batch in batches:
            for _, _, found, order, _ in both.read(batch.column("text").to_pylist()):
                times = np.repeat(np.bincount(order, minlength=len(found.n_a)), np.diff(found.bounds))
                total += np.bincount(found.slots, times, len(total)).astype(np.int64)
        leaf = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"leaf": pa.array([leaf], pa.int32()), "counts": [total.tobytes()]})

    schema = "leaf int, counts binary"
    leaves = docs.select("text").mapInArrow(count, schema)
    branches = leaves.repartition(isqrt(docs.rdd.getNumPartitions()) + 1, "leaf").mapInArrow(_summed, schema)
    root = branches.repartition(1).mapInArrow(_summed, schema).first()
    return np.frombuffer(root["counts"], np.int64) if root else np.zeros(len(aligner(byte_file, piece_file).pairs), np.int64)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token groups of every row's text, and how usual their links are in all texts.

    ``groups`` lists the tokens of both vocabularies as ``a1,a2|b1;a3|b2,b3``.
    ``n_best`` counts links that are the most frequent of their B token, ties
    included; ``count_sum`` adds up how often each link's pair is linked.
    Null and empty texts, and texts that hold U+2581, have no tokens: empty
    ``groups`` and zeros.  Repeated rows count each time; other columns are
    ignored; an empty table gives an empty result.
    """
    counts = count_links(docs, byte_file, piece_file)
    b = (aligner(byte_file, piece_file).pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(int(b.max()) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    best = counts == highest[b]

    def align(batch: pa.RecordBatch):
        for first, end, found, order, bounds in aligner(byte_file, piece_file).read(batch.column("text").to_pylist()):
            groups = found.groups()
            text = ["".join(map(groups.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:])]
            of_pieces = {
                "n_a": found.n_a, "n_b": found.n_b, "n_links": np.diff(found.bounds),
                "n_best": sums(best[found.slots], found.bounds), "count_sum": sums(counts[found.slots], found.bounds),
            }
            yield {"doc_id": batch.column("doc_id").slice(first, end - first), "groups": text,
                   **{name: sums(values[order], bounds) for name, values in of_pieces.items()}}

    schema = "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string"
    return map_arrow(docs.select("doc_id", "text"), align, schema)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document between the byte-level and the piece vocabulary, with a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    found = align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Both tokens that end a group are linked, and no others end together.
    return found.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        digest.alias("groups_sha256"),
    )
