"""Packing of tokenised documents into fixed windows by best-fit decreasing.

A document longer than the window is first cut into full windows; what is left
over is packed with all short documents.  The pieces are dealt evenly over
tasks by a hash, each task reads its pieces from longest to shortest, and a
segment tree over remaining capacities finds the tightest open window for each.
A task keeps only its open windows, and its padding is that of one more window
at most, so the tasks need not know of each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bpe import WordVocabulary, blocks
from rivalry.llm.common import map_arrow, read_table, utf8

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Windows with room left, under a segment tree whose leaves are the remaining capacities."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns a window with the least room of at least ``need``, and that room."""
        filled, node = self.filled, need + self.leaves
        while not filled[node]:
            while node & 1:  # nothing to the right below this parent: climb
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            filled[node] = 0
            while node > 1 and not filled[node ^ 1]:
                node >>= 1
                filled[node] = 0
        return window, room


@lru_cache(maxsize=1)
def word_vocabulary(file: str) -> WordVocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return WordVocabulary(file)


def cut_pieces(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenises every text, ends it with ``end_id``, and cuts it into full windows and a rest.

    Returns one row per piece.  A null or empty text is the end id alone.
    Repeated rows give their pieces again; other columns than ``doc_id`` and
    ``text`` are ignored.
    """

    def pieces(batch: pa.RecordBatch):
        encode = word_vocabulary(tokenizer_file).encode
        doc_ids, texts = batch.column("doc_id").to_pylist(), utf8(batch, "text")
        for first, last in blocks(texts):
            ids, bounds = encode(texts[first:last])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds += np.arange(len(bounds))  # each text has one more now
            rows = []
            for doc_id, begin, end in zip(doc_ids[first:last], bounds.tolist(), bounds[1:].tolist()):
                for start in range(begin, end, window):
                    part = ids[start : min(start + window, end)]
                    rows.append((doc_id, start - begin, len(part), zlib.crc32(part), end - begin))
            yield dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), zip(*rows)))

    return map_arrow(docs.select("doc_id", "text"), pieces, PIECE)


def pack_pieces(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens (columns of ``cut_pieces``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        open_windows, made = OpenWindows(window), 0
        for batch in batches:
            sequences, offsets = [], []
            for length in batch.column("length").to_pylist():
                found = open_windows.take(length) if length < window else None
                if found:
                    sequence, room = found
                else:
                    sequence, room, made = task + made, window, made + 1
                sequences.append(sequence)
                offsets.append(window - room)
                if room > length:
                    open_windows.put(sequence, room - length)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    dealt = pieces.repartition(F.rand(7)).sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids_crc32")
    return dealt.mapInArrow(pack, f"{PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Packs all documents into sequences of ``window`` tokens; one row per piece.

    An empty table gives an empty result; see ``cut_pieces`` for null and empty texts.
    """
    return pack_pieces(cut_pieces(docs, tokenizer_file, window, end_id), window)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs the corpus into 4,096-token training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")
