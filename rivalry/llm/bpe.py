"""Byte-pair encoding and decoding of whole texts, for many words at once.

Each short word is a row that holds its parts and, beside them, the rank of
every two neighbours.  One step scans all rows for their lowest rank, joins
that pair by deleting the boundary between its parts, and looks up the ranks
of the new neighbours.  Words are encoded once per block of texts, however
often they occur; a long run without a break goes through a heap instead, as
scanning it again for every join would take the square of its length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rivalry.llm.common import map_arrow, read_table

#: Words of more parts are joined through a heap.
SHORT = 32
#: Texts are encoded in blocks of about so many characters.
BLOCK = 4_000_000
NONE = np.int32(2**31 - 1)
#: How byte-level vocabularies cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_UNEVEN = re.compile(r" (?:\s|$)").search
_LED = re.compile(r" \S").match
_LONE_SPACE = re.compile(r"(?<! )(?= \S)").split


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places ``starts[i] .. starts[i] + lengths[i]`` of all ``i``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def bounds_of(lengths: Iterable[int]) -> np.ndarray:
    return np.r_[0, np.cumsum(np.fromiter(lengths, np.int64))]


def cut_text(text: str) -> list[str]:
    """Pieces of a text that vocabularies encode on their own, each from a lone space before a word up to the next."""
    if _UNEVEN(text):
        return _LONE_SPACE(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def numbered(lists: list[list]) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct strings of all lists, the number of each string in order, and the bounds of each list."""
    distinct = list(dict.fromkeys(chain.from_iterable(lists)))
    number = dict(zip(distinct, range(len(distinct))))
    bounds = bounds_of(map(len, lists))
    return distinct, np.fromiter(map(number.__getitem__, chain.from_iterable(lists)), np.int64, bounds[-1]), bounds


class PairMerger:
    """Joins neighbouring parts by rank, lowest first and leftmost among equals, until no pair has one."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], rank[order].astype(np.int32)
        self.merged = np.zeros(int(rank.max(initial=0)) + 1, np.int32)
        self.merged[rank] = merged

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` where the vocabulary doesn't join it."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    @cached_property
    def by_pair(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def join_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of equally many parts; yields which rows are done and their parts, as they get done."""
        row = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(row):
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(row)), at]
            if (done := low == NONE).any():
                yield row[done], parts[done]
                row, parts, ranks, at, low = (x[~done] for x in (row, parts, ranks, at, low))
            each = np.arange(len(row))
            parts[each, at] = self.merged[low]
            parts = self._without(parts, each, at + 1)
            ranks = self._without(ranks, each, at)
            for side in (at - 1, at):
                near = (side >= 0) & (side < ranks.shape[1])
                here, side = each[near], side[near]
                ranks[here, side] = self.rank(parts[here, side], parts[here, side + 1])
        yield row, parts

    @staticmethod
    def _without(table: np.ndarray, rows: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The table with one cell less in each row."""
        keep = np.ones(table.shape, bool)
        keep[rows, column] = False
        return table[keep].reshape(len(table), table.shape[1] - 1)

    def join_long(self, parts: np.ndarray) -> list[int]:
        """The same for one row of any length."""
        n, ranks = len(parts), self.rank(parts[:-1], parts[1:])
        part, after, before = parts.tolist(), list(range(1, n + 1)), list(range(-1, n))
        heap = [(int(ranks[i]), i, part[i], part[i + 1]) for i in np.flatnonzero(ranks != NONE).tolist()]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= n or part[j] != b:
                continue  # one of the two has been joined since
            part[i], part[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    pair = part[left], part[right]
                    found = self.by_pair.get(pair[0] << 32 | pair[1])
                    if found is not None:
                        heapq.heappush(heap, (found, left, *pair))
        return [p for p in part if p >= 0]

    def __call__(self, parts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words, given their first parts end to end and the bounds of each word."""
        lengths = np.diff(bounds)
        tokens, left = parts.astype(np.int32), lengths.copy()
        for n in np.unique(lengths[lengths > 1]).tolist():
            words = np.flatnonzero(lengths == n)
            starts = bounds[words]
            if n > SHORT:
                for word, start in zip(words.tolist(), starts.tolist()):
                    found = self.join_long(parts[start : start + n])
                    tokens[start : start + len(found)], left[word] = found, len(found)
                continue
            for rows, found in self.join_short(tokens[starts[:, None] + np.arange(n)]):
                tokens[starts[rows][:, None] + np.arange(found.shape[1])] = found
                left[words[rows]] = found.shape[1]
        return tokens[ragged(bounds[:-1], left)], np.r_[0, np.cumsum(left)]


def byte_signs() -> list[str]:
    """The sign that stands for each byte in byte-level vocabulary files: itself if it prints, else one above 255."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in prints else next(other)) for b in range(256)]


def read_vocabulary(file: str) -> dict:
    """A vocabulary file of the ``tokenizers`` format."""
    with open(file, encoding="utf-8") as f:
        return json.load(f)


def file_merger(saved: dict) -> PairMerger:
    """The merges of a vocabulary file, in the file's order."""
    vocab, merges = saved["model"]["vocab"], saved["model"]["merges"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
    left, right, merged = ([vocab[t] for t in tokens] for tokens in zip(*[(a, b, a + b) for a, b in merges]))
    return PairMerger(np.array(left), np.array(right), np.arange(len(merges)), np.array(merged))


class ByteVocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` format."""

    def __init__(self, file: str):
        saved = read_vocabulary(file)
        vocab = saved["model"]["vocab"]
        signs = byte_signs()
        byte = {ord(sign): b for b, sign in enumerate(signs)}
        self.first = np.array([vocab[s] for s in signs], np.int32)
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes[i] = bytes(byte[ord(c)] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.merger = file_merger(saved)
        self.find_words = regex.compile(WORDS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def words(self, text: str, special: bool = True) -> list[str]:
        """The words of a text; special strings stand whole among them unless they count as plain text."""
        if not special or not any(s in text for s in self.special):
            return self.find_words(text)
        parts = self.split_special(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.find_words(part))]

    def tokens(self, pieces: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of many pieces of text, and where each piece's start among them and how many they are."""
        text = "".join(pieces)
        marked = special and any(s in text for s in self.special)
        # Words never reach over a lone space, so all pieces that begin with one are cut in one go.
        alone = [i for i, p in enumerate(pieces) if not _LED(p) or (marked and any(s in p for s in self.special))]
        apart = [self.words(pieces[i], special) for i in alone]
        led = list(pieces)
        for i in alone:
            led[i] = ""
        words = self.find_words("".join(led))
        first = np.searchsorted(bounds_of(map(len, words)), bounds_of(map(len, led)))
        starts, lengths = first[:-1], np.diff(first)
        ends = len(words) + bounds_of(map(len, apart))
        starts[alone], lengths[alone] = ends[:-1], np.diff(ends)
        words += chain.from_iterable(apart)

        data = np.frombuffer("".join(words).encode("utf-8", "surrogatepass"), np.uint8)
        signs = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        ids, bounds = self.merger(self.first[data], signs[bounds_of(map(len, words))])
        if marked:  # one token, written over the first of its letters', the others dropped
            kept = np.diff(bounds)
            for i in [i for i, w in enumerate(words) if w in self.special]:
                ids[bounds[i]], kept[i] = self.special[words[i]], 1
            ids, bounds = ids[ragged(bounds[:-1], kept)], np.r_[0, np.cumsum(kept)]
        return ids, bounds[starts], bounds[starts + lengths] - bounds[starts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts end to end, and the bounds of each text's."""
        pieces, order, ends = numbered([cut_text(t) for t in texts])
        ids, starts, lengths = self.tokens(pieces)
        return ids[ragged(starts[order], lengths[order])], np.r_[0, np.cumsum(lengths[order])][ends]

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, where each token's start and how many they are."""
        bounds = bounds_of(map(len, self.bytes))
        return np.frombuffer(b"".join(self.bytes), np.uint8), bounds[:-1], np.diff(bounds)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of tokens; bytes that aren't UTF-8 become U+FFFD."""
        data, starts, lengths = self.spelled
        return data[ragged(starts[ids], lengths[ids])].tobytes().decode("utf-8", "replace")


class WordVocabulary:
    """A byte-level vocabulary file that drops case and white space and has tokens of their own for word ends."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        saved = read_vocabulary(file)
        vocab, end = saved["model"]["vocab"], saved["model"]["end_of_word_suffix"]
        self.inner = np.array([vocab[s] for s in byte_signs()], np.int32)
        self.last = np.array([vocab[s + end] for s in byte_signs()], np.int32)
        self.merger = file_merger(saved)
        pattern = saved["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern + "| ").findall
        self.special = [t["content"].encode() for t in saved["added_tokens"]]
        self.library = Tokenizer.from_file(file)

    def tokens(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many pieces without white space, end to end, and the bounds of each piece's."""
        text = unicodedata.normalize("NFC", b" ".join(pieces).decode("utf-8", "replace"))
        # Letters lose their case one by one; Python alone would write a word's last sigma differently.
        found = self.find_words(text.replace("Σ", "σ").lower())
        breaks = np.fromiter(map(" ".__eq__, found), bool, len(found))
        words = [w for w in found if w != " "]
        data = np.frombuffer("".join(words).encode(), np.uint8)
        signs = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        bounds = signs[bounds_of(map(len, words))]
        parts = self.inner[data]
        parts[bounds[1:] - 1] = self.last[data[bounds[1:] - 1]]
        ids, bounds = self.merger(parts, bounds)
        words_before = np.r_[0, np.flatnonzero(breaks) - np.arange(breaks.sum()), len(words)]
        return ids, bounds[words_before] if pieces else np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts end to end, and the bounds of each text's."""
        signs = set(b" ".join(texts).decode("utf-8", "replace"))
        # Letters of the newest Unicode versions aren't letters to the library.
        apart = [*self.special, *(c.encode() for c in signs if unicodedata.category(c) == "Cn")]
        marked = {i for i, t in enumerate(texts) if any(s in t for s in apart)}
        pieces, order, ends = numbered([[] if i in marked else t.split() for i, t in enumerate(texts)])
        ids, bounds = self.tokens(pieces)
        lengths = np.diff(bounds)[order]
        ids, ends = ids[ragged(bounds[order], lengths)], np.r_[0, np.cumsum(lengths)][ends]
        # Rare texts, so the library itself encodes them.
        own = {i: self.library.encode(texts[i].decode("utf-8", "replace"), add_special_tokens=False).ids for i in sorted(marked)}
        more = np.zeros(len(texts), np.int64)
        more[list(own)] = list(map(len, own.values()))
        ids = np.insert(ids, np.repeat(ends[:-1], more), np.fromiter(chain.from_iterable(own.values()), np.int32))
        return ids, ends + np.r_[0, np.cumsum(more)]


class PieceVocabulary:
    """A SentencePiece byte-pair model: any two parts join that together are a piece, the best-scored piece first.

    The model puts a space before a text; pass texts with that space.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, self.bytes = {}, [b""] * model.vocab_size()
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:-1], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                pieces[piece] = i
                self.bytes[i] = piece.replace("\u2581", " ").encode()
        self.sizes = np.array([len(b) for b in self.bytes])
        # Only runs of spaces share a score; ranked by number they still join to the same tokens.
        ordered = sorted(pieces, key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        pairs = np.array([
            (pieces[piece[:k]], pieces[piece[k:]], rank, pieces[piece])
            for rank, piece in enumerate(ordered) for k in range(1, len(piece))
            if piece[:k] in pieces and piece[k:] in pieces
        ])
        self.merger = PairMerger(*pairs.T)
        #: Signs without a piece get a number above all pieces, which nothing joins.
        self.first = np.arange(0x110000, dtype=np.int32) + len(self.bytes)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        self.first[ord(" ")] = self.first[0x2581]

    def tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of many pieces of text, and where each piece's start among them and how many they are."""
        signs = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        ids, bounds = self.merger(self.first[signs], bounds_of(map(len, pieces)))
        unknown = np.flatnonzero(ids >= len(self.bytes))
        if len(unknown):  # signs without a piece become one token for each byte
            coded = [chr(i - len(self.bytes)).encode("utf-8", "surrogatepass") for i in ids[unknown].tolist()]
            width = np.ones(len(ids), np.int64)
            width[unknown] = list(map(len, coded))
            places = np.r_[0, np.cumsum(width)]
            ids, bounds = np.repeat(ids, width), places[bounds]
            ids[ragged(places[unknown], width[unknown])] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return ids, bounds[:-1], np.diff(bounds)


@lru_cache(maxsize=2)
def byte_vocabulary(file: str) -> ByteVocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return ByteVocabulary(file)


def blocks(texts: list[str], limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """First and end row of runs of texts of about ``limit`` characters; a longer text forms a block of its own."""
    first = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, row
            first, size = row, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the list of token ``ids`` of every row's text.

    Special strings of the vocabulary inside a text become their own tokens;
    none are added.  Null texts count as empty and have no tokens.  Repeated
    rows are encoded again; other columns are ignored; an empty table gives
    an empty result.
    """

    def encode(batch: pa.RecordBatch):
        vocabulary = byte_vocabulary(tokenizer_file)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for first, end in blocks(texts, BLOCK // 4):  # smaller, as the decoder beside it needs memory too
            ids, bounds = vocabulary.encode(texts[first:end])
            yield {"doc_id": batch.column("doc_id").slice(first, end - first),
                   "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))}

    return map_arrow(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds the ``text`` that each row's ``ids`` stand for; a null list gives an empty text."""

    # A column function, so that Spark runs it in one Python worker with others on the same lists.
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        vocabulary = byte_vocabulary(tokenizer_file)
        ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array((vocabulary.decode(ids[a:b]) for a, b in zip(ends, ends[1:])), pa.string())

    return encoded.select("doc_id", "ids", decode("ids").alias("text"))


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of tokens as little-endian unsigned 32-bit numbers."""
    values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    decoded = decode_tokens(encode_texts(read_table(spark, tables_dir, "documents"), file), file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
