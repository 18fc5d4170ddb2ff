"""Token counts at every prefix of a text, for a SentencePiece BPE vocabulary.

Pieces of such a vocabulary hold a space mark only at their start, so a text
falls into units (spaces and the word after them) that are encoded
independently.  The counts of all units before a position are a running sum;
inside one unit a dynamic program finds the last piece of every prefix: in a
byte-pair encoding a piece sequence is valid exactly if each neighbouring pair
is, so the last piece of a prefix is unique.

``prefix_table`` stores with each document how many tokens every character
adds, so truncation and budget questions are answered later from the table
alone, to the character, without its texts and without encoding;
``count_tokens`` answers one budget where the text is at hand.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bpe import BLOCK, blocks, bounds_of, ragged
from rivalry.llm.common import Memo, lists, map_arrow, read_table, text_blocks, utf8
from rivalry.session import materialize

_UNITS = re.compile(r" *[^ ]+| +")
#: Longer units are counted one at a time.
SHORT = 64


def _steps(counts: np.ndarray) -> np.ndarray:
    """Tokens that each sign adds, as signed bytes."""
    if len(counts) and not -128 <= counts.min() <= counts.max() <= 127:
        raise OverflowError("one character changes the number of tokens by more than 127")
    return counts.astype(np.int8)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PrefixSteps:
    """Tokens that each character of a unit adds, for many units at once, by the same dynamic program."""

    def __init__(self, counter: PrefixCounter, limit: int = 500_000, pair_limit: int = 2_000_000):
        self.counter, self.limit, self.pair_limit = counter, limit, pair_limit
        self.pieces = sorted(counter.pieces)
        self.ids = [counter.model.piece_to_id(p) for p in self.pieces]
        nodes = {"": 0}  # beginnings of pieces
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        keys = np.array([nodes[n[:-1]] << 32 | ord(n[-1]) for n in nodes if n])
        order = np.argsort(keys)
        self.keys, self.next = keys[order], order + 1
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))
        self.known: dict[str, bytes] = {}
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        self.pairs, self.valid = np.full(1, -1), np.zeros(1, bool)

    def _learn(self, pairs: np.ndarray) -> None:
        """Notes which pairs of neighbouring pieces the model leaves as they are."""
        pairs = np.unique(pairs)
        both = [(p >> 32, p & 0xFFFFFFFF) for p in pairs.tolist()]
        texts = ["\n" + (self.pieces[a] + self.pieces[b]).replace("▁", " ") for a, b in both]
        coded = self.counter.model.encode(texts, num_threads=1)
        valid = [found[2:] == [self.ids[a], self.ids[b]] for found, (a, b) in zip(coded, both)]
        pairs, valid = np.r_[self.pairs, pairs], np.r_[self.valid, valid]
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.valid = pairs[order], valid[order]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it; anything can follow the start or a sign without a piece."""
        fits = left < 0
        inner = np.flatnonzero(~fits)
        pairs = left[inner].astype(np.int64) << 32 | right[inner]
        at, found = _find(self.pairs, pairs)
        if not found.all():
            self._learn(pairs[~found])
            at, _ = _find(self.pairs, pairs)
        fits[inner] = self.valid[at]
        return fits

    def _ends(self, signs: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place after each piece of two signs or more that occurs anywhere, its length and its number."""
        at, node, found = np.arange(len(signs)), np.zeros(len(signs), np.int64), []
        for length in range(1, self.counter.longest + 1):
            inside = room[at] >= length
            at, node = at[inside], node[inside]
            place, known = _find(self.keys, node << 32 | signs[at + length - 1])
            at, node = at[known], self.next[place[known]]
            if length > 1:
                piece = self.piece[node]
                whole = np.flatnonzero(piece >= 0)
                found.append((at[whole] + length, np.full(len(whole), length), piece[whole]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _count(self, units: list[str]) -> list[bytes]:
        """The steps of short units, their leading space mark included."""
        signs = np.frombuffer("".join(f" {u}" for u in units).replace(" ", "▁").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        bounds = bounds_of(len(u) + 1 for u in units)
        place = np.arange(len(signs)) - np.repeat(bounds[:-1], np.diff(bounds))
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(signs))
        end, length, piece = self._ends(signs, room)
        end -= 1  # from here on a prefix goes by its last sign
        # Prefixes of equal length together, and of each the longest piece first.
        order = np.lexsort((-length, place[end]))
        end, length, piece = end[order], length[order], piece[order]
        steps = np.searchsorted(place[end], np.arange(place.max() + 2))

        # A sign of its own is the last piece wherever no longer one is.
        at, known = _find(self.keys, signs)
        last = np.where(known, self.piece[self.next[at]], -1)
        width = np.ones(len(signs), np.int32)
        for i in np.flatnonzero(last < 0).tolist():
            width[i] = len(chr(signs[i]).encode("utf-8", "surrogatepass"))
        by_place = np.argsort(place, kind="stable")
        columns = np.searchsorted(place[by_place], np.arange(len(steps)))
        counts = np.zeros(len(signs), np.int32)
        for k in range(len(steps) - 1):
            here = by_place[columns[k] : columns[k + 1]]
            counts[here] = width[here] + (counts[here - 1] if k else 0)
            ends, lengths, pieces = (x[steps[k] : steps[k + 1]] for x in (end, length, piece))
            if not len(ends):
                continue
            before = ends - lengths
            fits = np.flatnonzero(self._fit(np.where(lengths > k, -1, last[before]), pieces))
            last[ends[fits]] = pieces[fits]
            counts[ends[fits]] = np.where(lengths[fits] > k, 0, counts[before[fits]]) + 1
        added = np.diff(counts, prepend=0)
        added[bounds[:-1]] = counts[bounds[:-1]]
        data, cuts = _steps(added).tobytes(), bounds.tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def __call__(self, units: list[str]) -> bytes:
        """The steps of all units end to end, as signed bytes."""
        new = set(units).difference(self.known)
        if new:
            if len(self.known) > self.limit:
                self.known.clear()
                new = set(units)
            if len(self.pairs) > self.pair_limit:
                self._forget_pairs()
            short = [u for u in new if len(u) < SHORT]
            if short:
                self.known.update(zip(short, self._count(short)))
            for u in new:
                if len(u) >= SHORT:
                    self.known[u] = _steps(np.diff(self.counter.inside(u))).tobytes()
        return b"".join(map(self.known.__getitem__, units))


class PrefixCounter:
    """Exact token counts of a text's prefixes under one SentencePiece model file."""

    def __init__(self, model_file: str, limit: int = 500_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = {self.model.id_to_piece(i) for i in range(self.model.vocab_size())
                       if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.pieces))
        self.counts: dict[str, int] = {}
        self.limit = limit
        self.valid = Memo(self._valid)

    def units(self, text: str) -> list[str]:
        """Independent units of a text, each without the one space mark that the model itself puts before it."""
        text = text.replace("▁", " ")
        if "  " not in text and text[:1] != " ":
            return text.split(" ") if text else []
        parts = _UNITS.findall(text)
        return parts[:1] + [p[1:] for p in parts[1:]]

    def unit_counts(self, units: list[str]) -> np.ndarray:
        new = [u for u in set(units) if u not in self.counts]
        if new:
            if len(self.counts) > self.limit:
                self.counts.clear()
                new = list(set(units))
            self.counts.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            self.counts[""] = 1  # a lone space mark after the text's first unit
        return np.fromiter(map(self.counts.__getitem__, units), np.int64, len(units))

    def count(self, text: str) -> int:
        return int(self.unit_counts(self.units(text)).sum())

    def _valid(self, pair: tuple[str, str]) -> bool:
        text = "\n" + "".join(pair).replace("▁", " ")
        return self.model.encode(text, out_type=str)[2:] == list(pair)

    def inside(self, unit: str) -> list[int]:
        """Token counts of the unit's prefixes, its leading space mark included, by dynamic programming."""
        s = "▁" + unit.replace(" ", "▁")
        counts, last = [0], [""]
        for end in range(1, len(s) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = s[start:end]
                if piece in self.pieces and (
                    not last[start] or last[start] not in self.pieces or self.valid[last[start], piece]
                ):
                    counts.append(counts[start] + 1)
                    break
            else:  # a character outside the vocabulary becomes one token per byte
                piece = s[end - 1]
                counts.append(counts[end - 1] + len(piece.encode("utf-8", "surrogatepass")))
            last.append(piece)
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """``result[i]`` is the number of tokens of ``text[:i]``."""
        out, before = [np.zeros(1, np.int64)], 0
        for k, unit in enumerate(self.units(text)):
            counts = np.array(self.inside(unit))
            out.append(before + counts[1 if k else 2 :])
            before += int(counts[-1])
        return np.concatenate(out)

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Number of tokens, and characters of the longest prefix from which on every shorter word end fits ``budget``.

        Only the unit in which the budget runs out needs its inner prefix counts.
        """
        units = self.units(text)
        ends = np.cumsum(self.unit_counts(units))
        total = int(ends[-1]) if len(ends) else 0
        if total <= budget:
            return total, len(text)
        k = int(np.searchsorted(ends, budget, side="right"))
        start = sum(map(len, units[:k])) + max(0, k - 1)
        left = budget - (int(ends[k - 1]) if k else 0)
        fits = max(i for i, c in enumerate(self.inside(units[k])) if c <= left)
        return total, start + max(0, fits - (0 if k else 1))


@lru_cache(maxsize=1)
def prefix_counter(model_file: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, with the units it remembers."""
    return PrefixCounter(model_file)


@lru_cache(maxsize=1)
def prefix_steps(model_file: str) -> PrefixSteps:
    """The same for the counts at every prefix."""
    return PrefixSteps(prefix_counter(model_file))


def count_tokens(docs: DataFrame, model_file: str, budget: int = 4096) -> DataFrame:
    """Bytes, tokens and the prefix that fits ``budget`` tokens, for every row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty: 0 bytes, 0 tokens.  No begin, end or special tokens are added, and
    nothing is cut or padded.
    """

    def measure(batch: pa.RecordBatch):
        counter = prefix_counter(model_file)
        texts = utf8(batch, "text")
        found = [counter.measure(t.decode("utf-8", "replace"), budget) for t in texts]
        yield {"doc_id": batch.column("doc_id"), "n_bytes": [len(t) for t in texts],
               "n_tokens": [n for n, _ in found], "fit_chars": [c for _, c in found]}

    return map_arrow(docs.select("doc_id", "text"), measure, "doc_id long, n_bytes long, n_tokens long, fit_chars long")


def prefix_table(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, unit_chars, added_tokens`` for every row of ``docs``: token counts at every prefix.

    ``added_tokens`` holds one signed byte for each character of the text, the
    tokens that it adds to the prefix before it; the running sum is the exact
    count of every prefix.  ``unit_chars`` lists the
    characters of each unit of the text (spaces and the word after them).  Most
    of these numbers are 0 or 1, which Parquet compresses well.  Null and empty
    texts have none.
    """

    def measure(batch: pa.RecordBatch):
        steps = prefix_steps(model_file)
        texts = utf8(batch, "text")
        for first, end in blocks(texts, BLOCK // 4):
            units = [steps.counter.units(t.decode("utf-8", "replace")) for t in texts[first:end]]
            bounds = bounds_of(map(len, units))
            chars = np.fromiter(map(len, chain.from_iterable(units)), np.int32, bounds[-1]) + 1  # with the space mark before it
            added = np.frombuffer(steps(list(chain.from_iterable(units))), np.int8)
            places = np.r_[0, np.cumsum(chars, dtype=np.int64)][bounds]
            # The mark before a text's first unit is none of its characters, so the first character adds its token.
            marks = places[:-1][np.diff(bounds) > 0]
            carried = added.copy()
            carried[marks + 1] += added[marks]
            chars[bounds[:-1][np.diff(bounds) > 0]] -= 1
            data, places = np.delete(carried, marks), places - np.r_[0, np.cumsum(np.diff(bounds) > 0)]
            total = np.r_[0, np.cumsum(data, dtype=np.int64)][places]
            yield {
                "doc_id": batch.column("doc_id").slice(first, end - first), "n_bytes": [len(t) for t in texts[first:end]],
                "n_tokens": np.diff(total), "unit_chars": lists(chars, bounds),
                "added_tokens": [data[a:b].tobytes() for a, b in zip(places, places[1:])],
            }

    schema = "doc_id long, n_bytes long, n_tokens long, unit_chars array<int>, added_tokens binary"
    return map_arrow(docs.select("doc_id", "text"), measure, schema)


def prefixes_within(stored: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """The rows of a ``prefix_table`` with, per budget, the characters of the longest prefix that fits.

    ``fit_chars_<budget>`` keeps words whole; ``cut_chars_<budget>`` may end
    inside a word.  Nothing is encoded.
    """

    def cut(batch: pa.RecordBatch):
        units = batch.column("unit_chars")
        sizes, offsets = np.asarray(units.values), units.offsets.to_numpy().astype(np.int64)
        for row, end_row, data, _ in text_blocks(batch, "added_tokens"):
            own = offsets[row : end_row + 1]
            # Running sums over the whole block; a text's own sums start at its first unit.
            counts = np.r_[0, np.cumsum(data.view(np.int8), dtype=np.int64)]
            ends = np.r_[0, np.cumsum(sizes[own[0] : own[-1]], dtype=np.int64)]
            first, last = own[:-1] - own[0], own[1:] - own[0]
            fits = {}
            for budget in budgets:
                limit = counts[ends[first]] + budget
                whole = np.minimum(np.searchsorted(counts[ends], limit, side="right") - 1, last)
                room = ends[np.minimum(whole + 1, last)] - ends[whole] + 1  # places in the unit that doesn't fit
                inside = ragged(ends[whole], room)
                inside = np.where(counts[inside] <= np.repeat(limit, room), inside, 0)
                fits[f"fit_chars_{budget}"] = ends[whole] - ends[first]
                fits[f"cut_chars_{budget}"] = np.maximum.reduceat(inside, np.cumsum(room) - room) - ends[first]
            yield {**{c: batch.column(c).slice(row, end_row - row) for c in ("doc_id", "n_bytes", "n_tokens")}, **fits}

    added = "".join(f", {kind}_chars_{b} long" for b in budgets for kind in ("fit", "cut"))
    return map_arrow(stored, cut, f"doc_id long, n_bytes long, n_tokens long{added}")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, whether it exceeds a 4,096-token window, and where to cut it for three windows.

    All answers come from the stored table of prefix counts.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    stored = materialize(prefix_table(read_table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model"))
    return prefixes_within(stored, (1024, 4096, 16384)).withColumn("over_limit", F.col("n_tokens") > 4096)
