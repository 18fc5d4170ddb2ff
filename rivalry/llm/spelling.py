"""Spelling variants: rare words that are one letter away from a much more frequent one.

A word's letters form a set whose members are a letter and how many of it came
before, so two words one letter apart differ in two members at most: one in
each for a replaced letter, one in all for a missing one.  The members are
dealt into a few parts by a hash, and a word's signatures leave out as many
parts as members may differ: words one letter apart share at least one.  A
single change also leaves the first or the second half of a word as it is, so
each signature is joined with one half.  Words that share a signature are then
compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.llm.common import map_arrow, mix, utf8
from rivalry.session import materialize

RUN = re.compile("[a-zÀ-ÿ]+")
PARTS = 3
_U = np.uint64


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts; A to Z are lower-cased, other letters are not.

    Null texts have no words; repeated rows count again; other columns than
    ``text`` are ignored.
    """

    def count(batch: pa.RecordBatch):
        found: Counter[str] = Counter()
        for text in utf8(batch, "text"):
            found.update(RUN.findall(text.lower().decode("utf-8", "replace")))
        yield {"word": list(found), "n": list(found.values())}

    return map_arrow(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hash(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))


def signatures(words: list[str], parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word and signature, for all signatures of all words.

    Words of equal length leave out two parts; words whose lengths differ by
    one leave out one, under the length of the shorter.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    of = np.repeat(np.arange(len(words)), lengths)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    order = np.lexsort((letters, of))
    of, letters = of[order], letters[order]
    new = np.r_[True, (of[1:] != of[:-1]) | (letters[1:] != letters[:-1])][: len(of)]
    place = np.arange(len(of))
    before = place - np.maximum.accumulate(np.where(new, place, 0))
    member = mix(letters * _U(1 << 20) + before.astype(np.uint64) + _U(1))
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (of, (member >> _U(40)) % _U(parts)), member)

    numbers, out = [], []
    every = np.arange(len(words))

    def add(kind: int, left_out: tuple[int, ...], shorter: np.ndarray, half: np.ndarray):
        rest = sums[:, [p for p in range(parts) if p not in left_out]].sum(axis=1, dtype=np.uint64)
        tag = _U(kind + sum(2 << (4 + p) for p in left_out)) + shorter.astype(np.uint64) * _U(1 << 16)
        numbers.append(every)
        out.append(mix(mix(rest + tag) + half))

    for missing in (0, 1, -1):  # equal lengths; this word is the shorter one; it is the longer one
        shorter = lengths + min(missing, 0)
        cuts = (shorter // 2).tolist()
        firsts = _hash([w[:c] for w, c in zip(words, cuts)])
        seconds = _hash([w[len(w) - s + c :] for w, s, c in zip(words, shorter.tolist(), cuts)])
        for left_out in combinations(range(parts), 1 if missing else 2):
            add(2 * abs(missing), left_out, shorter, firsts)
            add(2 * abs(missing) + 1, left_out, shorter, seconds)
    return np.concatenate(numbers), np.concatenate(out)


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the distinct ``words`` (``word, n``) that differ by one letter, in both directions.

    Returns ``word, other, other_n``.
    """

    def sign(batch: pa.RecordBatch):
        number, signature = signatures(batch.column("word").to_pylist())
        yield {"signature": signature.view(np.int64), "word": batch.column("word").take(pa.array(number)),
               "n": batch.column("n").take(pa.array(number))}

    signed = map_arrow(words, sign, "signature long, word string, n long")
    a, b = signed.alias("a"), signed.alias("b")
    pairs = (
        a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")))
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select(F.col("a.word").alias("v"), F.col("a.n").alias("v_n"), F.col("b.word").alias("w"), F.col("b.n").alias("w_n"))
        .distinct()
    )
    both = F.array(
        F.struct(F.col("v").alias("word"), F.col("w").alias("other"), F.col("w_n").alias("other_n")),
        F.struct(F.col("w").alias("word"), F.col("v").alias("other"), F.col("v_n").alias("other_n")),
    )
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each row of ``forms`` (``word, form``): where following forms from the word ends.

    Every form is several times as frequent as its word, so chains are short
    and have no rings.  A word has few letters and so few variants: no form is
    the end of more than some thousand links.
    """
    steps = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        found = materialize(
            roots.join(steps, F.col("root") == F.col("at"), "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        roots = found.drop("moved")
        if not found.where("moved").head(1):
            return roots


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each of the distinct ``words`` (``word, n``) with the word that it is a variant of.

    ``form`` is the most frequent word one letter away (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often, else
    null; ``root`` is where following forms ends, the word itself without one;
    ``n_near`` counts all words one letter away.  An empty table gives an
    empty result.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.minus_n") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = follow_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of at least ``min_letters`` letters that occur ``min_count`` times or more, with their usual spelling.

    Columns as in ``group_variants``; short words are left out, as most have
    neighbours that are other words.
    """
    words = count_words(docs).where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters))
    return group_variants(materialize(words), ratio)
