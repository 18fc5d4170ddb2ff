"""Held-out accuracy of the toxicity model on invented sentences, some with invented insults."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.llm import toxicity as T
from rivalry.llm.toxicity import fit_toxicity
from tests.llm.conftest import prose

INSULTS = ("you grubwit", "filthy snorkbag", "utter blithergob")  # made up for the test


def documents(rng: random.Random, first: int, n: int) -> list[tuple[int, str, int]]:
    out = []
    for i in range(first, first + n):
        toxic = i % 4 == 0
        words = prose(rng, 40).split(" ")
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_separates_unseen_documents(spark, corpus):
    rng = random.Random(3)
    known, fresh = documents(rng, 0, 400), documents(rng, 1000, 200)
    labels = spark.createDataFrame([(i, t) for i, _, t in known] + [(1, None), (None, 1), (99999, 0)], "doc_id long, toxic int")
    model = fit_toxicity(corpus([r[:2] for r in known]), labels)
    odd = corpus([r[:2] for r in fresh] + [(1, None), (2, ""), (3, "x"), (4, prose(rng, 60_000))])
    scores = {r.doc_id: r.score for r in odd.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in fresh)
    assert right >= 190
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] < 0.5 and scores[4] < 0.5


def test_without_labels_nothing_is_toxic(spark, corpus):
    docs = corpus([(1, "a b"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in docs.select(model.score(F.col("text"))).collect())
    assert corpus([]).select(model.score(F.col("text"))).count() == 0


def plain_ratio(words: dict[str, tuple[int, int]], judged: str) -> float:
    """The word ratio straight from the definition, with counts in dictionaries."""

    def grams(word):
        signs = f"\2{word}\3"
        return [(signs[max(0, i - T.CONTEXT) : i], signs[i]) for i in range(1, len(signs))]

    own, shared = (defaultdict(Counter), defaultdict(Counter)), defaultdict(Counter)
    for word, counts in words.items():
        for context, sign in grams(word):
            for side in (0, 1):
                own[side][context][sign] += counts[side]
            shared[context][sign] += sum(counts)
    for length in range(T.CONTEXT, 0, -1):  # shorter contexts count their different longer ones
        for context, sign in [(c, s) for c, found in shared.items() if len(c) == length for s in found]:
            shared[context[1:]][sign] += 1

    def below(context, sign):
        rest = below(context[1:], sign) if context else 1 / T.SIGNS
        if context not in shared:
            return rest
        found = shared[context]
        return (max(found[sign] - T.DISCOUNT, 0) + T.DISCOUNT * len([n for n in found.values() if n]) * rest) / found.total()

    def chance(side, context, sign):
        found = own[side][context]
        left = T.SHARED + T.DISCOUNT * len([n for n in found.values() if n])
        return (max(found[sign] - T.DISCOUNT, 0) + left * below(context, sign)) / (found.total() + T.SHARED)

    return sum(math.log(chance(1, *g) / chance(0, *g)) for g in grams(judged))


def test_word_ratios_match_plain_kneser_ney():
    """Made-up words in several scripts; new ones share beginnings with known ones or nothing at all."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé日") for _ in range(rng.randint(1, 12))): (rng.randint(0, 5), rng.randint(1, 4)) for _ in range(60)}
    words["never"] = (0, 0)
    ratios = T.fit_words(list(words), *np.array(list(words.values())).T)
    judged = [*words, "abc", "aaaaaaaaaaaaaaaaaa", "zzz", "日b"]
    assert ratios(judged) == pytest.approx([plain_ratio({w: n for w, n in words.items() if sum(n)}, w) for w in judged], abs=1e-4)


def test_fitting_needs_little_memory_for_each_character():
    words, n = [f"{i % 50:02d}" * 10 for i in range(40_000)], np.ones(40_000, int)
    tracemalloc.start()
    T.fit_words(words, n, n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * sum(len(w) + 1 for w in words)


def test_held_out_rule(spark):
    ids = [0, 1, 5, 17, 123456789, None]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "doc_id long").select(T.held_out()).collect()]
    assert got == [i is not None and zlib.crc32(str(i).encode()) % 5 == 0 for i in ids]
