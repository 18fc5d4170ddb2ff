"""Near-duplicate classes against all pairs of texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from rivalry.llm.near_duplicates import keep_representatives, near_duplicate_classes
from rivalry.llm.neighbours import _blocks, block_groups
from tests.llm.conftest import prose


def similarity(a: str, b: str) -> float:
    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / sum((x | y).values())


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def made_texts() -> list[str]:
    rng = random.Random(9)
    texts = []
    for size in (8, 60, 150, 400, 3000):
        base = prose(rng, size)
        texts += [base, base, base.replace(" ", "\n", 3)]
        texts += [edited(rng, base, k) for k in (1, size // 80, size // 60, size // 15, size // 4)]
    return texts + [prose(rng, 50) for _ in range(20)] + ["a", "a", "a b"]


def test_classes_equal_components_of_all_pairs(corpus):
    texts = made_texts()
    group = list(range(len(texts)))
    unsure = set()
    for i, a in enumerate(texts):
        for j in range(i):
            s = similarity(a, texts[j])
            if s >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
            if 0.8 <= s < 0.86:  # may share no band
                unsure |= {i, j}
    got = {r.doc_id: r for r in near_duplicate_classes(corpus(list(enumerate(texts)))).collect()}
    loose = {group[i] for i in unsure}
    for i, g in enumerate(group):
        assert g in loose or got[i].class_id == g
        assert group[got[i].class_id] == g  # never joins texts that are not linked
    assert sum(r.representative for r in got.values()) == len({r.class_id for r in got.values()})


def test_one_document_of_each_class_stays(corpus):
    rng = random.Random(10)
    base = prose(rng, 200)
    rows = [(5, base), (4, edited(rng, base, 1)), (4, base), (None, base), (7, None), (8, ""), (8, ""), (9, " "), (1, prose(rng, 100))]
    docs = corpus(rows)
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 7, 9]
    assert keep_representatives(corpus([])).count() == 0 and near_duplicate_classes(corpus([])).count() == 0


def test_copies_that_resemble_only_their_original_are_one_class(corpus):
    rng = random.Random(11)
    original = prose(rng, 300)
    texts = [original]
    for i in range(400):
        words = original.split()
        for k in rng.sample(range(10, 290, 10), 5):
            words[k] = f"changed{i}"
        texts.append(" ".join(words))
    assert all(similarity(original, t) >= 0.8 for t in texts)
    assert sum(similarity(a, b) >= 0.8 for a, b in zip(texts[1:], texts[2:])) < 20
    assert {r.class_id for r in near_duplicate_classes(corpus(list(enumerate(texts)))).collect()} == {0}


def test_a_block_is_grouped_by_all_of_its_pairs():
    rng = np.random.default_rng(12)
    base = np.arange(40)
    sets = [np.unique(np.where(rng.random(40) < 0.08, rng.integers(40, 90, 40), base + 100 * (i % 3))) for i in range(60)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if common >= 0.8 * (len(a) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    assert block_groups(row, np.concatenate(sets), len(sets), 0.8).tolist() == group


def test_small_buckets_share_blocks(spark):
    shared = spark.range(1000).selectExpr("id div 2 AS bucket", "id AS member", "2L AS weight")
    rows = _blocks(shared, spark.createDataFrame([], "node long, component long")).collect()
    block_of = {r.member: (r.block, r.i, r.j) for r in rows}
    assert len(rows) == len(block_of) == 1000 and len(set(block_of.values())) <= 20
    assert all(block_of[m] == block_of[m + 1] for m in range(0, 1000, 2))
