"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

import random

from rivalry.llm.decontamination import benchmark_overlaps
from tests.llm.conftest import prose


def overlaps(text: str, item: str) -> bool:
    a, b = text.lower().split(), item.lower().split()
    size = min(13, len(b))
    needed = 11 if size == 13 else size
    return size >= 9 and any(
        sum(x == y for x, y in zip(a[i : i + size], b[j : j + size])) >= needed
        for i in range(len(a) - size + 1) for j in range(len(b) - size + 1)
    )


def test_equals_comparison_of_all_windows(spark, corpus):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (40, 25, 13, 12, 10, 9, 8)] + ["", None]
    texts = [None, "", "one"]
    for item in items[:7] * 12:
        words = item.split()
        cut = words[rng.randrange(len(words) // 2) :][: rng.randrange(8, 30)]
        for _ in range(rng.randrange(4)):
            cut[rng.randrange(len(cut))] = "other"
        texts.append(f"{prose(rng, rng.randrange(20))}\n{' '.join(cut).upper()}  {prose(rng, rng.randrange(20))}")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(corpus([*enumerate(texts), (3, texts[3])]), benchmark).collect()}
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if t and item and overlaps(t, item)}
    assert got == expected and len(expected) > 20


def test_empty_tables(spark, corpus):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(corpus([(1, "a " * 20)]), nothing).count() == 0
    assert benchmark_overlaps(corpus([]), spark.createDataFrame([(1, "a b " * 20)], "item_id long, text string")).count() == 0
