"""Shards: a continuous curve, near equal bytes and gapless slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from rivalry.llm.sharding import assign_shards, hilbert_index, string_quantiles
from tests.llm.conftest import prose


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_equal_bytes_and_gapless_slots(corpus):
    rng = random.Random(12)
    texts = [None, "", "é"] + [prose(rng, rng.randrange(1, 60)) for _ in range(2000)] + ["copy"] * 500
    rows = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    got = assign_shards(corpus(rows), shards=10).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in got)
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_sources_with_a_common_prefix_are_told_apart(corpus):
    rng = random.Random(13)
    hosts = [f"https://www.crawl.example/{c}" for c in "abcd"]
    rows = [(i, prose(rng, 20), rng.choice(hosts)) for i in range(2000)]
    shards = defaultdict(set)
    for r in assign_shards(corpus(rows), ("source",), shards=8).collect():
        shards[rows[r.doc_id][2]].add(r.shard)
    assert max(map(len, shards.values())) <= 3


def test_string_quantiles_equal_sorted_values(corpus):
    rng = random.Random(14)
    values = [rng.choice(["same", "sam", "é", "", None, str(rng.random())]) for _ in range(999)]
    known = sorted((v for v in values if v is not None), key=str.encode)
    got = string_quantiles(corpus([(i, "x", v) for i, v in enumerate(values)]), "source", 8)
    assert got == [known[-(-len(known) * k // 8) - 1] for k in range(1, 8)]


def test_few_or_no_rows(corpus):
    assert assign_shards(corpus([])).count() == 0
    assert {r.slot for r in assign_shards(corpus([(1, "a"), (1, "a"), (None, None)])).collect()} <= {0, 1, 2}
