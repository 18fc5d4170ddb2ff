"""Shared buckets against plain sets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from rivalry.llm.common import mix, packed, unpacked
from rivalry.llm.neighbours import _deal, block_groups, shared_buckets


def hashed(numbers: list[int]) -> np.ndarray:
    return mix(np.array(numbers, np.uint64)).view(np.int64)


def test_shared_buckets_equal_plain_sets(spark):
    rng = random.Random(5)
    # Every third member is in bucket 0, and some members come many times.
    sketches = {m: hashed([0 if m % 3 == 0 else rng.randrange(1, 900), rng.randrange(900, 1800)]) for m in range(600)}
    chosen = [*sketches, *rng.choices([*sketches], k=300), *[7] * 200]
    rng.shuffle(chosen)
    rows = [
        (np.array(part, np.int64).tobytes(), b"".join(sketches[m].tobytes() for m in part))
        for part in (chosen[i : i + 3] for i in range(0, len(chosen), 3))
    ]
    rows.append((b"", b""))
    members = defaultdict(set)
    for m, buckets in sketches.items():
        for b in buckets.tolist():
            members[b].add(m)
    weight = defaultdict(int)
    for inside in members.values():
        for m in inside if len(inside) > 1 else ():
            weight[m] += len(inside)
    expected = sorted((b, m, weight[m]) for b, inside in members.items() if len(inside) > 1 for m in inside)
    table = spark.createDataFrame(rows, "members binary, buckets binary")
    for tasks in (1, 7):
        assert sorted(map(tuple, shared_buckets(table.repartition(tasks), 2).collect())) == expected
    assert shared_buckets(table.limit(0), 2).count() == 0


def test_buckets_of_a_batch_are_shuffled_in_few_rows():
    bucket = hashed([*range(5000), *[1] * 3000])
    member = np.arange(8000)
    dealt = _deal(bucket, member, 16)
    assert len(dealt["part"]) == 17 and dealt["shared"].sum() == 1
    *parts, shared = zip(*(dealt[c].to_pylist() for c in ("buckets", "members")))
    single = np.concatenate([np.frombuffer(b, np.int64) for b, _ in parts])
    assert sorted(single) == sorted(set(bucket.tolist()))  # one member of each bucket, also of the large one
    assert sorted(np.frombuffer(shared[1], np.int64)) == [1, *range(5000, 8000)]


def test_packed_numbers_come_back():
    column = packed(np.array([3, -1, 2**62]), np.array([0, 0, 2, 3]))
    assert [len(b) for b in column.to_pylist()] == [0, 16, 8]
    assert unpacked(column).tolist() == [3, -1, 2**62] and unpacked(column.slice(2)).tolist() == [2**62]


def test_groups_are_the_same_for_rare_and_frequent_values():
    # Up to 32 rows share a value in the first case and more in the second.
    for copies in (30, 40):
        sets = [[*range(10)]] * copies + [[*range(9), 99], [*range(5), *range(50, 55)], [200]]
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        group = block_groups(row, np.concatenate(sets), len(sets), 0.8)
        assert group.tolist() == [0] * (copies + 1) + [copies + 1, copies + 2]
