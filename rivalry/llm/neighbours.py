"""Groups of similar members from bucket tables: the common part of MinHash joins.

Every two members of a bucket end up compared or in one group.  Most members of
a large bucket resemble its central member, the one that meets most others in
its buckets, so each bucket is compared with that one first, which takes as many
comparisons as it has members.  Members that are still in different groups are
then compared with each other in blocks: a block's pairs exist only inside its
task, so a large bucket is spread over many tasks and adds few rows.  Most
buckets have only a few such members, so many small ones share a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.llm.common import map_arrow, mix, packed, unpacked
from rivalry.llm.components import connected_components
from rivalry.session import materialize

#: Members of a block's half.
HALF = 128
#: Members up to which a bucket shares its block, and how many such a block has on average.
SMALL, TOGETHER = 32, 64


def _several(bucket: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of all buckets with several members; rows of a bucket must follow each other."""

    def repeated(bucket: np.ndarray) -> np.ndarray:
        same = np.r_[False, bucket[1:] == bucket[:-1], False]
        return np.flatnonzero(same[1:] | same[:-1])[: len(bucket)]

    often = repeated(bucket)
    bucket, member = bucket[often], member[often]
    order = np.lexsort((member, bucket))
    bucket, member = bucket[order], member[order]
    new = np.r_[True, (bucket[1:] != bucket[:-1]) | (member[1:] != member[:-1])][: len(bucket)]
    bucket, member = bucket[new], member[new]
    often = repeated(bucket)
    return bucket[often], member[often]


def _deal(bucket: np.ndarray, member: np.ndarray, parts: int) -> dict:
    """Rows of ``part, shared, buckets, members`` for a batch: its buckets dealt by hash, with one member of each.

    A bucket with several members here is known to be shared, so all its rows
    are in a row of their own that any part may take.  However large a bucket
    is, its part gets one member from each batch.
    """
    order = np.argsort(bucket.view(np.uint64))
    bucket, member = bucket[order], member[order]
    known = _several(bucket, member)
    new = np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)]
    bucket, member = bucket[new], member[new]
    part = ((bucket.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    part, first = np.unique(part, return_index=True)
    anywhere = int(np.bitwise_xor.reduce(known[1])) % parts
    bounds = np.r_[first, len(bucket), len(bucket) + len(known[0])]
    return {
        "part": np.r_[part, anywhere], "shared": np.arange(len(part) + 1) == len(part),
        "buckets": packed(np.r_[bucket, known[0]], bounds), "members": packed(np.r_[member, known[1]], bounds),
    }


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket, member`` of the shared buckets of dealt parts; rows may repeat."""

    def found(bucket: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(member)], names=["bucket", "member"])

    held = [(np.zeros(0, np.int64),) * 2]
    for batch in batches:
        known = batch.filter(batch.column("shared"))
        yield found(unpacked(known.column("buckets")), unpacked(known.column("members")))
        single = batch.filter(pc.invert(batch.column("shared")))
        held.append((unpacked(single.column("buckets")), unpacked(single.column("members"))))
    bucket, member = (np.concatenate(column) for column in zip(*held))
    order = np.argsort(bucket)
    yield found(*_several(bucket[order], member[order]))


def shared_buckets(sketches: DataFrame, bands: int) -> DataFrame:
    """``bucket, member, weight`` once for each member of a bucket with several, from rows that may repeat.

    ``sketches`` has ``members`` and ``buckets``, packed numbers: ``bands``
    buckets, which are hashes, for each member.  ``weight`` is the number of
    members in all buckets of a member.
    """
    # More parts than tasks, so that tasks get about as much as each other.
    parts = 4 * int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batch: pa.RecordBatch):
        yield _deal(unpacked(batch.column("buckets")), np.repeat(unpacked(batch.column("members")), bands), parts)

    dealt = map_arrow(sketches.select("members", "buckets"), deal, "part int, shared boolean, buckets binary, members binary")
    found = materialize(dealt.repartition("part").mapInArrow(_gather, "bucket long, member long").distinct())
    sizes = materialize(found.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    sized = materialize(found.join(sizes, "bucket"))
    weights = materialize(sized.groupBy("member").agg(F.sum("n").alias("weight")))
    return materialize(sized.join(weights, "member").select("bucket", "member", "weight"))


def similar_sets(both: DataFrame, similarity: float) -> DataFrame:
    """The rows whose arrays ``a`` and ``b`` (without repeats) have at least the given Jaccard similarity."""
    # Sizes bound the similarity from above, so most unequal pairs are settled without looking at the items.
    few, many = F.least(F.size("a"), F.size("b")), F.greatest(F.size("a"), F.size("b"))
    common = F.size(F.array_intersect("a", "b"))
    return both.where((few >= similarity * many) & (common >= similarity * (F.size("a") + F.size("b") - common)))


def set_values(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every item of a column of arrays."""
    return np.repeat(np.arange(len(items)), np.diff(items.offsets.to_numpy())), items.flatten().to_numpy()


def block_groups(row: np.ndarray, value: np.ndarray, n: int, similarity: float) -> np.ndarray:
    """The first row of each row's group, from all pairs of ``n`` rows with at least the given Jaccard similarity."""
    bits = np.uint64(n.bit_length())
    cells = np.sort((mix(value.astype(np.uint64)) >> bits << bits) | row.astype(np.uint64))  # far faster than np.unique
    cells = cells[np.r_[True, cells[1:] != cells[:-1]][: len(cells)]]
    value, row = cells >> bits, (cells & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.bincount(row, minlength=n)
    new = np.r_[True, value[1:] != value[:-1], True]
    often = ~(new[:-1] & new[1:])[: len(value)]
    row, value, common = row[often], np.cumsum(new[: len(value)][often]) - 1, np.zeros((n, n))
    kinds = int(value[-1]) + 1 if len(value) else 0
    if kinds and np.bincount(value).max() <= SMALL:
        # Few rows have a value in common: count the pairs themselves.
        for step in range(1, SMALL):
            near = np.flatnonzero(value[step:] == value[:-step])
            if not len(near):
                break
            common += np.bincount(row[near] * n + row[near + step], minlength=n * n).reshape(n, n)
        common += common.T
        kinds = 0
    for first in range(0, kinds, 8192):
        part = slice(*np.searchsorted(value, [first, first + 8192]))
        holds = np.zeros((n, min(8192, kinds - first)), np.float32)
        holds[row[part], value[part] - first] = 1
        common += holds @ holds.T
    linked = (common >= similarity * (size[:, None] + size - common)) | np.eye(n, dtype=bool)
    group = np.arange(n)
    while True:
        lower = np.where(linked, group, n).min(axis=1)
        if (lower == group).all():
            return group
        group = lower


def _blocks(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``block, i, j, bucket, member``: blocks that bring together all members of a bucket that are in different groups."""
    named = materialize(
        shared.join(groups, F.col("member") == F.col("node"), "left").select("bucket", "member", F.coalesce("component", "member").alias("component"))
    )
    sizes = named.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main")
    )
    # Members of the largest group need no comparison with each other; their halves come first.
    halves = materialize(sizes.where("all > main.n").select(
        "bucket", "all", F.col("main.component").alias("main"),
        F.ceil(F.col("main.n") / HALF).alias("a"), F.ceil((F.col("all") - F.col("main.n")) / HALF).alias("b"),
    ))
    few = F.col("all") <= SMALL
    shared_blocks = (halves.where(few).agg(F.sum("all")).first()[0] or 0) // TOGETHER + 1
    block = F.when(few, F.pmod(F.xxhash64("bucket"), F.lit(shared_blocks))).otherwise(F.col("bucket"))
    inside, place = F.col("component") == F.col("main"), F.xxhash64("member")
    half = F.when(inside, F.pmod(place, "a")).otherwise(F.col("a") + F.pmod(place, "b"))
    placed = named.join(halves, "bucket").select(block.alias("block"), "bucket", "member", half.alias("half"), F.when(inside, F.col("a")).otherwise(0).alias("low"), (F.col("a") + F.col("b") - 1).alias("high"))
    met = placed.select("block", "bucket", "member", "half", F.explode(F.sequence("low", "high")).alias("other")).where("half <> other")
    return met.select("block", F.least("half", "other").alias("i"), F.greatest("half", "other").alias("j"), "bucket", "member")


def similar_groups(
    shared: DataFrame, sets: DataFrame, similarity: float,
    similar: Callable[[DataFrame, float], DataFrame] = similar_sets,
    values: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = set_values,
) -> DataFrame:
    """``node, component``: groups linked by pairs that share a bucket and have at least the given similarity.

    ``shared`` comes from ``shared_buckets``; ``sets`` is a written table of
    ``member`` and ``items``, once per member.  ``similar`` compares the items
    of given pairs, and ``values`` lists the set behind each of a column of items.
    """
    heads = materialize(shared.groupBy("bucket").agg(F.max(F.struct("weight", "member")).alias("head")))
    pairs = shared.join(heads, "bucket").where("member <> head.member").select(
        F.least("member", "head.member").alias("u"), F.greatest("member", "head.member").alias("v")
    ).distinct()
    left = pairs.join(sets.select(F.col("member").alias("u"), F.col("items").alias("a")), "u")
    both = left.join(sets.select(F.col("member").alias("v"), F.col("items").alias("b")), "v")
    groups = connected_components(similar(both, similarity).select("u", "v"))

    def link(block: pa.Table) -> pa.Table:
        member, bucket = (block.column(c).to_numpy() for c in ("member", "bucket"))
        row, value = values(block.column("items").combine_chunks())
        # Shifted by their bucket's hash, so that members of different buckets have nothing in common.
        group = block_groups(row, value.astype(np.uint64) + bucket.view(np.uint64)[row], len(member), similarity)
        moved = group != np.arange(len(member))
        return pa.table({"u": member[group[moved]], "v": member[moved]})

    found = _blocks(shared, groups).join(sets, "member").groupBy("block", "i", "j").applyInArrow(link, "u long, v long")
    return connected_components(found.union(groups))
