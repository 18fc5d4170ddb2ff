"""Shards along a Hilbert curve, so that each shard covers a small range of several metadata columns at once.

Every metadata column is quantised by its quantiles, the levels become a place
on a Hilbert curve, and documents are put in the order of the curve.  Cutting
that order into runs of equal bytes gives shards of near equal size whose
minimum and maximum of each column let a reader skip most files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivalry.llm.common import read_table
from rivalry.session import materialize

BITS = 5


def hilbert_index(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``levels`` (rows x dimensions, ``bits`` bits each)."""
    x = levels.astype(np.int64).T.copy()
    dims = len(x)
    for k in range(bits - 1, 0, -1):  # undo the rotations and reflections of each finer cube
        high, low = 1 << k, (1 << k) - 1
        for i in range(dims):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for i in range(dims):
            place = (place << 1) | ((x[i] >> k) & 1)
    return place


def string_quantiles(docs: DataFrame, name: str, parts: int) -> list[str]:
    """The ``parts - 1`` values that cut a string column into equal numbers of rows, from all whole values and their counts."""
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    ranges = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("all")
    )
    last = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))

    def passed(rows):
        return F.least(F.floor(rows * parts / F.col("all")), F.lit(parts - 1))

    # At most parts - 1 values pass a cut, however many there are.
    cuts = ranges.join(F.broadcast(starts), "part").withColumn("last", last).select(
        "value", (passed(F.col("last")) - passed(F.col("last") - F.col("n"))).alias("cuts")
    )
    return [r.value for r in cuts.where("cuts > 0").orderBy("value").collect() for _ in range(r.cuts)]


def hilbert_order(docs: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> DataFrame:
    """Adds ``place``, the Hilbert index of each row over the quantised ``dimensions``; nulls take the lowest level.

    ``docs`` should be a written table, as it is read once for every string column.
    """

    @F.pandas_udf("long")
    def place(levels: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(levels.to_numpy(), bits))

    parts, kinds = 1 << bits, dict(docs.dtypes)
    shares = [k / parts for k in range(1, parts)]
    cuts = {c: string_quantiles(docs, c, parts) for c in dimensions if kinds[c] == "string"}
    numbers = [c for c in dimensions if c not in cuts]
    if numbers:
        found = docs.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 1000) for c in numbers]).first()
        cuts |= {c: steps or [] for c, steps in zip(numbers, found)}

    def level(name: str) -> Column:
        value = F.col(name) if kinds[name] == "string" else F.col(name).cast("double")
        # A value that holds several cuts passes them all, so levels follow the share of rows below.
        steps = Counter(cuts[name]).items()
        return F.coalesce(sum((F.when(value >= F.lit(s), n).otherwise(0) for s, n in steps), F.lit(0)), F.lit(0))

    return docs.withColumn("place", place(F.struct(*[level(c).alias(f"n{i}") for i, c in enumerate(dimensions)])))


def assign_shards(docs: DataFrame, dimensions: Sequence[str] = ("source", "lang", "size"), shards: int = 40) -> DataFrame:
    """Shard and slot of every document, in runs of equal bytes along the Hilbert curve.

    Returns ``doc_id, size, text_crc32, place, shard, slot``.  The size is the
    text's UTF-8 bytes plus 16 (a null text has none), and can itself be a
    dimension.  Equal texts with equal metadata lie side by side; repeated rows each get a slot of
    their own.  With fewer documents than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.drop("size").select(
        "doc_id", *[c for c in dimensions if c not in ("size", "doc_id")],
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    rows = hilbert_order(materialize(rows), dimensions)
    order = ["place", "size", "text_crc32", "doc_id", "salt"]
    spread = rows.select("doc_id", "size", "text_crc32", "place", F.rand(11).alias("salt"))
    # Ranges of the order, each of bounded length, then running sums within a range and over the ranges.
    ranges = materialize(spread.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    totals = ranges.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = materialize(
        ranges.join(F.broadcast(starts), "part").select(
            "doc_id", "size", "text_crc32", "place",
            F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.count("*").over(inside)).alias("rank"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "place", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts the corpus into 40 shards of near equal bytes along a Hilbert curve over source, language and size."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "place",
    )
