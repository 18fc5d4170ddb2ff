"""Ordered scans per key that stay parallel when one key is very large.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key
to one task; one hyperactive player (or one pair) would then serialise the
job.  These helpers partition by ``(key, time bucket)`` instead and stitch
bucket boundaries through a small per-bucket table, whose size per key is
bounded by the number of buckets in the time span (a few thousand days),
not by how many rows the key has.

Three primitives cover the sequential operators:

* :func:`with_previous` — the previous row's values within the key.
* :func:`with_running_count` — a running count of a flag within the key.
* :func:`value_runs` — maximal runs of one value within the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
BUCKET = "_bucket"


def add_bucket(df: DataFrame, time_col: str = "battle_at", width: int = DAY) -> DataFrame:
    """Add the time bucket used to split large keys (one UTC day by default)."""
    return df.withColumn(BUCKET, F.floor(F.col(time_col) / width).cast("long"))


def _order(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_previous(df: DataFrame, key: list[str], order: list[str], values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that column on the key's previous row.

    Rows must carry :data:`BUCKET` (see :func:`add_bucket`); the order must
    be consistent with the bucket (bucket derived from the first order
    column).  The first row of a key gets nulls, and so does ``_has_prev``
    tell whether a previous row exists.
    """
    inner = Window.partitionBy(*key, BUCKET).orderBy(*_order(order))
    snapshot = F.struct(*[F.col(v) for v in values])
    local = df.select(
        "*",
        F.lag(snapshot).over(inner).alias("_prev_local"),
        (F.row_number().over(inner) == 1).alias("_first_local"),
    )
    last_per_bucket = df.groupBy(*key, BUCKET).agg(
        F.max_by(snapshot, F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    across = Window.partitionBy(*key).orderBy(BUCKET)
    carried = last_per_bucket.select(*key, BUCKET, F.lag("_last").over(across).alias("_prev_bucket"))
    joined = local.join(carried, [*key, BUCKET], "left")
    prev = F.when(F.col("_first_local"), F.col("_prev_bucket")).otherwise(F.col("_prev_local"))
    out = joined.withColumn("_prev", prev)
    cols = [F.col(f"_prev.{v}").alias(f"{prefix}{v}") for v in values]
    return out.select(
        *[c for c in df.columns], *cols, F.col("_prev").isNotNull().alias("_has_prev")
    )


def with_running_count(df: DataFrame, key: list[str], order: list[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one have ``flag`` true."""
    inner = Window.partitionBy(*key, BUCKET).orderBy(*_order(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("_local_count", F.sum(F.col(flag).cast("long")).over(inner))
    totals = df.groupBy(*key, BUCKET).agg(F.sum(F.col(flag).cast("long")).alias("_bucket_total"))
    before = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, BUCKET, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [*key, BUCKET], "left")
        .withColumn(out, F.col("_offset") + F.col("_local_count"))
        .drop("_offset", "_local_count")
    )


def value_runs(df: DataFrame, key: list[str], order: list[str], value: str) -> DataFrame:
    """Maximal runs of rows with the same ``value`` (null equals null) in each key's order.

    Returns the key, ``run`` (1, 2, ...), ``value``, ``first_at`` (the first
    order column where the run begins) and ``n_rows``.  Rows must carry
    :data:`BUCKET`.  Each bucket is reduced to its own runs first, so a whole
    key is only ever seen as a few runs per bucket.
    """

    def numbered(rows: DataFrame, within: list[str], by: list[Column], name: str) -> DataFrame:
        window = Window.partitionBy(*within).orderBy(*by)
        before = F.lag(F.struct(value)).over(window)
        starts = before.isNull() | ~before[value].eqNullSafe(F.col(value))
        return rows.withColumn("_starts", starts.cast("int")).withColumn(name, F.sum("_starts").over(window).cast("int"))

    inner = numbered(df.withColumn("first_at", F.col(order[0])), [*key, BUCKET], _order(order), "_piece")
    pieces = inner.groupBy(*key, BUCKET, "_piece").agg(
        F.first(value).alias(value), F.min("first_at").alias("first_at"), F.count(F.lit(1)).alias("n_rows")
    )
    return (
        numbered(pieces, key, [F.col(BUCKET), F.col("_piece")], "run")
        .groupBy(*key, "run")
        .agg(F.first(value).alias(value), F.min("first_at").alias("first_at"), F.sum("n_rows").alias("n_rows"))
    )
