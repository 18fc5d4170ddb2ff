"""Cheap approximate summaries over the whole store.

Each is one grouped aggregation whose partial state (a HyperLogLog++ sketch,
a quantile summary, or a frequent-items sketch) is built inside the scan
tasks and merged after the shuffle, so cost stays linear in rows and no
group is ever materialised whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.functions.time import year_week
from rivalry.operators.volume import seats

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
# Frequent-items sketch: players tracked per sketch, and the worst-case overcount
# factor of a merged sketch (overcount <= SKETCH_ERROR / tracked of all items).
HEAVY_TRACKED = 10_000
SKETCH_ERROR = 3.5
SKETCH_FANIN = 256


def approx_weekly_players(matches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct players per ISO week (HyperLogLog++, relative s.d. ``rsd``)."""
    s = seats(matches, "user_id", extra=[F.col("battle_at")])
    return s.groupBy(*year_week("battle_at")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_players")
    )


def approx_rating_quantiles(
    matches: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate rating quantiles per rank tier; each value is an observed rating."""
    s = seats(matches, "rank", "rating_before").where(
        F.col("rank").isNotNull() & F.col("rating_before").isNotNull()
    )
    g = s.groupBy(F.col("rank").alias("rank_id")).agg(
        F.percentile_approx("rating_before", quantiles, accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return g.select(
        "rank_id", F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value")))
    ).select("rank_id", "q", "value")


def approx_heavy_players(
    matches: DataFrame, share: float = HEAVY_SHARE, tracked: int = HEAVY_TRACKED, fanin: int = SKETCH_FANIN
) -> DataFrame:
    """Players holding at least ``share`` of all seats, with estimated seat counts.

    One pass over the store: each scan task folds its seats into a
    frequent-items sketch (a mergeable Misra-Gries summary of at most
    ``tracked`` players) next to a plain seat count.  Sketches are merged in
    two levels, first within ``fanin`` groups of scan tasks and then once,
    so no task merges more than a bounded number of fixed-size sketches and
    nothing per player is shuffled.

    An estimate is never below the true count and exceeds it by at most
    ``SKETCH_ERROR / tracked`` of all seats, so every player at or above
    ``share`` is reported and none below ``share - SKETCH_ERROR / tracked``.
    """
    eps = SKETCH_ERROR / tracked
    if share <= 2 * eps:
        raise ValueError(f"share {share} needs a sketch of more than {int(2 * SKETCH_ERROR / share)} players")
    # Players whose estimate can reach share * N: estimates overcount by at most eps * N each.
    k = min(tracked, math.ceil(1.0 / (share - eps)) + 1)
    s = seats(matches, "user_id").where(F.col("user_id").isNotNull())
    tasks = s.select("user_id", F.pmod(F.spark_partition_id(), F.lit(fanin)).alias("_group"))
    partial = tasks.groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(user_id, {tracked})").alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    merged = partial.agg(
        F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"), F.sum("_n").alias("_n")
    )
    top = merged.select(F.inline(F.expr(f"approx_top_k_estimate(_sketch, {k})")), "_n")
    return top.where(F.col("count") >= F.lit(share) * F.col("_n")).select(
        F.col("item").cast("long").alias("user_id"), F.col("count").cast("long").alias("n_seats")
    )
