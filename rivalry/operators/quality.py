"""Refetch duplicates and data-rule checks on the match store.

Duplicates are found with grouped aggregates keyed by match id.  Spark
pre-aggregates per task, so even a match id copied into a third of all rows
is reduced map-side before the shuffle; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.schemas import STORE_COLUMNS

PAGE_STEP = 700


def dedup_replays(matches: DataFrame) -> DataFrame:
    """One row per match id: the copy on the smallest page, plus ``n_copies``.

    Carries all 31 store columns.  Copies on the same page that differ are
    resolved by taking the smallest row, column by column (nulls first).
    """
    # The smallest (page, row) struct: the first-fetched copy, and among copies
    # fetched on the same page a fixed choice, so reruns give the same table.
    keep = F.min(F.struct("page", *[c for c in STORE_COLUMNS if c != "page"]))
    g = matches.groupBy("battle_id").agg(keep.alias("_row"), F.count(F.lit(1)).alias("n_copies"))
    return g.select(*[F.col(f"_row.{c}").alias(c) for c in STORE_COLUMNS], "n_copies")


def first_copies(matches: DataFrame) -> DataFrame:
    """The store with refetched copies removed (smallest page kept), 31 columns."""
    return dedup_replays(matches).drop("n_copies")


def duplicate_report(matches: DataFrame) -> DataFrame:
    """Match ids stored more than once, their pages, and whether the copies agree.

    ``identical`` compares a 64-bit hash of every column other than ``page``
    across copies: its smallest and largest value agree exactly when all
    copies hash alike, which two distinct rows do with negligible probability.
    """
    others = [c for c in STORE_COLUMNS if c != "page"]
    # Null flags go into the hash too, so a null moving between columns changes it.
    h = F.xxhash64(*[F.col(c).isNull() for c in others], *[F.col(c) for c in others])
    g = matches.groupBy("battle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("page").alias("n_pages"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        (F.min(h) == F.max(h)).alias("identical"),
    )
    return g.where(F.col("n_rows") > 1)


CHECKS = [
    "unknown_version",
    "winner_not_decisive",
    "rank_null_one",
    "rank_null_both",
    "chara_null",
    "chara_unnamed",
    "mirror",
    "late_page",
    "duplicate_id",
]


def replay_quality_report(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """How many store rows break each data rule, every check listed (0 when none)."""
    known = releases.select("game_version", F.lit(True).alias("_known")).distinct()
    names = fighters.select("chara_id").distinct()
    n1 = names.select(F.col("chara_id").alias("p1_chara_id"), F.lit(True).alias("_named1"))
    n2 = names.select(F.col("chara_id").alias("p2_chara_id"), F.lit(True).alias("_named2"))
    tagged = (
        matches.join(known, "game_version", "left")
        .join(n1, "p1_chara_id", "left")
        .join(n2, "p2_chara_id", "left")
    )
    r1, r2 = F.col("p1_rank").isNull(), F.col("p2_rank").isNull()
    c1, c2 = F.col("p1_chara_id"), F.col("p2_chara_id")
    lag = F.col("page") - F.col("battle_at")
    checks = {
        "unknown_version": F.col("_known").isNull(),
        "winner_not_decisive": ~F.coalesce(F.col("winner").isin(1, 2), F.lit(False)),
        "rank_null_one": r1 != r2,
        "rank_null_both": r1 & r2,
        "chara_null": c1.isNull() | c2.isNull(),
        "chara_unnamed": (c1.isNotNull() & F.col("_named1").isNull()) | (c2.isNotNull() & F.col("_named2").isNull()),
        "mirror": F.coalesce(c1 == c2, F.lit(False)),
        "late_page": F.coalesce((lag >= PAGE_STEP) | (lag < 0), F.lit(False)),
    }
    counts = tagged.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        (F.count(F.lit(1)) - F.count_distinct("battle_id")).alias("duplicate_id"),
    )
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in CHECKS)
    return counts.selectExpr(f"stack({len(CHECKS)}, {pairs}) AS (check, n_rows)")
