"""High-level match selection and outcome orientation.

A match is *qualified* when its release is known and the larger non-null
rank of its two seats reaches that release's threshold; it is *decisive*
when ``winner`` names seat 1 or 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.functions.rates import top_rank
from rivalry.operators.dims import assign_eras


def attach_versions(matches: DataFrame, releases: DataFrame, how: str = "left") -> DataFrame:
    """Join each match to its release's era and rank threshold.

    The release side is a small dimension, broadcast after a size check, so
    the match table is never shuffled for this join.
    """
    eras = assign_eras(releases).select("game_version", "significant_version", "significant_rank")
    return matches.join(eras, "game_version", how)


def is_qualified() -> F.Column:
    """True when the top rank reaches the release threshold (null-safe: null is false)."""
    return F.coalesce(
        top_rank("p1_rank", "p2_rank") >= F.col("significant_rank"), F.lit(False)
    )


def is_decisive() -> F.Column:
    return F.col("winner").isin(1, 2)


def qualify_matches(matches: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep qualified matches, tagged with ``significant_version`` (their era).

    Unknown versions get no threshold and drop out, so the join is an inner
    join; two null ranks give a null top rank and drop out too.
    """
    return attach_versions(matches, releases, "inner").where(is_qualified()).drop("significant_rank")


def winner_chara() -> F.Column:
    return F.when(F.col("winner") == 1, F.col("p1_chara_id")).when(
        F.col("winner") == 2, F.col("p2_chara_id")
    )


def loser_chara() -> F.Column:
    return F.when(F.col("winner") == 1, F.col("p2_chara_id")).when(
        F.col("winner") == 2, F.col("p1_chara_id")
    )


def resolve_outcomes(qualified: DataFrame) -> DataFrame:
    """Winning and losing character of each decisive qualified match."""
    return qualified.where(is_decisive()).select(
        "battle_id",
        "significant_version",
        winner_chara().alias("win_chara_id"),
        loser_chara().alias("lose_chara_id"),
    )


def orient_pairs(qualified: DataFrame) -> DataFrame:
    """Each decisive match seen from both sides: a winner row and a loser row."""
    w, lo = winner_chara(), loser_chara()
    sides = F.array(
        F.struct(w.alias("chara_id"), lo.alias("chara_id_opp"), F.lit(True).alias("won")),
        F.struct(lo.alias("chara_id"), w.alias("chara_id_opp"), F.lit(False).alias("won")),
    )
    return (
        qualified.where(is_decisive())
        .select("battle_id", "significant_version", F.inline(sides))
    )
