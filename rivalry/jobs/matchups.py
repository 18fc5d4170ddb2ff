"""Matchup jobs over a folder of tables (``replays``, ``releases``, ``fighters``).

Each function takes a session and the folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import matchups as M
from rivalry.operators import qualify as Q
from rivalry.sources.tables import Tables


def qualify_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-level matches with their era."""
    t = Tables(spark, tables_dir)
    return Q.qualify_matches(t.replays(), t.releases()).select(
        "battle_id", "battle_at", "winner", "p1_chara_id", "p2_chara_id", "p1_rank", "p2_rank",
        M.ERA,
    )


def resolve_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning and losing character of each decisive high-level match."""
    t = Tables(spark, tables_dir)
    return Q.resolve_outcomes(Q.qualify_matches(t.replays(), t.releases()))


def orient_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decisive high-level match from the winner's and the loser's side."""
    t = Tables(spark, tables_dir)
    return Q.orient_pairs(Q.qualify_matches(t.replays(), t.releases()))


def character_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and losses per character, all time and per era."""
    t = Tables(spark, tables_dir)
    return M.character_record(Q.qualify_matches(t.replays(), t.releases()))


def pair_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and losses per ordered character pair, all time and per era."""
    t = Tables(spark, tables_dir)
    return M.pair_record(Q.qualify_matches(t.replays(), t.releases()))


def character_winrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline win rate per character, all time and per era."""
    t = Tables(spark, tables_dir)
    return M.character_winrate(Q.qualify_matches(t.replays(), t.releases()))


def pair_winrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of a against b, all time and per era."""
    t = Tables(spark, tables_dir)
    return M.pair_winrate(Q.qualify_matches(t.replays(), t.releases()))


def matchup_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline-adjusted matchup scores, all time and per era."""
    t = Tables(spark, tables_dir)
    return M.matchup_diffs(t.replays(), t.releases(), t.fighters())


def matchup_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time matchup scores from pooled counts."""
    t = Tables(spark, tables_dir)
    return M.matchup_global(t.replays(), t.releases(), t.fighters())


def matchup_by_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era matchup scores against per-era baselines."""
    t = Tables(spark, tables_dir)
    return M.matchup_by_era(t.replays(), t.releases(), t.fighters())


def smoothed_matchup_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup scores shrunk toward zero for thin pairs (20 prior games)."""
    t = Tables(spark, tables_dir)
    return M.smoothed_matchup_diffs(t.replays(), t.releases(), t.fighters())



def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additive count table behind every matchup figure: decisive qualified
    matches per (era, p1 character, p2 character, winner)."""
    t = Tables(spark, tables_dir)
    return M.outcome_counts(Q.qualify_matches(t.replays(), t.releases()))


def matchup_by_rank_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup scores per band of six rank tiers."""
    t = Tables(spark, tables_dir)
    return M.matchup_by_rank_band(t.replays(), t.fighters())
