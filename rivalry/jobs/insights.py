"""Derived matchup analyses, approximate summaries and models over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import approx as Ap
from rivalry.operators import insights as In
from rivalry.operators import matchups as M
from rivalry.operators import models as Mo
from rivalry.operators.qualify import qualify_matches
from rivalry.session import materialize
from rivalry.sources.tables import Tables



def _diffs(t: Tables) -> DataFrame:
    return M.matchup_diffs(t.replays(), t.releases(), t.fighters())


def matchup_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time pair win rates with 95% Wilson intervals."""
    t = Tables(spark, tables_dir)
    return In.matchup_confidence(t.replays(), t.releases(), t.fighters())


def matchup_era_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each matchup from one era to the next."""
    t = Tables(spark, tables_dir)
    # Both sides of the era chain read the scores: stage them (scopes x
    # characters^2 rows) so the store is scanned once.
    return In.matchup_era_shift(materialize(_diffs(t)), t.releases())


def character_tier_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters ranked by baseline win rate per scope."""
    t = Tables(spark, tables_dir)
    winrates = M.character_winrate(qualify_matches(t.replays(), t.releases()))
    return In.character_tier_list(winrates, t.fighters())


def most_lopsided_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most one-sided matchups per scope."""
    return In.most_lopsided_matchups(_diffs(Tables(spark, tables_dir)))


def release_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-release character win rates and their change."""
    t = Tables(spark, tables_dir)
    return In.release_impact(t.replays(), t.releases())


def sampled_matchup_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time matchup preview from a 1% sample."""
    t = Tables(spark, tables_dir)
    return In.sampled_matchup_preview(t.replays(), t.releases(), t.fighters())


def approx_weekly_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players per week."""
    return Ap.approx_weekly_players(Tables(spark, tables_dir).replays())


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rating quantiles per rank tier."""
    return Ap.approx_rating_quantiles(Tables(spark, tables_dir).replays())


def approx_heavy_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with at least 1% of all seats."""
    return Ap.approx_heavy_players(Tables(spark, tables_dir).replays())


def character_strength_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bradley-Terry strength per character and scope."""
    t = Tables(spark, tables_dir)
    return Mo.character_strength_fit(t.replays(), t.releases(), t.fighters())


def matchup_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap confidence intervals of matchup scores."""
    t = Tables(spark, tables_dir)
    return Mo.matchup_bootstrap_interval(t.replays(), t.releases(), t.fighters())


def character_style_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters grouped by matchup profile."""
    t = Tables(spark, tables_dir)
    rows = t.fighters().select("chara_name").distinct().orderBy("chara_name").collect()
    return Mo.character_style_clusters(_diffs(t), [r.chara_name for r in rows])


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a winning-seat model for ranked matches."""
    return Mo.win_probability_model(Tables(spark, tables_dir).replays())
