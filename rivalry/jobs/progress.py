"""Jobs on how players get better, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import progress as P
from rivalry.operators.qualify import qualify_matches
from rivalry.sources.tables import Tables


def player_matchup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opposing characters that cost each player more wins, or fewer, than they cost everyone."""
    return P.player_matchup_report(Tables(spark, tables_dir).replays())


def second_character_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which second character best covers the bad matchups of a main one."""
    t = Tables(spark, tables_dir)
    return P.second_character_guide(qualify_matches(t.replays(), t.releases()), t.fighters())


def character_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How results with a character change as players practise it."""
    return P.character_learning_curve(Tables(spark, tables_dir).replays())


def rank_climb_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and days that players need from each rank tier to a higher one."""
    t = Tables(spark, tables_dir)
    return P.rank_climb_effort(t.replays(), t.tiers())


def rank_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How players spread over the rank tiers in each release."""
    t = Tables(spark, tables_dir)
    return P.rank_distribution(t.replays(), t.releases(), t.tiers())
