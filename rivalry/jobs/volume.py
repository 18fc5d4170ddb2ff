"""Activity jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import volume as V
from rivalry.operators.qualify import qualify_matches
from rivalry.sources.tables import Tables


def weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored matches per calendar year and ISO week."""
    return V.weekly_volume(Tables(spark, tables_dir).replays())


def era_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-level matches per balance era."""
    t = Tables(spark, tables_dir)
    return V.era_volume(qualify_matches(t.replays(), t.releases()))


def qualified_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-level matches per week and era."""
    t = Tables(spark, tables_dir)
    return V.qualified_weekly_volume(qualify_matches(t.replays(), t.releases()))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and high-level matches per UTC day."""
    t = Tables(spark, tables_dir)
    return V.daily_volume(t.replays(), t.releases())


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per weekday and hour in UTC."""
    return V.hourly_activity(Tables(spark, tables_dir).replays())


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of how many pages late rows were stored."""
    return V.late_arrival_report(Tables(spark, tables_dir).replays())


def version_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per reported release, flagging unknown releases."""
    t = Tables(spark, tables_dir)
    return V.version_volume(t.replays(), t.releases())


def region_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches within and across regions."""
    return V.region_activity(Tables(spark, tables_dir).replays())


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct and new players per UTC day."""
    return V.daily_active_players(Tables(spark, tables_dir).replays())


def character_pick_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each character's share of seats per week."""
    return V.character_pick_rate_weekly(Tables(spark, tables_dir).replays())


def character_pick_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each character's share of seats per rank tier."""
    t = Tables(spark, tables_dir)
    return V.character_pick_rate_by_tier(t.replays(), t.tiers())


def character_winrate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character win rates at each rank tier of the player using them."""
    return V.character_winrate_by_tier(Tables(spark, tables_dir).replays())


def first_seat_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat-1 win share among decisive high-level matches, per era and all time."""
    t = Tables(spark, tables_dir)
    return V.first_seat_advantage(qualify_matches(t.replays(), t.releases()))


def stage_character_winrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character win rates per stage among high-level matches."""
    t = Tables(spark, tables_dir)
    return V.stage_character_winrate(qualify_matches(t.replays(), t.releases()))


def character_winrate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character win rates per player region among high-level matches, all time and per era."""
    t = Tables(spark, tables_dir)
    return V.character_winrate_by_region(qualify_matches(t.replays(), t.releases()))
