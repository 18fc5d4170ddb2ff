"""Player jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import cohorts as C
from rivalry.operators import players as P
from rivalry.operators.dims import assign_eras, era_openers
from rivalry.operators.qualify import qualify_matches
from rivalry.plans import names as N
from rivalry.session import materialize, run_folder
from rivalry.sources.tables import Tables
from rivalry.sources.versions import TableSet


def player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per player."""
    return P.player_profile(Tables(spark, tables_dir).replays())


def player_main_character(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's most played character."""
    return P.player_main_character(Tables(spark, tables_dir).replays())


def player_character_mastery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per player and character."""
    return P.player_character_mastery(Tables(spark, tables_dir).replays())


def player_rank_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time each player reached each rank tier."""
    t = Tables(spark, tables_dir)
    return P.player_rank_progression(t.replays(), t.tiers())


def top_players_by_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 players with most high-level wins."""
    t = Tables(spark, tables_dir)
    return P.top_players_by_wins(qualify_matches(t.replays(), t.releases()))


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play sessions split by 30 minutes of inactivity."""
    return P.player_sessions(Tables(spark, tables_dir).replays())


def longest_win_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive wins per player."""
    return P.longest_win_streak(Tables(spark, tables_dir).replays())


def rematch_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back matches between the same two players."""
    return P.rematch_series(Tables(spark, tables_dir).replays())


def rating_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where a player's hidden rating does not carry over."""
    return P.rating_consistency_check(Tables(spark, tables_dir).replays())


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new players who still play in each later week."""
    return C.player_retention(Tables(spark, tables_dir).replays())


def main_character_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main characters that players kept, changed, dropped or took up from one era to the next."""
    t = Tables(spark, tables_dir)
    releases = t.releases()
    # Read twice, for the eras that have mains and for the mains: stage them (one row per player and era).
    mains = materialize(C.era_mains(t.replays(), assign_eras(releases)))
    return C.main_character_migration(mains, era_openers(releases))


def player_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name periods per player, as stored in a new history."""
    t = Tables(spark, tables_dir)
    names = N.begin_history(TableSet(spark, run_folder(spark, "names")), t.path("replays"))
    return names.read("names", N.NAMES_SCHEMA).drop("period_no")


def refresh_name_history(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Bring the name history at ``place`` (a new one by default) up to date with the feed pages."""
    t = Tables(spark, tables_dir)
    names = N.begin_history(TableSet(spark, place or run_folder(spark, "names")), t.path("replays"))
    return N.refresh_history(names, t.feed_pages())
