"""Feed ingest and store maintenance jobs over a folder of tables.

Jobs that write use a fresh folder under the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import matchups as M
from rivalry.operators import quality as Qu
from rivalry.operators.qualify import qualify_matches
from rivalry.plans import apply
from rivalry.plans import ingest as I
from rivalry.plans.apply import store_set
from rivalry.session import run_folder
from rivalry.sources import feed, store
from rivalry.sources.tables import Tables
from rivalry.sources.versions import TableSet


def decode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every status-200 page that parses, without writing."""
    return feed.decode_pages(Tables(spark, tables_dir).feed_pages(), on_invalid="skip")


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that cannot be ingested, with the reason."""
    return feed.quarantine_bad_pages(Tables(spark, tables_dir).feed_pages())


def ingest_feed_batch(
    spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Append the records of the pages in ``[start, end)`` to a new store folder."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "ingest")
    return I.ingest_feed_batch(spark, t.feed_pages(), f"{out}/store", f"{out}/quarantine", start, end)


def latest_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's high-water mark."""
    return feed.latest_page(Tables(spark, tables_dir).replays())


def resume_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first cursor a restarted ingest must fetch."""
    return feed.resume_cursor(Tables(spark, tables_dir).replays())


def plan_pages(spark: SparkSession, tables_dir: str, end: int | None = None) -> DataFrame:
    """Cursors to request from the resume cursor up to ``end``.

    Without ``end``, plans up to and including the newest fetched feed cursor.
    """
    t = Tables(spark, tables_dir)
    if end is None:
        newest = t.feed_pages().agg(F.max("cursor")).first()[0]
        end = (newest or 0) + feed.PAGE_STEP
    return feed.plan_pages(spark, t.replays(), end)


def feed_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors in the feed window with no good page."""
    return feed.feed_coverage_gaps(spark, Tables(spark, tables_dir).feed_pages())


def merge_feed_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert feed records into the store as a new store version (one row per match id)."""
    t = Tables(spark, tables_dir)
    out = f"{run_folder(spark, 'merge')}/store"
    store.write_matches(I.merge_feed_into_store(t.replays(), t.feed_pages()), out, mode="overwrite")
    return store.read_table(spark, out)


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the store into few large zstd files with the widened schema."""
    t = Tables(spark, tables_dir)
    return I.compact_store(spark, t.path("replays"), f"{run_folder(spark, 'compact')}/store")


def incremental_matchup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store counts, then fold every good feed page into them and rewrite the matchup table."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "refresh")
    releases = t.releases()
    counts = M.outcome_counts(qualify_matches(t.replays(), releases))
    store.write_table(counts, f"{out}/counts-0")
    return I.incremental_matchup_refresh(
        spark, f"{out}/counts-0", t.feed_pages(), releases, t.fighters(), f"{out}/counts-1", f"{out}/matchups-1"
    )


def apply_feed_pages(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Take all feed pages into the match store at ``place`` (a new one by default); returns its ledger."""
    t = Tables(spark, tables_dir)
    store = store_set(TableSet(spark, place or run_folder(spark, "store")), t.path("replays"))
    return apply.apply_feed_pages(store, t.feed_pages())


def dedup_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match id; all store columns plus the copy count are written."""
    t = Tables(spark, tables_dir)
    out = f"{run_folder(spark, 'dedup')}/replays"
    store.write_table(Qu.dedup_replays(t.replays()), out)
    return store.read_table(spark, out).select(
        "battle_id", "battle_at", "page", "n_copies", "winner", "p1_chara_id", "p2_chara_id", "game_version"
    )


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids stored more than once."""
    return Qu.duplicate_report(Tables(spark, tables_dir).replays())


def replay_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data rule."""
    t = Tables(spark, tables_dir)
    return Qu.replay_quality_report(t.replays(), t.releases(), t.fighters())
