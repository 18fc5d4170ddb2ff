"""Streaming jobs over a folder of tables; each run uses a fresh output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.session import run_folder
from rivalry.sources.tables import Tables
from rivalry.streaming import feed_stream as S


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch a new store folder up with the feed as a restartable stream."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "ingest-stream")
    return S.ingest_feed_stream(spark, t.path("feed_pages"), f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint")


def streaming_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly record counts of the feed, kept by a stream."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "weekly-stream")
    return S.streaming_weekly_volume(spark, t.path("feed_pages"), f"{out}/table", f"{out}/checkpoint")


def streaming_matchup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era pair win and loss counts of the feed, kept by a stream."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "pairs-stream")
    return S.streaming_matchup_counts(spark, t.path("feed_pages"), t.releases(), f"{out}/table", f"{out}/checkpoint")


def feed_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fetch, failure and record counts of the feed, kept by a stream."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "health-stream")
    return S.feed_health_stream(spark, t.path("feed_pages"), f"{out}/table", f"{out}/checkpoint")
