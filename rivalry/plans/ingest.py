"""Store maintenance jobs: batch ingest, upsert merge, compaction, incremental refresh.

Each job writes into folders it is given and returns what it wrote, read
back.  New store versions are written to new folders; the caller switches to
a version once its ``_SUCCESS`` marker exists, so a failed run never leaves a
half-written store in place and old files are never touched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import matchups as M
from rivalry.operators.qualify import qualify_matches
from rivalry.schemas import STORE_COLUMNS
from rivalry.sources import feed, store
from rivalry.sources.tables import scan_matches


@dataclass(frozen=True)
class IngestOutputs:
    store: str
    quarantine: str


def ingest_feed_batch(
    spark: SparkSession,
    pages: DataFrame,
    store_path: str,
    quarantine_path: str,
    start: int | None = None,
    end: int | None = None,
    rows_per_file: int = store.DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Decode the pages with ``start <= cursor < end`` and append their records to the store.

    Every record of every good fetch is written (no deduplication), stamped
    with its own page cursor, including the last partial batch.  Pages that
    are not good are written to ``quarantine_path`` with the reason.
    Returns the store rows, read back.
    """
    selected = feed.pages_in_range(pages, start, end)
    store.write_table(feed.quarantine_bad_pages(selected), quarantine_path)
    rows = feed.tag_page(feed.page_records(selected, carry=("cursor",)))
    store.write_matches(rows, store_path, rows_per_file=rows_per_file)
    return scan_matches(spark, store_path)


def merge_feed_into_store(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per match id over the store and the good feed records; the latest fetch wins.

    Latest means the largest page; on equal pages a feed record beats a store
    row, and among feed records the later fetch wins.  The pick is a grouped
    ``max`` over a struct, which Spark pre-aggregates per task, so a match id repeated
    millions of times is reduced before it reaches one task.
    """
    stored = matches.select(
        *STORE_COLUMNS, F.lit(0).alias("_from_feed"), F.lit(None).cast("timestamp").alias("_fetched_at")
    )
    fresh = feed.page_records(pages, carry=("cursor", "fetched_at"))
    fresh = fresh.select(
        *[F.col(c) for c in STORE_COLUMNS if c != "page"],
        F.col("cursor").cast("long").alias("page"),
        F.lit(1).alias("_from_feed"),
        F.col("fetched_at").alias("_fetched_at"),
    ).select(*STORE_COLUMNS, "_from_feed", "_fetched_at")
    both = stored.unionByName(fresh).where(F.col("battle_id").isNotNull())
    others = [c for c in STORE_COLUMNS if c != "page"]
    # Largest (page, from feed, fetch time), then the largest row: a fixed
    # choice among copies that tie on all three.
    latest = F.max(F.struct("page", "_from_feed", "_fetched_at", *others))
    return both.groupBy("battle_id").agg(latest.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in STORE_COLUMNS]
    )


def compact_store(
    spark: SparkSession, store_path: str, out_path: str, rows_per_file: int = store.DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Rewrite the store into about ``rows/rows_per_file`` zstd files with the widened schema.

    The new version goes to ``out_path``; the old files stay until the caller
    switches over, so readers never see a partial store.
    """
    matches = scan_matches(spark, store_path)
    n_rows = matches.count()
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    store.write_matches(matches.repartition(n_files), out_path, rows_per_file=rows_per_file, mode="overwrite")
    return scan_matches(spark, out_path)


def refresh_counts(counts: DataFrame, new_matches: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the outcome counts of newly landed matches to stored counts.

    Counts are sums, so stored counts plus the counts of new rows equal the
    counts of a full recompute over the combined store.
    """
    fresh = M.outcome_counts(qualify_matches(new_matches, releases))
    keys = [M.ERA, "p1_chara_id", "p2_chara_id", "winner"]
    return counts.unionByName(fresh).groupBy(*keys).agg(F.sum("n").alias("n"))


def incremental_matchup_refresh(
    spark: SparkSession,
    counts_path: str,
    pages: DataFrame,
    releases: DataFrame,
    fighters: DataFrame,
    new_counts_path: str,
    matchups_path: str,
) -> DataFrame:
    """Fold new pages into the stored count table and rewrite the matchup table.

    Only the new pages are decoded and counted; the matchup table is derived
    from the small count table and written to a fresh folder.
    """
    stored = spark.read.parquet(counts_path)
    new_rows = feed.tag_page(feed.page_records(pages, carry=("cursor",)))
    updated = refresh_counts(stored, new_rows, releases)
    store.write_table(updated, new_counts_path)
    table = M.matchups_from_counts(spark.read.parquet(new_counts_path), fighters)
    store.write_table(table, matchups_path)
    return spark.read.parquet(matchups_path)

