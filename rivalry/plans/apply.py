"""Taking fetched feed pages into the match store exactly once.

The store, a ledger with one row per fetch, and the bad pages form one table
set.  A run applies the fetches that the ledger doesn't know, writes what they
bring to new folders, and switches all three tables in one step, so records
and ledger can't disagree and a repeated or restarted run adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.schemas import STORE_COLUMNS, STORE_SCHEMA
from rivalry.session import materialize
from rivalry.sources import feed
from rivalry.sources.versions import TableSet

LEDGER_SCHEMA = "fetch_id long, cursor long, outcome string, n_records long, n_new long"
BAD_PAGES_SCHEMA = "fetch_id long, cursor long, fetched_at timestamp, status int, reason string"


def store_set(store: TableSet, matches_path: str) -> TableSet:
    """Lets a new set begin with an existing match store, which is read where it lies and never written to."""
    if store.version() == 0:
        store.commit(replace={"matches": matches_path})
    return store


def known_ids(matches: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``battle_id`` of stored matches that are among the ``wanted`` ones.

    The new ids are the small side, so the store is scanned for one column
    and, while they fit a broadcast, not shuffled.
    """
    return matches.select("battle_id").join(wanted.select("battle_id"), "battle_id", "left_semi").distinct()


def apply_feed_pages(store: TableSet, pages: DataFrame) -> DataFrame:
    """Apply all fetches of ``pages`` that aren't in the ledger, and return the whole ledger.

    Fetches count in order of ``fetched_at``, then ``fetch_id``: a match that
    several of them hold is added with the cursor of the first.  Bad fetches
    get a ledger entry too and are listed with their reason in ``bad_pages``.
    """
    ledger = store.read("ledger", LEDGER_SCHEMA)
    fresh = pages.join(ledger.select("fetch_id"), "fetch_id", "left_anti")
    fetch = ["fetch_id", "cursor", "fetched_at"]
    # Every body is parsed once: the ledger and the new records both come from this table.
    records = materialize(feed.fetched_records(fresh, [*fetch, "status"]))

    others = [c for c in STORE_COLUMNS if c not in ("battle_id", "page")]
    first = F.min(F.struct("fetched_at", "fetch_id", F.col("cursor").alias("page"), *others))
    firsts = records.where("battle_id IS NOT NULL").groupBy("battle_id").agg(first.alias("_first"))
    new = materialize(
        firsts.join(known_ids(store.read("matches", STORE_SCHEMA), firsts), "battle_id", "left_anti").select(
            F.col("_first.fetch_id").alias("fetch_id"), "battle_id", *[f"_first.{c}" for c in ("page", *others)]
        )
    )
    added = new.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_new"))
    entries = (
        records.groupBy("fetch_id")
        .agg(F.first("cursor").alias("cursor"), F.first("reason").alias("reason"), F.count_if("is_record").alias("n_records"))
        .join(added, "fetch_id", "left")
        .select("fetch_id", "cursor", F.coalesce("reason", F.lit("applied")).alias("outcome"), "n_records",
                F.coalesce("n_new", F.lit(0)).alias("n_new"))
    )
    written = store.write(entries, "ledger")
    if store.spark.read.parquet(written).head(1):
        bad = records.where("reason IS NOT NULL").select(*fetch, "status", "reason")
        store.commit(append={
            "ledger": written,
            "matches": store.write(new.select(*STORE_COLUMNS), "matches"),
            "bad_pages": store.write(bad, "bad_pages"),
        })
    return store.read("ledger", LEDGER_SCHEMA)
