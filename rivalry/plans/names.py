"""The stored history of player names, kept right while matches arrive late.

The history and the matches it rests on form one table set.  New pages touch
only the players of matches they add.  A new match within a period of the name
it was played under only adds to that period's games.  Players with any other
added match have their periods made again from all their matches, which
splits, merges or moves closed periods; everyone else's rows are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.operators.players import NAME_COLUMNS, first_copies, name_periods, named_seats, player_name_history
from rivalry.plans.apply import store_set
from rivalry.schemas import STORE_COLUMNS, STORE_SCHEMA
from rivalry.session import materialize
from rivalry.sources import feed
from rivalry.sources.versions import TableSet

NAMES_SCHEMA = (
    "user_id long, period_no int, name string, valid_from long, valid_to long, is_current boolean, n_games long"
)


def begin_history(names: TableSet, matches_path: str) -> TableSet:
    """Stores the history of an existing match store, unless the set has one."""
    store_set(names, matches_path)
    if not names.folders("names"):
        history = player_name_history(names.read("matches", STORE_SCHEMA))
        names.commit(replace={"names": names.write(history, "names")})
    return names


def added_matches(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Feed records that change which copy of a match counts: unknown ones, and copies from a smaller page."""
    records = feed.tag_page(feed.page_records(pages, carry=("cursor",))).where("battle_id IS NOT NULL AND battle_at IS NOT NULL")
    records = materialize(first_copies(records, STORE_COLUMNS).select(*STORE_COLUMNS))
    known = (
        matches.select("battle_id", "page")
        .join(records.select("battle_id"), "battle_id", "left_semi")
        .groupBy("battle_id")
        .agg(F.min("page").alias("known_page"))
    )
    newer = F.col("known_page").isNull() | (F.col("page") < F.col("known_page"))
    return records.join(known, "battle_id", "left").where(newer).select(*STORE_COLUMNS)


def placed_seats(history: DataFrame, stored: DataFrame, added: DataFrame) -> DataFrame:
    """Every ``user_id`` on a seat that ``added`` brings or replaces, with the ``period_no`` that only gains a game by it.

    That is null unless the match is new and lies after the first match of a
    period of the same name and before the next period: then the player's
    periods begin and follow each other as before.
    """
    earlier = stored.join(added.select("battle_id"), "battle_id", "left_semi").select("battle_id", "p1_user_id", "p2_user_id")
    earlier = materialize(earlier)
    replaced = earlier.select(F.explode(F.array("p1_user_id", "p2_user_id")).alias("user_id")).where("user_id IS NOT NULL")
    replacing = named_seats(added.join(earlier, "battle_id", "left_semi")).select("user_id")
    new = named_seats(added.join(earlier, "battle_id", "left_anti"))
    within = F.expr("""
        seat.user_id = period.user_id AND seat.name <=> period.name
        AND seat.battle_at > period.valid_from AND (period.is_current OR seat.battle_at < period.valid_to)
    """)
    placed = new.alias("seat").join(history.alias("period"), within, "left").select("seat.user_id", "period.period_no")
    return placed.unionByName(replaced.unionByName(replacing), allowMissingColumns=True)


def refresh_history(names: TableSet, pages: DataFrame) -> DataFrame:
    """Adds the matches of ``pages`` to the stored history and returns it.

    The result is that of a history built from everything at once, in
    whatever order pages are added; adding a page again changes nothing.
    """
    spark, stored = names.spark, names.read("matches", STORE_SCHEMA)
    written = names.write(added_matches(stored, pages), "matches")
    added = spark.read.schema(STORE_SCHEMA).parquet(written)
    if not added.head(1):
        return names.read("names", NAMES_SCHEMA)

    old = names.read("names", NAMES_SCHEMA)
    placed = materialize(placed_seats(old, stored, added))
    players = materialize(placed.where("period_no IS NULL").select("user_id").distinct())
    grown = placed.where("period_no IS NOT NULL").groupBy("user_id", "period_no").agg(F.count(F.lit(1)).alias("more"))

    everything = stored.unionByName(added).select("battle_id", "page", *NAME_COLUMNS)
    seats = everything.select("battle_id", F.explode(F.array("p1_user_id", "p2_user_id")).alias("user_id"))
    # All copies of any match of theirs: another copy may be the one that counts.
    theirs = seats.join(players, "user_id", "left_semi").select("battle_id").distinct()
    copies = everything.join(theirs, "battle_id", "left_semi")
    periods = name_periods(named_seats(first_copies(copies, NAME_COLUMNS)).join(players, "user_id", "left_semi"))

    others = old.join(players, "user_id", "left_anti").join(grown, ["user_id", "period_no"], "left")
    others = others.withColumn("n_games", F.col("n_games") + F.coalesce("more", F.lit(0))).drop("more")
    history = names.write(others.unionByName(periods), "names")
    names.commit(replace={"names": history}, append={"matches": written})
    return names.read("names", NAMES_SCHEMA)
