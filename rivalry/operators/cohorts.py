"""How players stay: weekly retention, and the characters they keep from era to era."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivalry.operators.players import first_copies

WEEK = 7 * 86400
#: 1970-01-01 was a Thursday; counted from three days earlier, weeks start on Monday.
_MONDAY = 3 * 86400


def player_retention(matches: DataFrame) -> DataFrame:
    """Share of the players who started in a week that still play so many weeks later.

    Every stored row counts and repeats change nothing.  Each player is
    reduced to the set of weeks with a match, whose size the time span bounds;
    Spark merges these sets per task before the one shuffle by player.
    """
    week = F.floor((F.col("battle_at") + _MONDAY) / WEEK).cast("int")
    seats = matches.select(week.alias("week"), F.explode(F.array("p1_user_id", "p2_user_id")).alias("user_id"))
    weeks = seats.where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")
    played = weeks.select(first.alias("cohort"), F.explode("weeks").alias("week"))
    counts = played.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("n_players")
    )
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("n_players"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        "weeks_later",
        "n_players",
        (F.col("n_players") / everyone).alias("share"),
    )


def era_mains(matches: DataFrame, eras: DataFrame) -> DataFrame:
    """Each player's most played character in each era, ties to the smallest id.

    ``eras`` gives the ``significant_version`` of each ``game_version``.
    Copies of a match count once, whatever its rank and outcome.
    """
    known = eras.where("significant_version IS NOT NULL").select("game_version", "significant_version")
    seats = F.array(*[F.struct(F.col(f"p{i}_user_id").alias("user_id"), F.col(f"p{i}_chara_id").alias("chara_id")) for i in (1, 2)])
    columns = ["game_version", "p1_user_id", "p1_chara_id", "p2_user_id", "p2_chara_id"]
    played = (
        first_copies(matches, columns)
        .join(known, "game_version")
        .select("significant_version", F.inline(seats))
        .where("user_id IS NOT NULL AND chara_id IS NOT NULL")
        .groupBy("significant_version", "user_id", "chara_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    most = F.min(F.struct((-F.col("n")).alias("minus_n"), "chara_id"))
    return played.groupBy("significant_version", "user_id").agg(most["chara_id"].alias("chara_id"))


def main_character_migration(mains: DataFrame, openers: DataFrame) -> DataFrame:
    """Players by their main character in one era and in the next; null where they have none.

    ``mains`` as from :func:`era_mains`; ``openers`` gives each era's
    ``significant_version`` and ``era_start``.  Each player's eras meet in a
    full outer match of consecutive eras: a player who stops or starts appears
    once with a null on the other side.  Only eras with a main are paired.
    """
    # A handful of eras, so the window over all of them is small.
    in_order = Window.orderBy("era_start", F.col("significant_version").cast("long"))
    found = openers.join(mains.select("significant_version").distinct(), "significant_version", "left_semi")
    pairs = found.select(
        F.col("significant_version").alias("from_version"), F.lead("significant_version").over(in_order).alias("to_version")
    ).where("to_version IS NOT NULL")
    # Every main stands once as the earlier and once as the later side of a pair of eras.
    sides = (
        mains.join(pairs, F.col("significant_version") == F.col("from_version"))
        .select(*pairs.columns, "user_id", F.col("chara_id").alias("chara_from"), F.lit(None).cast("int").alias("chara_to"))
        .unionByName(
            mains.join(pairs, F.col("significant_version") == F.col("to_version"))
            .select(*pairs.columns, "user_id", F.lit(None).cast("int").alias("chara_from"), F.col("chara_id").alias("chara_to"))
        )
    )
    moves = sides.groupBy(*pairs.columns, "user_id").agg(F.max("chara_from").alias("chara_from"), F.max("chara_to").alias("chara_to"))
    return moves.groupBy(*pairs.columns, "chara_from", "chara_to").agg(F.count(F.lit(1)).alias("n_players"))
