"""Activity counts: how many matches, when, where, and who picks what.

Every operator here is a single grouped aggregation over the match table
(partial aggregation before the shuffle, so hot keys collapse map-side),
followed where needed by a share computed over the small grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.rates import centered_rate
from rivalry.functions.time import hour_start, iso_weekday, utc_date, utc_hour, year_week
from rivalry.operators.qualify import attach_versions, is_decisive, is_qualified, loser_chara, winner_chara

ERA = "significant_version"
PAGE_STEP = 700


def _count(alias: str = "n_games") -> F.Column:
    return F.count(F.lit(1)).alias(alias)


def weekly_volume(matches: DataFrame) -> DataFrame:
    """All stored matches per calendar year and ISO week, sorted."""
    return (
        matches.groupBy(*year_week("battle_at"))
        .agg(_count())
        .orderBy("year", "week")
    )


def era_volume(qualified: DataFrame) -> DataFrame:
    """Qualified matches per era (null era a group), every winner value included."""
    return qualified.groupBy(ERA).agg(_count("n_games_for_version"))


def qualified_weekly_volume(qualified: DataFrame) -> DataFrame:
    """Qualified matches per calendar year, ISO week and era."""
    return qualified.groupBy(*year_week("battle_at"), ERA).agg(_count())


def daily_volume(matches: DataFrame, releases: DataFrame) -> DataFrame:
    """All and qualified matches per UTC day, in one pass."""
    tagged = attach_versions(matches, releases, "left")
    return tagged.groupBy(utc_date("battle_at").alias("day")).agg(
        _count(),
        F.count_if(is_qualified()).alias("n_qualified"),
    )


def hourly_activity(matches: DataFrame) -> DataFrame:
    """Matches per ISO weekday and UTC hour, with their share of all matches."""
    g = matches.groupBy(
        iso_weekday("battle_at").alias("weekday"), utc_hour("battle_at").alias("hour")
    ).agg(_count())
    # At most 168 rows: a global window over them is cheap.
    return g.withColumn("share", F.col("n_games") / F.sum("n_games").over(Window.partitionBy()))


def late_arrival_report(matches: DataFrame, step: int = PAGE_STEP) -> DataFrame:
    """How many pages after its match time each row was stored."""
    lag = F.floor((F.col("page") - F.col("battle_at")) / F.lit(step)).cast("long")
    g = matches.groupBy(lag.alias("lag_pages")).agg(_count("n_rows"))
    # One row per distinct lag, bounded by the store's time span over the page
    # step (about 45k rows per year), not by its row count.
    return g.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def version_volume(matches: DataFrame, releases: DataFrame) -> DataFrame:
    """Matches per reported release, flagging releases missing from the dimension."""
    g = matches.groupBy("game_version").agg(_count())
    names = (
        releases.select("game_version", "version_name", F.lit(True).alias("known"))
    )
    return (
        g.join(names, "game_version", "left")
        .select(
            "game_version",
            "version_name",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            "n_games",
        )
        .orderBy(F.col("game_version").asc_nulls_first())
    )


def region_activity(matches: DataFrame) -> DataFrame:
    """Matches per unordered region pair; ``cross`` when the regions differ."""
    r1, r2 = F.col("p1_region_id"), F.col("p2_region_id")
    both = r1.isNotNull() & r2.isNotNull()
    lo = F.when(both, F.least(r1, r2))
    hi = F.when(both, F.greatest(r1, r2)).otherwise(F.coalesce(r1, r2))
    g = matches.groupBy(lo.alias("region_lo"), hi.alias("region_hi")).agg(_count())
    cross = F.coalesce(F.col("region_lo") != F.col("region_hi"), F.lit(False))
    return g.select("region_lo", "region_hi", cross.alias("cross"), "n_games")


def seats(matches: DataFrame, *fields: str, extra: list[F.Column] | None = None) -> DataFrame:
    """One row per seat: the match columns in ``extra`` plus ``fields`` of each player."""
    extra = extra or []
    structs = [
        F.struct(*[F.col(f"p{i}_{f}").alias(f) for f in fields], F.lit(i).alias("seat"))
        for i in (1, 2)
    ]
    return matches.select(*extra, F.inline(F.array(*structs)))


def character_pick_rate_weekly(matches: DataFrame) -> DataFrame:
    """Share of each week's seats taken by each character (null id a group)."""
    s = seats(matches, "chara_id", extra=[F.col("battle_at")])
    g = s.groupBy(*year_week("battle_at"), "chara_id").agg(_count("n_seats"))
    w = Window.partitionBy("year", "week")
    return g.withColumn("share", F.col("n_seats") / F.sum("n_seats").over(w))


def character_pick_rate_by_tier(matches: DataFrame, tiers: DataFrame) -> DataFrame:
    """Share of each rank tier's seats taken by each character."""
    s = seats(matches, "rank", "chara_id").where(F.col("rank").isNotNull())
    g = s.groupBy(F.col("rank").alias("rank_id"), "chara_id").agg(_count("n_seats"))
    g = g.withColumn("share", F.col("n_seats") / F.sum("n_seats").over(Window.partitionBy("rank_id")))
    names = tiers.select(F.col("rank_id").cast("long").alias("rank_id"), "rank_name")
    return g.join(names, "rank_id", "left").select("rank_id", "rank_name", "chara_id", "n_seats", "share")


def character_winrate_by_tier(matches: DataFrame) -> DataFrame:
    """Win rate per character at the rank tier of the player using it (all ranks)."""
    decisive = matches.where(is_decisive())
    s = seats(decisive, "rank", "chara_id", extra=[F.col("winner")])
    s = s.where(F.col("rank").isNotNull() & F.col("chara_id").isNotNull())
    won = F.col("winner") == F.col("seat")
    g = s.groupBy(F.col("rank").alias("rank_id"), "chara_id").agg(
        F.count_if(won).alias("n_wins"), F.count_if(~won).alias("n_losses")
    )
    return g.withColumn("winrate", centered_rate("n_wins", "n_losses"))


def character_winrate_by_region(qualified: DataFrame) -> DataFrame:
    """Win rate per player region and character among decisive qualified matches, all time and per era.

    Each seat counts under its own region.  Characters without a win or
    without a loss in a region are left out.
    """
    s = seats(qualified.where(is_decisive()), "region_id", "chara_id", extra=[F.col(ERA), F.col("winner")])
    s = s.where(F.col("region_id").isNotNull() & F.col("chara_id").isNotNull())
    keys, won = ["region_id", "chara_id"], F.col("winner") == F.col("seat")
    g = s.groupingSets([[ERA, *keys], keys], ERA, *keys).agg(
        (F.grouping(ERA) == 1).alias("all_time"), F.count_if(won).alias("n_wins"), F.count_if(~won).alias("n_losses")
    )
    shown = (F.col("all_time") | F.col(ERA).isNotNull()) & (F.col("n_wins") > 0) & (F.col("n_losses") > 0)
    return g.where(shown).select(
        ERA, *keys, (F.col("n_wins") + F.col("n_losses")).alias("n_games"), centered_rate("n_wins", "n_losses").alias("winrate")
    )


def first_seat_advantage(qualified: DataFrame) -> DataFrame:
    """Share of decisive qualified matches won by seat 1, per era and all time."""
    d = qualified.where(is_decisive())
    g = d.groupingSets([[ERA], []], ERA).agg(
        (F.grouping(ERA) == 1).alias("all_time"),
        _count(),
        F.count_if(F.col("winner") == 1).alias("p1_wins"),
    )
    return g.select("all_time", ERA, "n_games", "p1_wins", (F.col("p1_wins") / F.col("n_games")).alias("p1_share"))


def stage_character_winrate(qualified: DataFrame) -> DataFrame:
    """Per stage and character: wins, losses and win rate among decisive qualified matches."""
    d = qualified.where(is_decisive())
    counts = d.groupBy("stage_id", winner_chara().alias("w"), loser_chara().alias("l")).agg(_count("n"))
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("w").alias("chara_id"), F.col("n").alias("wins"), zero.alias("losses")),
        F.struct(F.col("l").alias("chara_id"), zero.alias("wins"), F.col("n").alias("losses")),
    )
    g = counts.select("stage_id", F.inline(sides)).groupBy("stage_id", "chara_id").agg(
        F.sum("wins").alias("n_wins"), F.sum("losses").alias("n_losses")
    )
    return g.select(
        "stage_id",
        "chara_id",
        "n_wins",
        "n_losses",
        (F.col("n_wins") + F.col("n_losses")).alias("n_games"),
        centered_rate("n_wins", "n_losses").alias("winrate"),
    )


def daily_active_players(matches: DataFrame) -> DataFrame:
    """Exact distinct players per UTC day, and how many of them played their first day.

    A day whose matches all lack player ids has zero players.

    Seats are reduced to distinct ``(user, day)`` first, so a very active
    player contributes at most one row per day to everything after; each
    user's first day is a window minimum over those rows, so the store is
    read once.
    """
    s = seats(matches, "user_id", extra=[utc_date("battle_at").alias("day")])
    user_days = s.select("user_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (
        user_days.select("day", "user_id", (F.col("user_id").isNotNull() & (F.col("day") == first)).alias("_first"))
        .groupBy("day")
        .agg(F.count("user_id").alias("n_players"), F.count_if("_first").alias("n_new"))
    )


def feed_hour(cursor: str = "cursor") -> F.Column:
    """UTC hour start of a page cursor."""
    return hour_start(cursor)
