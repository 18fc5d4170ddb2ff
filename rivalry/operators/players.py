"""Player-level tables: profiles, characters, names, ranks, sessions, streaks.

Most are grouped aggregates keyed by player, which Spark pre-aggregates per
task, so a hyperactive player costs no more than a quiet one after the map
side.  The order-dependent ones (sessions, streaks, rematch series, rating
carry-over, name periods) use the bucketed scans of
:mod:`rivalry.operators.sequence`, never one task per player.

Unless stated otherwise, refetched copies of a match count once: the copy on
the smallest page is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.rates import centered_rate
from rivalry.operators.qualify import is_decisive
from rivalry.operators.sequence import DAY, add_bucket, value_runs, with_previous, with_running_count
from rivalry.session import materialize

SESSION_GAP = 1800
REMATCH_GAP = 600
# Width of the time buckets that split one player's history across tasks;
# narrower buckets bound the work per task for extremely active keys.
BUCKET_SECONDS = DAY
SEAT_FIELDS = ("user_id", "chara_id", "rank", "name", "polaris_id", "rating_before", "rating_change")
ORDER = ["battle_at", "battle_id"]
NAME_COLUMNS = ["battle_at", "p1_user_id", "p1_name", "p2_user_id", "p2_name"]


def first_copies(matches: DataFrame, columns: list[str]) -> DataFrame:
    """One row per match id with ``columns`` of its copy on the smallest page."""
    keep = [c for c in columns if c not in ("battle_id", "page")]
    # Smallest page first; copies on one page that differ resolve to the
    # smallest of the kept columns (nulls first), a fixed choice.
    g = matches.groupBy("battle_id").agg(F.min(F.struct("page", *keep)).alias("_row"))
    return g.select("battle_id", *[F.col(f"_row.{c}").alias(c) for c in ["page", *keep]])


def _seat_columns() -> list[str]:
    return [f"p{i}_{f}" for i in (1, 2) for f in SEAT_FIELDS]


def appearances(matches: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per seat with a known player: ``won`` and ``lost`` from ``winner``.

    Draws and other winner values are neither a win nor a loss.
    """
    base_cols = ["battle_id", "battle_at", "winner", *_seat_columns()]
    base = first_copies(matches, [*base_cols, "page"]) if dedup else matches.select(*base_cols)
    seats = F.array(
        *[
            F.struct(*[F.col(f"p{i}_{f}").alias(f) for f in SEAT_FIELDS], F.lit(i).alias("seat"))
            for i in (1, 2)
        ]
    )
    a = base.select("battle_id", "battle_at", "winner", F.inline(seats)).where(F.col("user_id").isNotNull())
    won = F.coalesce(F.col("winner") == F.col("seat"), F.lit(False))
    lost = F.coalesce(is_decisive() & (F.col("winner") != F.col("seat")), F.lit(False))
    return a.withColumn("won", won).withColumn("lost", lost)


def player_profile(matches: DataFrame) -> DataFrame:
    """Activity, results, time range, peak rank and latest public identity per player."""
    a = appearances(matches)
    latest = F.max_by(F.struct("polaris_id", "name"), F.struct(*ORDER))
    g = a.groupBy("user_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("n_games"),
        F.count_if("won").alias("n_wins"),
        F.count_if("lost").alias("n_losses"),
        F.min("battle_at").alias("first_seen"),
        F.max("battle_at").alias("last_seen"),
        F.max("rank").alias("max_rank"),
    )
    return g.select(
        "user_id",
        F.col("_latest.polaris_id").alias("polaris_id"),
        F.col("_latest.name").alias("name"),
        "n_games",
        "n_wins",
        "n_losses",
        "first_seen",
        "last_seen",
        "max_rank",
    )


def player_main_character(matches: DataFrame) -> DataFrame:
    """Each player's most played character (ties to the smallest id) and its share."""
    a = appearances(matches).where(F.col("chara_id").isNotNull())
    per_char = a.groupBy("user_id", "chara_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by(F.struct("chara_id", "n"), F.struct(F.col("n"), -F.col("chara_id")))
    g = per_char.groupBy("user_id").agg(best.alias("_best"), F.sum("n").alias("_total"))
    return g.select(
        "user_id",
        F.col("_best.chara_id").alias("chara_id"),
        F.col("_best.n").alias("n_games"),
        (F.col("_best.n") / F.col("_total")).alias("share"),
    )


def player_character_mastery(matches: DataFrame) -> DataFrame:
    """Results of each player with each character (null character a group)."""
    a = appearances(matches)
    g = a.groupBy("user_id", "chara_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if("won").alias("n_wins"),
        F.count_if("lost").alias("n_losses"),
        F.max("battle_at").alias("last_played"),
    )
    return g.select(
        "user_id",
        "chara_id",
        "n_games",
        "n_wins",
        "n_losses",
        centered_rate("n_wins", "n_losses").alias("winrate"),
        "last_played",
    )


def player_rank_progression(matches: DataFrame, tiers: DataFrame) -> DataFrame:
    """When each player first played at each rank tier, over every stored row."""
    a = appearances(matches, dedup=False).where(F.col("rank").isNotNull())
    g = a.groupBy("user_id", F.col("rank").alias("rank_id")).agg(
        F.min("battle_at").alias("first_at"), F.count(F.lit(1)).alias("n_games")
    )
    names = tiers.select(F.col("rank_id").cast("long").alias("rank_id"), "rank_name")
    return g.join(names, "rank_id", "left").select("user_id", "rank_id", "rank_name", "first_at", "n_games")


def top_players_by_wins(qualified: DataFrame, k: int = 100) -> DataFrame:
    """Leaderboard of the ``k`` players with most high-level wins (every stored row counts)."""
    a = appearances(qualified.where(is_decisive()), dedup=False)
    g = a.groupBy("user_id").agg(F.count_if("won").alias("n_wins"), F.count_if("lost").alias("n_losses"))
    order = [F.col("n_wins").desc(), F.col("n_losses").asc(), F.col("user_id").asc()]
    top = g.orderBy(*order).limit(k)
    # The window sees only the k rows kept by the top-k above.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "user_id", "n_wins", "n_losses")


def player_sessions(matches: DataFrame, gap: int = SESSION_GAP, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions per player: a gap of more than ``gap`` seconds starts a new one."""
    a = materialize(add_bucket(appearances(matches).select("user_id", *ORDER, "won", "lost"), width=bucket_seconds))
    p = materialize(with_previous(a, ["user_id"], ORDER, ["battle_at"]))
    p = p.withColumn("_new", ~F.col("_has_prev") | ((F.col("battle_at") - F.col("prev_battle_at")) > gap))
    s = with_running_count(p, ["user_id"], ORDER, "_new", "_session")
    return s.groupBy("user_id", "_session").agg(
        F.min("battle_at").alias("start_at"),
        F.max("battle_at").alias("end_at"),
        F.count(F.lit(1)).alias("n_games"),
        F.count_if("won").alias("n_wins"),
        F.count_if("lost").alias("n_losses"),
    ).drop("_session")


def longest_win_streak(matches: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each player's longest run of consecutive wins, and when the earliest such run happened."""
    a = materialize(add_bucket(appearances(matches).select("user_id", *ORDER, "won"), width=bucket_seconds))
    a = a.withColumn("_breaks", ~F.col("won"))
    runs = with_running_count(a, ["user_id"], ORDER, "_breaks", "_run")
    streaks = (
        runs.where("won")
        .groupBy("user_id", "_run")
        .agg(F.count(F.lit(1)).alias("streak"), F.min("battle_at").alias("start_at"), F.max("battle_at").alias("end_at"))
    )
    best = streaks.groupBy("user_id").agg(
        F.max_by(F.struct("streak", "start_at", "end_at"), F.struct(F.col("streak"), -F.col("_run"))).alias("_b")
    )
    players = a.select("user_id").distinct()
    return players.join(best, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("_b.streak"), F.lit(0).cast("long")).alias("streak"),
        F.col("_b.start_at").alias("start_at"),
        F.col("_b.end_at").alias("end_at"),
    )


def rematch_series(matches: DataFrame, gap: int = REMATCH_GAP, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of two or more matches between the same two players, each within ``gap`` seconds."""
    m = first_copies(matches, ["battle_at", "winner", "p1_user_id", "p2_user_id", "page"])
    u1, u2 = F.col("p1_user_id"), F.col("p2_user_id")
    m = m.where(u1.isNotNull() & u2.isNotNull() & (u1 != u2))
    lo_seat = F.when(u1 < u2, F.lit(1)).otherwise(F.lit(2))
    m = m.select(
        F.least(u1, u2).alias("user_lo"),
        F.greatest(u1, u2).alias("user_hi"),
        "battle_at",
        "battle_id",
        F.coalesce(F.col("winner") == lo_seat, F.lit(False)).alias("_lo_won"),
        F.coalesce(is_decisive() & (F.col("winner") != lo_seat), F.lit(False)).alias("_hi_won"),
    )
    key = ["user_lo", "user_hi"]
    p = materialize(with_previous(materialize(add_bucket(m, width=bucket_seconds)), key, ORDER, ["battle_at"]))
    p = p.withColumn("_new", ~F.col("_has_prev") | ((F.col("battle_at") - F.col("prev_battle_at")) > gap))
    s = with_running_count(p, key, ORDER, "_new", "_series")
    g = s.groupBy(*key, "_series").agg(
        F.min("battle_at").alias("start_at"),
        F.max("battle_at").alias("end_at"),
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if("_lo_won").alias("wins_lo"),
        F.count_if("_hi_won").alias("wins_hi"),
    )
    return g.where(F.col("n_matches") >= 2).drop("_series")


def rating_consistency_check(matches: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Appearances whose hidden rating does not continue from the player's previous match."""
    a = materialize(
        add_bucket(appearances(matches).select("user_id", *ORDER, "rating_before", "rating_change"), width=bucket_seconds)
    )
    p = with_previous(a, ["user_id"], ORDER, ["battle_id", "rating_before", "rating_change"])
    expected = F.col("prev_rating_before") + F.col("prev_rating_change")
    return (
        p.withColumn("expected", expected)
        .where(F.col("expected").isNotNull() & F.col("rating_before").isNotNull() & (F.col("expected") != F.col("rating_before")))
        .select(
            "user_id",
            "battle_id",
            F.col("prev_battle_id").alias("previous_battle_id"),
            "expected",
            "rating_before",
            (F.col("rating_before") - F.col("expected")).alias("gap"),
        )
    )


def player_name_history(matches: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Periods of each display name per player: maximal runs of one name in time order."""
    return name_periods(named_seats(first_copies(matches, NAME_COLUMNS)), bucket_seconds)


def named_seats(matches: DataFrame) -> DataFrame:
    """``user_id`` and ``name`` of both seats of each match, null players left out."""
    seats = [F.struct(F.lit(i).alias("seat"), F.col(f"p{i}_user_id").alias("user_id"), F.col(f"p{i}_name").alias("name")) for i in (1, 2)]
    return matches.select(*ORDER, F.inline(F.array(*seats))).where("user_id IS NOT NULL")


def name_periods(seats: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Numbered name periods of the players of ``seats`` (:func:`named_seats`).

    A period lasts until the next one begins, so periods never overlap.
    """
    runs = value_runs(add_bucket(seats, width=bucket_seconds), ["user_id"], [*ORDER, "seat"], "name")
    # Periods per player change only with a rename, so this window is small.
    after = F.lead("first_at").over(Window.partitionBy("user_id").orderBy("run"))
    return runs.select(
        "user_id",
        F.col("run").alias("period_no"),
        "name",
        F.col("first_at").alias("valid_from"),
        after.alias("valid_to"),
        after.isNull().alias("is_current"),
        F.col("n_rows").alias("n_games"),
    )
