"""How players get better: matchups that cost them, characters to add, practice and climbing the rank tiers.

Copies of a match count once unless stated otherwise.  Ordered steps run in
time buckets (see :mod:`rivalry.operators.sequence`), so a player with very
many matches is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.rates import centered_rate
from rivalry.operators.matchups import ERA, outcome_counts, scoped_pair_counts
from rivalry.operators.players import BUCKET_SECONDS, first_copies
from rivalry.operators.qualify import is_decisive
from rivalry.operators.sequence import BUCKET, add_bucket, with_running_count
from rivalry.session import materialize

ORDER = ["battle_at", "battle_id", "seat"]


def _seats(matches: DataFrame, fields: list[str], shared: list[str]) -> DataFrame:
    """One row per seat of each match: ``shared``, the seat's number and ``fields``, and the other seat's as ``fields_opp``."""

    def seat(i: int) -> Column:
        own = [F.col(f"p{i}_{f}").alias(f) for f in fields]
        other = [F.col(f"p{3 - i}_{f}").alias(f"{f}_opp") for f in fields]
        return F.struct(F.lit(i).alias("seat"), *own, *other)

    base = first_copies(matches, [*shared, *[f"p{i}_{f}" for i in (1, 2) for f in fields]])
    return base.select("battle_id", *shared, F.inline(F.array(seat(1), seat(2))))


def player_matchup_report(matches: DataFrame) -> DataFrame:
    """Wins of each player against each opposing character, beside what the same matchups gave everyone.

    ``expected_wins`` sums, over the player's games, the share of games that
    all players won with that character against that opponent.
    """
    seats = _seats(matches, ["user_id", "chara_id"], ["winner"]).where(
        is_decisive() & F.col("chara_id").isNotNull() & F.col("chara_id_opp").isNotNull()
    )
    # One row per player and pair of characters, written because everyone's shares come from it too.
    games = materialize(
        seats.groupBy("user_id", "chara_id", "chara_id_opp").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner") == F.col("seat")).alias("won")
        )
    )
    everyone = games.groupBy("chara_id", "chara_id_opp").agg((F.sum("won") / F.sum("n")).alias("share"))
    return (
        games.where("user_id IS NOT NULL")
        .join(everyone, ["chara_id", "chara_id_opp"])
        .groupBy("user_id", "chara_id_opp")
        .agg(F.sum("n").alias("n_games"), F.sum("won").alias("n_wins"), F.sum(F.col("n") * F.col("share")).alias("expected_wins"))
    )


def second_character_guide(qualified: DataFrame, fighters: DataFrame) -> DataFrame:
    """Points gained by changing from one character to another wherever the other does better.

    Each opponent weighs by its share of all games in the scope.  Stored
    repeats count.  The work after the outcome counts is bounded by the number
    of characters, not of matches.
    """
    pairs = scoped_pair_counts(outcome_counts(qualified)).where("chara_id_opp IS NOT NULL")
    n = F.col("n_wins") + F.col("n_losses")
    scope = ["all_time", ERA]
    share = F.sum(n).over(Window.partitionBy(*scope, "chara_id_opp")) / F.sum(n).over(Window.partitionBy(*scope))
    rates = pairs.withColumn("share", share).where("chara_id IS NOT NULL AND n_wins > 0 AND n_losses > 0").select(
        *scope, "chara_id", "chara_id_opp", "share", centered_rate("n_wins", "n_losses").alias("rate")
    )
    against = rates.groupBy(*scope, "chara_id_opp", "share").agg(F.collect_list(F.struct("chara_id", "rate")).alias("players"))
    second = F.inline("players").alias("chara_id_second", "rate_second")
    both = against.select("*", F.inline("players")).select(*scope, "share", "chara_id", "rate", second)
    better = F.col("rate_second") - F.col("rate")
    gains = both.where("chara_id <> chara_id_second").groupBy(*scope, "chara_id", "chara_id_second").agg(
        F.count_if(better > 0).cast("int").alias("n_better"), F.sum(F.col("share") * F.greatest(better, F.lit(0.0))).alias("gain")
    )
    names = fighters.select("chara_id", "chara_name")
    return gains.join(names, "chara_id").join(names.toDF("chara_id_second", "chara_name_second"), "chara_id_second").select(
        ERA, "chara_id", "chara_id_second", "chara_name", "chara_name_second", "n_better", "gain"
    )


def character_learning_curve(matches: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Results per character by how many games its player had with it before, in steps of powers of two."""
    seats = _seats(matches, ["user_id", "chara_id", "rank"], ["battle_at", "winner"]).where(
        "user_id IS NOT NULL AND chara_id IS NOT NULL"
    )
    played = materialize(seats.select(*ORDER, "winner", "user_id", "chara_id", "rank", F.lit(True).alias("one")))
    counted = with_running_count(add_bucket(played, width=bucket_seconds), ["user_id", "chara_id"], ORDER, "one", "place")
    before = F.col("place") - 1
    step = F.when(before == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, length(bin(place - 1)) - 1)"))
    # Per player first: that row then stands for one distinct player.
    by_player = counted.where(is_decisive()).groupBy("chara_id", step.alias("experience_from"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner") == F.col("seat")).alias("won"),
        F.sum("rank").alias("ranks"), F.count("rank").alias("ranked"),
    )
    return by_player.groupBy("chara_id", "experience_from").agg(
        F.sum("n").alias("n_games"), F.count(F.lit(1)).alias("n_players"),
        (F.sum("won") / F.sum("n")).alias("win_share"), F.try_divide(F.sum("ranks"), F.sum("ranked")).alias("mean_rank"),
    )


def promotions(matches: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``user_id, rank_id, place, battle_at`` of each appearance whose rank is above all earlier ones of its player.

    A player's first appearance isn't a promotion.  ``place`` numbers the
    player's appearances with a known rank from 1.
    """
    seats = _seats(matches, ["user_id", "rank"], ["battle_at"]).where("user_id IS NOT NULL AND rank IS NOT NULL")
    played = add_bucket(materialize(seats.select("user_id", "rank", *ORDER)), width=bucket_seconds)
    inner = Window.partitionBy("user_id", BUCKET).orderBy(*ORDER)
    earlier = inner.rowsBetween(Window.unboundedPreceding, -1)
    # A bucket leaves at most one row per rank tier; earlier buckets then tell which of these are new heights.
    highs = played.select(
        "user_id", BUCKET, "rank", "battle_at", F.row_number().over(inner).alias("row"), F.max("rank").over(earlier).alias("high")
    ).where("high IS NULL OR rank > high")
    past = Window.partitionBy("user_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = played.groupBy("user_id", BUCKET).agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).select(
        "user_id", BUCKET, F.coalesce(F.sum("n").over(past), F.lit(0)).alias("before"), F.max("top").over(past).alias("top")
    )
    return highs.join(buckets, ["user_id", BUCKET]).where("rank > greatest(top, high)").select(
        "user_id", F.col("rank").alias("rank_id"), (F.col("before") + F.col("row")).alias("place"), "battle_at"
    )


def exact_medians(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """``key`` and the median of ``value``, the mean of the middle two for an even number of rows.

    Rows are counted in cells ``width`` wide first; only the cells that hold
    the middle are put in order, so no task sorts a whole group.
    """
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col(value) / width))
    upto = Window.partitionBy(key).orderBy("cell")
    cells = counts.groupBy(key, "cell").agg(F.sum("n").alias("in_cell")).select(
        key, "cell", (F.sum("in_cell").over(upto) - F.col("in_cell")).alias("before"), "in_cell",
        F.sum("in_cell").over(Window.partitionBy(key)).alias("total"),
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = cells.where((F.col("before") < high) & (F.col("before") + F.col("in_cell") >= low)).drop("in_cell")
    last = F.col("before") + F.sum("n").over(Window.partitionBy(key, "cell").orderBy(value))
    placed = counts.join(middle, [key, "cell"]).withColumn("last", last)
    return placed.where((F.col("last") - F.col("n") < high) & (F.col("last") >= low)).groupBy(key).agg(F.avg(value).alias(value))


def rank_climb_effort(matches: DataFrame, tiers: DataFrame) -> DataFrame:
    """Median matches and days between reaching a rank tier and the next higher one, per tier."""
    onward = Window.partitionBy("user_id").orderBy("place")
    steps = materialize(
        promotions(matches).select(
            "rank_id",
            (F.lead("place").over(onward) - F.col("place")).alias("median_games"),
            (F.lead("battle_at").over(onward) - F.col("battle_at")).alias("seconds"),
        )
    )
    climbed = steps.where("median_games IS NOT NULL")
    reached = steps.groupBy("rank_id").agg(F.count(F.lit(1)).alias("n_reached"), F.count("median_games").alias("n_climbed"))
    return (
        reached.join(exact_medians(climbed, "rank_id", "median_games", 100), "rank_id", "left")
        .join(exact_medians(climbed, "rank_id", "seconds", 86400), "rank_id", "left")
        .join(tiers.select("rank_id", "rank_name"), "rank_id", "left")
        .select("rank_id", "rank_name", "n_reached", "n_climbed", "median_games", (F.col("seconds") / 86400).alias("median_days"))
    )


def rank_distribution(matches: DataFrame, releases: DataFrame, tiers: DataFrame) -> DataFrame:
    """Players of each release by the highest rank they had in it; stored repeats change nothing."""
    seats = F.array(*[F.struct(F.col(f"p{i}_user_id").alias("user_id"), F.col(f"p{i}_rank").alias("rank_id")) for i in (1, 2)])
    best = (
        matches.select("game_version", F.inline(seats)).where("user_id IS NOT NULL AND rank_id IS NOT NULL")
        .groupBy("game_version", "user_id").agg(F.max("rank_id").alias("rank_id"))
    )
    release = Window.partitionBy("game_version")
    n = F.col("n_players")
    standing = best.groupBy("game_version", "rank_id").agg(F.count(F.lit(1)).alias("n_players")).withColumn(
        "top_share", F.sum(n).over(release.orderBy(F.desc("rank_id"))) / F.sum(n).over(release)
    )
    return (
        standing.join(releases.select("game_version", "significant_rank"), "game_version")
        .join(tiers.select("rank_id", "rank_name"), "rank_id", "left")
        .select("game_version", "rank_id", "rank_name", "n_players", "top_share", (F.col("rank_id") >= F.col("significant_rank")).alias("high_level"))
    )
