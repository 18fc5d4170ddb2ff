"""Analyses derived from the matchup and win-rate tables.

All of them start from the small count or matchup tables of
:mod:`rivalry.operators.matchups`; windows here partition by scope or by
character over those tables, never over match rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.rates import centered_rate, wilson_bounds
from rivalry.operators import matchups as M
from rivalry.operators.dims import era_openers
from rivalry.operators.qualify import qualify_matches

ERA = M.ERA


def _names(fighters: DataFrame) -> DataFrame:
    return fighters.select("chara_id", "chara_name")


def matchup_confidence(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """All-time pair win rate of named pairs with a 95% Wilson score interval."""
    counts = M.outcome_counts(qualify_matches(matches, releases), by=[])
    pairs = (
        M.orient_counts(counts, by=[])
        .groupBy("chara_id", "chara_id_opp")
        .agg(F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses"))
    )
    named = M.attach_names(pairs, fighters)
    n = F.col("n_wins") + F.col("n_losses")
    low, high = wilson_bounds("n_wins", n)
    return named.where(n > 0).select(
        "chara_name",
        "chara_name_opp",
        n.alias("n_games"),
        centered_rate("n_wins", "n_losses").alias("winrate"),
        low.alias("low"),
        high.alias("high"),
    )


def matchup_era_shift(diffs: DataFrame, releases: DataFrame) -> DataFrame:
    """Change of each pair's score from the previous era (by opening date) to the next."""
    eras = era_openers(releases)
    order = Window.orderBy("era_start", ERA)
    chain = (
        eras.select(ERA, F.lag(ERA).over(order).alias("previous_version")).where(
            F.col("previous_version").isNotNull()
        )
    )
    cur = diffs.where(F.col(ERA).isNotNull()).join(chain, ERA, "inner")
    prev = diffs.select(
        F.col(ERA).alias("previous_version"),
        "chara_id",
        "chara_id_opp",
        F.col("matchup_diff").alias("previous_diff"),
        F.col("n_games").alias("previous_n_games"),
    )
    joined = cur.join(prev, ["previous_version", "chara_id", "chara_id_opp"], "inner")
    return joined.select(
        "chara_name",
        "chara_name_opp",
        ERA,
        "previous_version",
        "matchup_diff",
        "previous_diff",
        (F.col("matchup_diff") - F.col("previous_diff")).alias("shift"),
        "n_games",
        "previous_n_games",
    )


def character_tier_list(winrates: DataFrame, fighters: DataFrame) -> DataFrame:
    """Named characters ranked by baseline win rate within each scope (ties share a place)."""
    named = winrates.join(_names(fighters), "chara_id", "inner")
    pos = F.rank().over(Window.partitionBy(ERA).orderBy(F.col("winrate").desc()))
    return named.select(ERA, "chara_name", "winrate", "n_games", pos.cast("int").alias("position"))


def most_lopsided_matchups(diffs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positive non-mirror scores per scope."""
    w = Window.partitionBy(ERA).orderBy(F.col("matchup_diff").desc(), "chara_name", "chara_name_opp")
    ranked = (
        diffs.where((F.col("chara_id") != F.col("chara_id_opp")) & (F.col("matchup_diff") > 0))
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
    )
    return ranked.select(ERA, "position", "chara_name", "chara_name_opp", "matchup_diff", "n_games")


def release_impact(matches: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release and character: baseline win rate and change from the previous release."""
    qualified = qualify_matches(matches, releases)
    counts = M.outcome_counts(qualified, by=["game_version"])
    per_char = (
        M.orient_counts(counts, by=["game_version"])
        .groupBy("game_version", "chara_id")
        .agg(F.sum("w").alias("wins"), F.sum("l").alias("losses"))
        .where(F.col("chara_id").isNotNull() & (F.col("wins") > 0) & (F.col("losses") > 0))
    )
    dates = releases.select("game_version", "release_date")
    rated = per_char.join(dates, "game_version", "inner").select(
        "game_version",
        "release_date",
        "chara_id",
        (F.col("wins") + F.col("losses")).alias("n_games"),
        centered_rate("wins", "losses").alias("winrate"),
    )
    # One row per character and release it was rated in: a small window.
    w = Window.partitionBy("chara_id").orderBy("release_date", "game_version")
    prev = F.lag("winrate").over(w)
    return rated.select("*", prev.alias("previous_winrate")).withColumn(
        "change", F.col("winrate") - F.col("previous_winrate")
    )


def sampled_matchup_preview(
    matches: DataFrame, releases: DataFrame, fighters: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """All-time matchup table from a Bernoulli sample of the store, counts scaled up.

    Each row is kept independently with probability ``fraction``; the sample
    is drawn inside the scan tasks, so the full table is read once and never
    shuffled.
    """
    sample = matches.sample(withReplacement=False, fraction=fraction, seed=seed)
    table = M.matchup_global(sample, releases, fighters)
    return table.select(
        "chara_name",
        "chara_name_opp",
        F.round(F.col("n_games") / F.lit(fraction)).cast("long").alias("n_games"),
        "matchup_diff",
    )
