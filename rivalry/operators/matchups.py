"""Win records, baseline win rates and baseline-adjusted matchup scores.

The plan touches match rows exactly once: decisive qualified matches are
counted per ``(scope, p1 character, p2 character, winner)``, with a partial
aggregate before the shuffle, so however many billions of matches there are
and however skewed character popularity is, what crosses the network is at
most a few thousand rows per task.  Everything after that step (orienting
both sides, the all-time and per-era scopes as grouping sets, baselines as
window sums) runs on that small count table.

Definitions, with ``W`` wins and ``L`` losses in one scope::

    R(a)   = W(a)   / (W(a)   + L(a))   * 100 - 50
    R(a,b) = W(a,b) / (W(a,b) + L(a,b)) * 100 - 50
    D(a,b) = R(a,b) + R(b) - R(a)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.rates import centered_rate, smoothed_rate, top_rank
from rivalry.operators.qualify import is_decisive, qualify_matches

ERA = "significant_version"


def outcome_counts(qualified: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count decisive matches per ``(*by, p1_chara_id, p2_chara_id, winner)`` as ``n``.

    This is the one step that reads match rows; Spark aggregates each task's
    rows before the shuffle.
    """
    by = [ERA] if by is None else by
    return (
        qualified.where(is_decisive())
        .groupBy(*by, "p1_chara_id", "p2_chara_id", "winner")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orient_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Both sides of each counted outcome: ``(*by, chara_id, chara_id_opp, w, l)``.

    The winner's row carries the wins and the loser's row the losses, so a
    mirror gives its character one of each.
    """
    by = [ERA] if by is None else by
    win = F.when(F.col("winner") == 1, F.col("p1_chara_id")).otherwise(F.col("p2_chara_id"))
    lose = F.when(F.col("winner") == 1, F.col("p2_chara_id")).otherwise(F.col("p1_chara_id"))
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(win.alias("chara_id"), lose.alias("chara_id_opp"), F.col("n").alias("w"), zero.alias("l")),
        F.struct(lose.alias("chara_id"), win.alias("chara_id_opp"), zero.alias("w"), F.col("n").alias("l")),
    )
    return counts.select(*by, F.inline(sides))


def scoped_pair_counts(counts: DataFrame, keep_null_era: bool = False) -> DataFrame:
    """Wins and losses per ordered pair, over all time and per era.

    Returns ``all_time, significant_version, chara_id, chara_id_opp, n_wins,
    n_losses``.  The all-time rows come from the same pass as grouping sets;
    ``grouping(era)`` tells them from a real null era, which is dropped
    unless ``keep_null_era``.
    """
    oriented = orient_counts(counts)
    keys = [ERA, "chara_id", "chara_id_opp"]
    out = oriented.groupingSets([keys, keys[1:]], *keys).agg(
        F.sum("w").alias("n_wins"),
        F.sum("l").alias("n_losses"),
        (F.grouping(ERA) == 1).alias("all_time"),
    )
    if not keep_null_era:
        out = out.where(F.col("all_time") | F.col(ERA).isNotNull())
    return out.select("all_time", *keys, "n_wins", "n_losses")


def pair_record(qualified: DataFrame) -> DataFrame:
    """Wins and losses per ordered pair (null ids and the null era are groups)."""
    return scoped_pair_counts(outcome_counts(qualified), keep_null_era=True)


def character_record(qualified: DataFrame) -> DataFrame:
    """Wins and losses per character, all time and per era (null era a group)."""
    counts = orient_counts(outcome_counts(qualified))
    keys = [ERA, "chara_id"]
    return counts.groupingSets([keys, keys[1:]], *keys).agg(
        (F.grouping(ERA) == 1).alias("all_time"),
        F.sum("w").alias("n_wins"),
        F.sum("l").alias("n_losses"),
    ).select("all_time", *keys, "n_wins", "n_losses")


def character_winrate(qualified: DataFrame) -> DataFrame:
    """Baseline ``R(a)`` per scope for characters with wins and losses."""
    rec = character_record(qualified).where(F.col("all_time") | F.col(ERA).isNotNull())
    return rec.where(
        F.col("chara_id").isNotNull() & (F.col("n_wins") > 0) & (F.col("n_losses") > 0)
    ).select(
        ERA,
        "chara_id",
        (F.col("n_wins") + F.col("n_losses")).alias("n_games"),
        centered_rate("n_wins", "n_losses").alias("winrate"),
    )


def pair_winrate(qualified: DataFrame) -> DataFrame:
    """``R(a,b)`` per scope for non-null pairs with wins and losses."""
    pairs = scoped_pair_counts(outcome_counts(qualified))
    return pairs.where(
        F.col("chara_id").isNotNull()
        & F.col("chara_id_opp").isNotNull()
        & (F.col("n_wins") > 0)
        & (F.col("n_losses") > 0)
    ).select(
        ERA,
        "chara_id",
        "chara_id_opp",
        (F.col("n_wins") + F.col("n_losses")).alias("n_games"),
        centered_rate("n_wins", "n_losses").alias("winrate"),
    )


def with_baselines(pairs: DataFrame, scope: list[str]) -> DataFrame:
    """Add each side's scope totals: ``wins_a, losses_a, wins_b, losses_b``.

    ``a``'s totals sum its pair rows; ``b``'s wins are the losses of every
    pair row against ``b``.  All pair rows take part, including null
    opponents and one-sided pairs, so baselines are complete before any
    filter.
    """
    wa = Window.partitionBy(*scope, "chara_id")
    wb = Window.partitionBy(*scope, "chara_id_opp")
    return pairs.select(
        "*",
        F.sum("n_wins").over(wa).alias("wins_a"),
        F.sum("n_losses").over(wa).alias("losses_a"),
        F.sum("n_losses").over(wb).alias("wins_b"),
        F.sum("n_wins").over(wb).alias("losses_b"),
    )


def scored_pairs(pairs: DataFrame, scope: list[str]) -> DataFrame:
    """Pairs with both baselines, filtered to two-sided pairs, with ``matchup_diff``."""
    based = with_baselines(pairs, scope)
    positive = [F.col(c) > 0 for c in ("n_wins", "n_losses", "wins_a", "losses_a", "wins_b", "losses_b")]
    cond = F.col("chara_id").isNotNull() & F.col("chara_id_opp").isNotNull()
    for p in positive:
        cond = cond & p
    rate_ab = centered_rate("n_wins", "n_losses")
    rate_a = centered_rate("wins_a", "losses_a")
    rate_b = centered_rate("wins_b", "losses_b")
    return based.where(cond).select(
        "*",
        (F.col("n_wins") + F.col("n_losses")).alias("n_games"),
        (rate_ab + rate_b - rate_a).alias("matchup_diff"),
    )


def attach_names(df: DataFrame, fighters: DataFrame) -> DataFrame:
    """Inner-join names for both sides; unnamed ids drop out here, after scoring."""
    f = fighters.select("chara_id", "chara_name")
    opp = f.select(F.col("chara_id").alias("chara_id_opp"), F.col("chara_name").alias("chara_name_opp"))
    return df.join(f, "chara_id", "inner").join(opp, "chara_id_opp", "inner")


MATCHUP_COLUMNS = [
    "chara_id",
    "chara_id_opp",
    "n_games",
    "matchup_diff",
    "chara_name",
    "chara_name_opp",
    ERA,
]


def matchups_from_counts(counts: DataFrame, fighters: DataFrame) -> DataFrame:
    """All-time and per-era matchup rows from an outcome count table."""
    pairs = scoped_pair_counts(counts)
    scored = scored_pairs(pairs, ["all_time", ERA])
    return attach_names(scored, fighters).select(*MATCHUP_COLUMNS)


def matchup_diffs(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """Baseline-adjusted matchup score of every named pair, all time and per era."""
    counts = outcome_counts(qualify_matches(matches, releases))
    return matchups_from_counts(counts, fighters)


def matchup_global(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """All-time matchup rows, from counts pooled over every era."""
    counts = outcome_counts(qualify_matches(matches, releases), by=[])
    pairs = (
        orient_counts(counts, by=[])
        .groupBy("chara_id", "chara_id_opp")
        .agg(F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses"))
    )
    scored = scored_pairs(pairs, [])
    return attach_names(scored, fighters).select(*MATCHUP_COLUMNS[:-1])


def matchup_by_era(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """Per-era matchup rows, each against that era's own baselines."""
    qualified = qualify_matches(matches, releases).where(F.col(ERA).isNotNull())
    pairs = (
        orient_counts(outcome_counts(qualified))
        .groupBy(ERA, "chara_id", "chara_id_opp")
        .agg(F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses"))
    )
    scored = scored_pairs(pairs, [ERA])
    return attach_names(scored, fighters).select(*MATCHUP_COLUMNS)


def smoothed_matchup_diffs(
    matches: DataFrame, releases: DataFrame, fighters: DataFrame, prior_games: float = 20.0
) -> DataFrame:
    """Matchup scores with the pair rate shrunk toward even by ``prior_games``."""
    counts = outcome_counts(qualify_matches(matches, releases))
    scored = scored_pairs(scoped_pair_counts(counts), ["all_time", ERA])
    smoothed = (
        smoothed_rate("n_wins", "n_losses", prior_games)
        + centered_rate("wins_b", "losses_b")
        - centered_rate("wins_a", "losses_a")
    )
    return attach_names(scored, fighters).select(
        ERA, "chara_id", "chara_id_opp", "n_games", "matchup_diff", smoothed.alias("smoothed_diff")
    )


def join_one_to_one(left: DataFrame, right: DataFrame, on: list[str], null_safe: tuple[str, ...] = ()) -> DataFrame:
    """Inner join that fails the job if either side repeats a key.

    Each side counts its rows per key with a window and raises on a count
    above one; keys in ``null_safe`` match null to null.
    """

    def checked(df: DataFrame, side: str) -> DataFrame:
        counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*on)))
        fail = F.raise_error(F.lit(f"repeated join key on the {side} side"))
        ok = F.when(F.col("_key_rows") > 1, fail).otherwise(F.lit(True))
        return counted.where(ok).drop("_key_rows")

    lhs, rhs = checked(left, "left"), checked(right, "right")
    renamed = rhs.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in rhs.columns if c not in on])
    cond = None
    for c in on:
        part = F.col(c).eqNullSafe(F.col(f"_r_{c}")) if c in null_safe else F.col(c) == F.col(f"_r_{c}")
        cond = part if cond is None else cond & part
    return lhs.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in on])


def matchups_checked(counts: DataFrame, fighters: DataFrame) -> DataFrame:
    """Matchup rows with wins and losses matched one to one on their keys.

    Equivalent to :func:`matchups_from_counts`, but every win table is joined
    to its loss table with a cardinality check, so a repeated key (a broken
    count table) fails the run instead of silently doubling rows.
    """
    oriented = orient_counts(counts)
    scope = ["all_time", ERA]

    def scoped(keys: list[str], value: str, alias: str) -> DataFrame:
        g = oriented.groupingSets([[ERA, *keys], keys], ERA, *keys).agg(
            (F.grouping(ERA) == 1).alias("all_time"), F.sum(value).alias(alias)
        )
        g = g.where(F.col("all_time") | F.col(ERA).isNotNull())
        return g.where((F.col(alias) > 0) & F.col(keys[0]).isNotNull())

    nullable = ("all_time", ERA)
    base = join_one_to_one(
        scoped(["chara_id"], "w", "wins"), scoped(["chara_id"], "l", "losses"), [*scope, "chara_id"], nullable
    ).select(*scope, "chara_id", centered_rate("wins", "losses").alias("rate"))
    pairs = join_one_to_one(
        scoped(["chara_id", "chara_id_opp"], "w", "n_wins"),
        scoped(["chara_id", "chara_id_opp"], "l", "n_losses"),
        [*scope, "chara_id", "chara_id_opp"],
        nullable,
    ).where(F.col("chara_id_opp").isNotNull())
    own = base.select(*[F.col(c).alias(f"a_{c}") for c in scope], F.col("chara_id").alias("a_id"), F.col("rate").alias("rate_a"))
    opp = base.select(*[F.col(c).alias(f"b_{c}") for c in scope], F.col("chara_id").alias("b_id"), F.col("rate").alias("rate_b"))
    scored = (
        pairs.join(
            own,
            (F.col("all_time") == F.col("a_all_time")) & F.col(ERA).eqNullSafe(F.col(f"a_{ERA}")) & (F.col("chara_id") == F.col("a_id")),
        )
        .join(
            opp,
            (F.col("all_time") == F.col("b_all_time")) & F.col(ERA).eqNullSafe(F.col(f"b_{ERA}")) & (F.col("chara_id_opp") == F.col("b_id")),
        )
        .select(
            *scope,
            "chara_id",
            "chara_id_opp",
            (F.col("n_wins") + F.col("n_losses")).alias("n_games"),
            (centered_rate("n_wins", "n_losses") + F.col("rate_b") - F.col("rate_a")).alias("matchup_diff"),
        )
    )
    return attach_names(scored, fighters).select(*MATCHUP_COLUMNS)


def matchup_by_rank_band(matches: DataFrame, fighters: DataFrame, width: int = 6) -> DataFrame:
    """Matchup scores within bands of ``width`` rank tiers, by the larger rank of both seats.

    All decisive matches with a known rank count, of any release.
    """
    by = ["band_low"]
    band = (F.floor(top_rank("p1_rank", "p2_rank") / width) * width).cast("long")
    counts = outcome_counts(matches.withColumn("band_low", band).where("band_low IS NOT NULL"), by)
    pairs = orient_counts(counts, by).groupBy(*by, "chara_id", "chara_id_opp").agg(
        F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses")
    )
    return attach_names(scored_pairs(pairs, by), fighters).select(*by, *[c for c in MATCHUP_COLUMNS if c != ERA])
