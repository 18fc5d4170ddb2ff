"""Model-based views of character strength, uncertainty and similarity.

Match rows are reduced by Spark to per-scope count tables first; the models
then work on those tables, whose size is bounded by the character dimension
(a few thousand rows per scope), not by the number of matches:

* strength fit: a Bradley-Terry maximum-likelihood fit per scope, one
  grouped pandas task per scope over its pair counts;
* bootstrap intervals: a Poisson bootstrap on the outcome counts (the sum
  of ``n`` independent Poisson(1) match weights is Poisson(``n``)), so
  replicates never touch match rows;
* style clusters: k-means over matchup profiles with Spark ML;
* win probability: logistic regression with Spark ML over the matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivalry.operators import matchups as M
from rivalry.operators.qualify import qualify_matches
from rivalry.session import materialize

ERA = M.ERA
GRADIENT_TOLERANCE = 1e-8
REPLICATES = 200


def _ship_by_value() -> None:
    """Pickle this module's functions by value for executor Python workers.

    The grouped pandas function and the pandas UDF below only use numpy and
    pandas, so executors need not have this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --- Bradley-Terry strengths -------------------------------------------------

def _trim_unbeaten(wins: np.ndarray) -> np.ndarray:
    """Indices left after repeatedly removing players with only wins or only losses."""
    keep = np.arange(wins.shape[0])
    while keep.size:
        sub = wins[np.ix_(keep, keep)]
        w, lo = sub.sum(axis=1), sub.sum(axis=0)
        ok = (w > 0) & (lo > 0)
        if ok.all():
            break
        keep = keep[ok]
    return keep


def fit_strengths(wins: np.ndarray, tol: float = GRADIENT_TOLERANCE, max_iter: int = 200) -> np.ndarray:
    """Maximum-likelihood Bradley-Terry strengths summing to zero (Newton's method).

    Raises ``ValueError`` if the gradient is not below ``tol``, or below the
    rounding error of that many games, after ``max_iter`` steps.
    ``wins[a, b]`` counts a's wins over b.  Model: P(a beats b) = 1/(1+exp(s_b - s_a)).
    """
    k = wins.shape[0]
    s = np.zeros(k)
    games = wins + wins.T
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(s[None, :] - s[:, None]))
        grad = wins.sum(axis=1) - (games * p).sum(axis=1)
        if np.linalg.norm(grad) < max(tol, 4 * np.finfo(float).eps * games.sum()):
            return s
        v = games * p * (1.0 - p)
        hess = v - np.diag(v.sum(axis=1))
        # The likelihood is flat along the all-ones direction; pinning the sum
        # to zero makes the Newton system regular.
        step = np.linalg.lstsq(hess - np.ones((k, k)), -grad, rcond=None)[0]
        s = s + step / max(1.0, np.abs(step).max())  # a longer step can overshoot
        s = s - s.mean()
    raise ValueError(f"strengths did not converge in {max_iter} steps")


def _strength_group(pdf: pd.DataFrame) -> pd.DataFrame:
    scope = pdf[ERA].iloc[0]
    ids = np.union1d(pdf["a"].to_numpy(), pdf["b"].to_numpy())
    index = {c: i for i, c in enumerate(ids)}
    wins = np.zeros((ids.size, ids.size))
    for a, b, n in zip(pdf["a"], pdf["b"], pdf["n"]):
        wins[index[a], index[b]] += n
    games_all = (wins + wins.T).sum(axis=1)
    keep = _trim_unbeaten(wins)
    if keep.size == 0:
        return pd.DataFrame({ERA: [], "chara_id": [], "strength": [], "n_games": []})
    s = fit_strengths(wins[np.ix_(keep, keep)])
    return pd.DataFrame(
        {
            ERA: [scope] * keep.size,
            "chara_id": ids[keep].astype("int32"),
            "strength": s,
            "n_games": games_all[keep].astype("int64"),
        }
    )


def character_strength_fit(matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> DataFrame:
    """One Bradley-Terry strength per named character and scope (all time and each era)."""
    _ship_by_value()
    counts = M.outcome_counts(qualify_matches(matches, releases))
    named = fighters.select("chara_id").distinct()
    win = F.when(F.col("winner") == 1, F.col("p1_chara_id")).otherwise(F.col("p2_chara_id"))
    lose = F.when(F.col("winner") == 1, F.col("p2_chara_id")).otherwise(F.col("p1_chara_id"))
    decided = counts.select(ERA, win.alias("a"), lose.alias("b"), "n")
    decided = (
        decided.where(F.col("a") != F.col("b"))
        .join(named.withColumnRenamed("chara_id", "a"), "a", "left_semi")
        .join(named.withColumnRenamed("chara_id", "b"), "b", "left_semi")
    )
    scoped = decided.groupingSets([[ERA, "a", "b"], ["a", "b"]], ERA, "a", "b").agg(
        F.sum("n").alias("n"), (F.grouping(ERA) == 1).alias("all_time")
    )
    scoped = scoped.where(F.col("all_time") | F.col(ERA).isNotNull()).withColumn(
        "_scope", F.coalesce(F.col(ERA), F.lit("__all__"))
    )
    schema = T.StructType(
        [
            T.StructField(ERA, T.StringType()),
            T.StructField("chara_id", T.IntegerType()),
            T.StructField("strength", T.DoubleType()),
            T.StructField("n_games", T.LongType()),
        ]
    )
    fitted = scoped.select(ERA, "a", "b", "n", "_scope").groupBy("_scope").applyInPandas(
        lambda pdf: _strength_group(pdf.drop(columns=["_scope"])), schema
    )
    names = fighters.select("chara_id", "chara_name")
    return fitted.join(names, "chara_id", "inner").select(ERA, "chara_name", "strength", "n_games")


# --- Poisson bootstrap of matchup scores -------------------------------------

def _poisson_draws(replicates: int):
    """One exact Poisson draw per replicate; the seed is the row's own, so recomputed tasks redraw the same values."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def draws(mean: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(abs(s)).poisson(m, replicates) for m, s in zip(mean, seed)])

    return draws


def matchup_bootstrap_interval(
    matches: DataFrame,
    releases: DataFrame,
    fighters: DataFrame,
    replicates: int = REPLICATES,
    level: float = 0.95,
    seed: int = 11,
) -> DataFrame:
    """Percentile bootstrap interval of every matchup score, all time and per era.

    Each replicate resamples matches with Poisson(1) weights, applied to the
    outcome count table as Poisson(count) draws; every replicate then runs the
    same scoring as the point estimate.
    """
    _ship_by_value()
    # The count table is bounded by eras x characters^2 whatever the store
    # size and is read by several branches below: write it once instead of
    # re-deriving it from the match scan per branch.
    counts = materialize(M.outcome_counts(qualify_matches(matches, releases)))
    own_seed = F.xxhash64(F.lit(seed), ERA, "p1_chara_id", "p2_chara_id", "winner")
    draws = counts.withColumn("_draws", _poisson_draws(replicates)("n", own_seed)).drop("n")
    reps = draws.select("*", F.posexplode("_draws").alias("replicate", "n")).drop("_draws").where(F.col("n") > 0)
    oriented = M.orient_counts(reps, by=[ERA, "replicate"])
    keys = ["replicate", ERA, "chara_id", "chara_id_opp"]
    pairs = oriented.groupingSets([keys, ["replicate", "chara_id", "chara_id_opp"]], *keys).agg(
        F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses"), (F.grouping(ERA) == 1).alias("all_time")
    ).where(F.col("all_time") | F.col(ERA).isNotNull())
    scored = M.scored_pairs(pairs, ["replicate", "all_time", ERA])
    alpha = (1.0 - level) / 2.0
    spread = scored.groupBy("all_time", ERA, "chara_id", "chara_id_opp").agg(
        F.percentile("matchup_diff", alpha).alias("low"),
        F.percentile("matchup_diff", 1.0 - alpha).alias("high"),
        F.count(F.lit(1)).alias("n_replicates"),
    )
    point = M.scored_pairs(M.scoped_pair_counts(counts), ["all_time", ERA]).select(
        "all_time", ERA, "chara_id", "chara_id_opp", "n_games", "matchup_diff"
    )
    joined = point.join(
        spread.withColumnRenamed(ERA, "_era"),
        (point["all_time"] == spread["all_time"])
        & point[ERA].eqNullSafe(F.col("_era"))
        & (point["chara_id"] == spread["chara_id"])
        & (point["chara_id_opp"] == spread["chara_id_opp"]),
        "left",
    ).select(point[ERA], point["chara_id"], point["chara_id_opp"], "n_games", "matchup_diff", "low", "high", "n_replicates")
    return M.attach_names(joined, fighters).select(
        ERA, "chara_name", "chara_name_opp", "n_games", "matchup_diff", "low", "high", "n_replicates"
    )


# --- Style clusters ------------------------------------------------------------

def character_style_clusters(diffs: DataFrame, names: list[str], k: int = 4, seed: int = 5) -> DataFrame:
    """Group characters by their all-time matchup profile (score against every other name).

    ``names`` is the profile axis (the character dimension); a missing
    matchup counts as 0.  Returns ``chara_name, cluster, n_opponents``.
    """
    all_time = diffs.where(F.col(ERA).isNull())
    wide = all_time.groupBy("chara_name").pivot("chara_name_opp", names).agg(F.first("matchup_diff"))
    wide = wide.fillna(0.0, subset=names)
    counts = all_time.groupBy("chara_name").agg(F.count(F.lit(1)).alias("n_opponents"))
    vec = materialize(VectorAssembler(inputCols=names, outputCol="profile").transform(wide))
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(vec)
    return (
        model.transform(vec)
        .select("chara_name", F.col("cluster").cast("int").alias("cluster"))
        .join(counts, "chara_name", "inner")
    )


# --- Win probability -------------------------------------------------------------

def win_training_rows(matches: DataFrame, ranked_type: int = 2) -> DataFrame:
    """Decisive ranked matches with complete features; label 1 when seat 1 wins."""
    cols = ["p1_chara_id", "p2_chara_id", "p1_rank", "p2_rank", "p1_rating_before", "p2_rating_before"]
    m = matches.where((F.col("battle_type") == ranked_type) & F.col("winner").isin(1, 2))
    for c in cols:
        m = m.where(F.col(c).isNotNull())
    return m.select(
        "battle_id",
        "winner",
        *[F.col(c).cast("double").alias(c) for c in cols],
        (F.col("p1_rank") - F.col("p2_rank")).cast("double").alias("rank_gap"),
        (F.col("p1_rating_before") - F.col("p2_rating_before")).cast("double").alias("rating_gap"),
        (F.col("winner") == 1).cast("double").alias("label"),
        # Deterministic split by match id: about one match in five is held out.
        (F.pmod(F.xxhash64("battle_id"), F.lit(5)) == 0).alias("held_out"),
    )


def win_probability_model(matches: DataFrame, ranked_type: int = 2) -> DataFrame:
    """Logistic regression of the winning seat; returns predictions on held-out matches.

    Columns: ``battle_id, winner, p_seat1, predicted_winner, correct``.
    """
    rows = win_training_rows(matches, ranked_type)
    enc = OneHotEncoder(
        inputCols=["p1_chara_id", "p2_chara_id"], outputCols=["p1_chara_vec", "p2_chara_vec"], handleInvalid="keep"
    )
    asm = VectorAssembler(
        inputCols=["p1_chara_vec", "p2_chara_vec", "p1_rank", "p2_rank", "rank_gap", "rating_gap"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = materialize(rows.where(~F.col("held_out")))
    model = Pipeline(stages=[enc, asm, lr]).fit(train)
    scored = model.transform(rows.where(F.col("held_out")))
    prob = vector_to_array(F.col("probability"))[1]
    predicted = F.when(F.col("prediction") == 1.0, F.lit(1)).otherwise(F.lit(2))
    return scored.select(
        "battle_id",
        "winner",
        prob.alias("p_seat1"),
        predicted.alias("predicted_winner"),
        (predicted == F.col("winner")).alias("correct"),
    )
