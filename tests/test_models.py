"""Models and approximate summaries checked against exact or brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.operators import approx as Ap
from rivalry.operators import insights as In
from rivalry.operators import matchups as M
from rivalry.operators import models as Mo
from rivalry.operators.volume import seats
from rivalry.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_strength_fit_reaches_zero_gradient():
    rng = np.random.default_rng(1)
    true = np.array([0.5, 0.0, -0.3, 0.8])
    wins = np.zeros((4, 4))
    for a in range(4):
        for b in range(4):
            if a != b:
                wins[a, b] = rng.binomial(200, 1 / (1 + np.exp(true[b] - true[a])))
    s = Mo.fit_strengths(wins)
    games = wins + wins.T
    p = 1 / (1 + np.exp(s[None, :] - s[:, None]))
    assert np.linalg.norm(wins.sum(1) - (games * p).sum(1)) < 1e-8
    assert abs(s.sum()) < 1e-9
    assert np.corrcoef(s, true)[0, 1] > 0.9


def test_trim_drops_unbeaten_repeatedly():
    # 0 beats everyone; once 0 is gone, 1 only has wins left.
    wins = np.array([[0, 3, 3, 3], [0, 0, 2, 2], [0, 0, 0, 1], [0, 0, 1, 0]], dtype=float)
    assert list(Mo._trim_unbeaten(wins)) == [2, 3]


def test_strength_fit_on_tables(tables):
    df = Mo.character_strength_fit(tables.replays(), tables.releases(), tables.fighters())
    sums = df.groupBy("significant_version").agg(F.sum("strength").alias("s")).collect()
    assert sums and all(abs(r.s) < 1e-6 for r in sums)


def test_bootstrap_interval_brackets_estimate(tables):
    df = Mo.matchup_bootstrap_interval(tables.replays(), tables.releases(), tables.fighters(), replicates=60)
    rows = df.where((F.col("n_games") >= 4) & F.col("low").isNotNull()).collect()
    assert rows
    inside = sum(r.low - 1e-9 <= r.matchup_diff <= r.high + 1e-9 for r in rows)
    assert inside / len(rows) > 0.8


def test_win_model_beats_majority_on_held_out_matches(spark, tables):
    pred = Mo.win_probability_model(tables.replays())
    acc = pred.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    majority = pred.agg(F.avg((F.col("winner") == 1).cast("double"))).first()[0]
    assert acc > max(majority, 1 - majority)


def test_style_clusters_cover_named_characters(tables):
    diffs = M.matchup_diffs(tables.replays(), tables.releases(), tables.fighters())
    names = [r.chara_name for r in tables.fighters().collect()]
    out = Mo.character_style_clusters(diffs, names, k=3)
    assert out.count() == diffs.where(F.col("significant_version").isNull()).select("chara_name").distinct().count()


def test_approx_players_within_bounds(tables):
    m = tables.replays()
    exact = (
        seats(m, "user_id", extra=[F.col("battle_at")])
        .where(F.col("user_id").isNotNull())
        .groupBy(F.year(F.from_unixtime("battle_at")).alias("y"), F.weekofyear(F.from_unixtime("battle_at")).alias("w"))
        .agg(F.countDistinct("user_id").alias("n"))
    )
    got = {(r.year, r.week): r.n_players for r in Ap.approx_weekly_players(m).collect()}
    for r in exact.collect():
        assert abs(got[(r.y, r.w)] - r.n) <= 0.1 * r.n


def test_quantiles_are_observed_values(tables):
    m = tables.replays()
    q = Ap.approx_rating_quantiles(m)
    observed = {r[0] for r in seats(m, "rating_before").select("rating_before").distinct().collect()}
    assert all(r.value in observed for r in q.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_players_exact(spark, request, folder):
    m = Tables(spark, request.getfixturevalue(folder)).replays()
    s = seats(m, "user_id").where(F.col("user_id").isNotNull())
    n = s.count()
    exact = {r.user_id: r.c for r in s.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    got = {r.user_id: r.n_seats for r in Ap.approx_heavy_players(m).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and got[u] >= exact[u] for u in got)


def test_heavy_players_with_overflowing_sketch(spark):
    # Made-up seats: user 7 holds a third of all seats, users 8 and 9 a few
    # percent each, and thousands of light users overflow a 64-player sketch
    # in every one of 24 partitions, so estimates carry real overcount.
    n_rows = 60_000
    base = spark.range(0, n_rows, numPartitions=24)
    heavy = (
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .when(F.col("id") % 25 == 1, F.lit(8))
        .when((F.col("id") % 40 == 2) & (F.col("id") > n_rows // 2), F.lit(9))
        .otherwise(F.pmod(F.xxhash64("id"), F.lit(5000)) + 100)
    )
    m = base.select(
        heavy.alias("p1_user_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000)) + 100)
        .cast("long").alias("p2_user_id"),
    )
    s = seats(m, "user_id").where(F.col("user_id").isNotNull())
    n = s.count()
    exact = {r.user_id: r.c for r in s.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    tracked, share = 64, 0.12
    eps = Ap.SKETCH_ERROR / tracked
    got = {r.user_id: r.n_seats for r in Ap.approx_heavy_players(m, share=share, tracked=tracked, fanin=4).collect()}
    assert 7 in got
    assert {u for u, c in exact.items() if c >= share * n} <= set(got)
    assert all(exact[u] <= got[u] <= exact[u] + eps * n for u in got)
    assert all(exact[u] >= (share - eps) * n for u in got)


def test_heavy_players_rejects_too_small_sketch(tables):
    with pytest.raises(ValueError):
        Ap.approx_heavy_players(tables.replays(), share=0.01, tracked=500)


def test_sample_preview_scales_counts(tables):
    full = In.sampled_matchup_preview(tables.replays(), tables.releases(), tables.fighters(), fraction=1.0)
    ref = M.matchup_global(tables.replays(), tables.releases(), tables.fighters())
    assert full.count() == ref.count()


def test_strengths_that_did_not_converge_raise():
    wins = np.array([[0, 9, 4], [2, 0, 7], [5, 1, 0]], float)
    assert abs(Mo.fit_strengths(wins).sum()) < 1e-9
    with pytest.raises(ValueError, match="converge"):
        Mo.fit_strengths(wins, max_iter=1)
