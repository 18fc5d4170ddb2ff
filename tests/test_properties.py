"""Laws the matchup tables obey on the real test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivalry.operators import matchups as M
from rivalry.operators import volume as V
from rivalry.operators.qualify import qualify_matches
from rivalry.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_scores_are_antisymmetric_and_counts_symmetric(tables):
    d = {
        (r.significant_version, r.chara_id, r.chara_id_opp): (r.n_games, r.matchup_diff)
        for r in M.matchup_diffs(tables.replays(), tables.releases(), tables.fighters()).collect()
    }
    assert d
    for (scope, a, b), (n, diff) in d.items():
        n2, diff2 = d[(scope, b, a)]
        assert n == n2
        assert diff == pytest.approx(-diff2, abs=1e-9)
        if a == b:
            assert diff == 0


def test_wins_equal_losses(tables):
    rec = M.character_record(qualify_matches(tables.replays(), tables.releases()))
    tot = rec.groupBy("all_time", "significant_version").agg(F.sum("n_wins").alias("w"), F.sum("n_losses").alias("l"))
    for r in tot.collect():
        assert r.w == r.l


def test_pair_record_law(tables):
    pr = {
        (r.all_time, r.significant_version, r.chara_id, r.chara_id_opp): (r.n_wins, r.n_losses)
        for r in M.pair_record(qualify_matches(tables.replays(), tables.releases())).collect()
    }
    for (t, s, a, b), (w, lo) in pr.items():
        assert pr[(t, s, b, a)] == (lo, w)


def test_swapping_seats_changes_nothing(tables):
    m = tables.replays()
    swapped = m.select(
        *[
            F.col(c.replace("p1_", "§").replace("p2_", "p1_").replace("§", "p2_")).alias(c)
            if c.startswith(("p1_", "p2_"))
            else F.col(c)
            for c in m.columns
        ]
    ).withColumn("winner", F.when(F.col("winner") == 1, 2).when(F.col("winner") == 2, 1).otherwise(F.col("winner")))
    a = M.matchup_diffs(m, tables.releases(), tables.fighters())
    b = M.matchup_diffs(swapped, tables.releases(), tables.fighters())
    ka = {(r.significant_version, r.chara_id, r.chara_id_opp): (r.n_games, round(r.matchup_diff, 9)) for r in a.collect()}
    kb = {(r.significant_version, r.chara_id, r.chara_id_opp): (r.n_games, round(r.matchup_diff, 9)) for r in b.collect()}
    assert ka == kb


def test_repartitioning_changes_nothing(tables):
    m = tables.replays()
    a = M.matchup_diffs(m, tables.releases(), tables.fighters())
    b = M.matchup_diffs(m.repartition(7, "battle_id"), tables.releases(), tables.fighters())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weekly_counts_sum_to_rows(tables):
    m = tables.replays()
    total = V.weekly_volume(m).agg(F.sum("n_games")).first()[0]
    assert total == m.count()


def test_flagship_plan_prunes_pushes_and_stays_in_the_jvm(tables, capsys):
    df = M.matchup_diffs(tables.replays(), tables.releases(), tables.fighters())
    df.explain("formatted")
    plan = capsys.readouterr().out
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "replays.parquet" in block]
    assert len(scans) == 1
    scan = scans[0]
    assert "In(winner, [1,2])" in scan
    read = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert read.count(":") == 7  # "ReadSchema:" plus six columns
    assert "EvalPython" not in plan
