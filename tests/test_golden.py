"""A hand-built 18-match store whose matchup scores are worked out by hand.

Characters 0, 1 and 2 are named A, B and C; id 9 has no name.  Every input
row is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivalry.operators import matchups as M
from rivalry.operators import volume as V
from rivalry.operators.dims import assign_eras
from rivalry.operators.qualify import qualify_matches
from rivalry.schemas import FIGHTERS_SCHEMA, RELEASES_SCHEMA, STORE_COLUMNS, STORE_SCHEMA

# (copies, version, p1, p2, winner, p1_rank, p2_rank)
GOLDEN_MATCHES = [
    (3, 100, 0, 1, 1, 5, 5),
    (1, 101, 1, 0, 1, 5, 0),
    (1, 100, 0, 2, 1, 5, None),
    (1, 100, 0, 2, 2, 5, 5),
    (2, 100, 1, 2, 2, 5, 5),
    (1, 100, 0, 0, 1, 5, 5),
    (1, 100, 0, 1, 3, 5, 5),
    (1, 200, 0, 1, 1, 6, 6),
    (1, 200, 0, 1, 2, 6, 6),
    (2, 200, 0, 9, 1, 6, 6),
    (1, 200, 0, 1, 1, 5, 5),
    (1, 999, 0, 1, 1, 9, 9),
    (1, 100, 0, 1, 1, None, None),
    (1, 90, 1, 2, 1, 5, 5),
]

GOLDEN_RELEASES = [
    (90, "0.90", dt.date(2024, 1, 1), False, 5, ""),
    (100, "1.00", dt.date(2024, 2, 1), True, 5, "notes"),
    (101, "1.01", dt.date(2024, 3, 1), False, 5, ""),
    (200, "2.00", dt.date(2024, 4, 1), True, 6, "notes"),
]

# (scope, a, b, n_games, matchup_diff); reverses are derived below.
EXPECTED = [
    (None, "A", "A", 2, 0.0),
    (None, "A", "B", 6, -16.666667),
    (None, "A", "C", 2, -6.666667),
    (None, "B", "C", 3, 10.0),
    ("100", "A", "A", 2, 0.0),
    ("100", "A", "B", 4, -20.833333),
    ("100", "A", "C", 2, 12.5),
    ("200", "A", "B", 2, -25.0),
]


def golden_matches(spark):
    rows, i = [], 0
    for copies, version, p1, p2, winner, r1, r2 in GOLDEN_MATCHES:
        for _ in range(copies):
            i += 1
            row = {c: None for c in STORE_COLUMNS}
            row.update(
                battle_at=1_710_000_000 + i, battle_id=f"m{i}", game_version=version, winner=winner,
                p1_chara_id=p1, p2_chara_id=p2, p1_rank=r1, p2_rank=r2, page=1_710_000_700,
            )
            rows.append(tuple(row[c] for c in STORE_COLUMNS))
    return spark.createDataFrame(rows, STORE_SCHEMA)


def golden_releases(spark):
    return spark.createDataFrame(GOLDEN_RELEASES, RELEASES_SCHEMA)


def golden_fighters(spark):
    return spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], FIGHTERS_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    return golden_matches(spark), golden_releases(spark), golden_fighters(spark)


def expected_rows():
    out = {}
    for scope, a, b, n, d in EXPECTED:
        out[(scope, a, b)] = (n, d)
        if a != b:
            out[(scope, b, a)] = (n, -d)
    return out


def test_store_has_18_matches(golden):
    assert golden[0].count() == 18


def test_eras_forward_fill_by_date(golden):
    eras = {r.game_version: r.significant_version for r in assign_eras(golden[1]).collect()}
    assert eras == {90: None, 100: "100", 101: "100", 200: "200"}


def test_era_volume(golden):
    m, rel, _ = golden
    got = {r.significant_version: r.n_games_for_version for r in V.era_volume(qualify_matches(m, rel)).collect()}
    assert got == {"100": 10, "200": 4, None: 1}


def _check(df):
    got = {(r.significant_version, r.chara_name, r.chara_name_opp): (r.n_games, r.matchup_diff) for r in df.collect()}
    exp = expected_rows()
    assert set(got) == set(exp)
    for k, (n, d) in exp.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(d, abs=1e-6)


def test_matchup_diffs_golden(golden):
    df = M.matchup_diffs(*golden)
    assert df.count() == 14
    _check(df)


def test_checked_plan_matches_window_plan(golden):
    m, rel, f = golden
    counts = M.outcome_counts(qualify_matches(m, rel))
    _check(M.matchups_checked(counts, f))


def test_global_and_by_era_make_up_the_flagship(golden):
    m, rel, f = golden
    g = M.matchup_global(m, rel, f).withColumn("significant_version", F.lit(None).cast("string"))
    e = M.matchup_by_era(m, rel, f)
    _check(g.unionByName(e))


def test_one_to_one_join_fails_on_repeated_key(spark):
    left = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "k int, a int")
    right = spark.createDataFrame([(1, 5), (2, 6)], "k int, b int")
    with pytest.raises(Exception, match="repeated join key on the left side"):
        M.join_one_to_one(left, right, ["k"]).collect()
    with pytest.raises(Exception, match="repeated join key on the right side"):
        M.join_one_to_one(right, left, ["k"]).collect()
    ok = M.join_one_to_one(right, right.withColumnRenamed("b", "c"), ["k"])
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 5, 5), (2, 6, 6)]


def test_append_batches_keeps_duplicates(spark):
    from rivalry.sources.store import append_batches

    a = spark.createDataFrame([(1, "x")], "page long, battle_id string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "battle_id string, page long")
    assert sorted(tuple(r) for r in append_batches(a, b, a).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]


def test_nightly_run_side_tables(spark, small_dir, tmp_path):
    from rivalry.operators.qualify import qualify_matches as qualify
    from rivalry.plans import aggregate as A
    from rivalry.sources.tables import Tables

    t = Tables(spark, small_dir)
    out = str(tmp_path / "nightly")
    table = A.aggregate_run(spark, t.path("replays"), t.path("releases"), t.path("fighters"), out)
    paths = A.outputs_under(out)
    weekly = spark.read.parquet(paths.weekly_volume)
    era = spark.read.parquet(paths.era_volume)
    expected_weekly = V.weekly_volume(t.replays())
    expected_era = V.era_volume(qualify(t.replays(), t.releases()))
    assert weekly.exceptAll(expected_weekly).count() == 0 and expected_weekly.exceptAll(weekly).count() == 0
    assert era.exceptAll(expected_era).count() == 0 and expected_era.exceptAll(era).count() == 0
    flagship = M.matchup_diffs(t.replays(), t.releases(), t.fighters())
    first = sorted((tuple(r) for r in table.collect()), key=repr)
    assert len(first) == flagship.count()
    again = A.aggregate_run(spark, t.path("replays"), t.path("releases"), t.path("fighters"), out)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == first
