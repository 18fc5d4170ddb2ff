"""Bucketed ordered scans against brute-force Python on small made-up histories."""

from __future__ import annotations

import random

import pytest

from rivalry.operators import players as P
from rivalry.operators.sequence import add_bucket, with_previous, with_running_count
from rivalry.schemas import STORE_COLUMNS, STORE_SCHEMA

DAY = 86400


def _history(seed: int = 3, n: int = 400):
    """Made-up matches: one very busy player (1) against a few others, across day boundaries."""
    rnd = random.Random(seed)
    rows, t = [], 1_711_000_000
    for i in range(n):
        t += rnd.choice([60, 300, 1700, 1800, 1801, 4000, DAY - 30, 40])
        other = rnd.choice([2, 3, 4])
        seat1 = rnd.random() < 0.5
        row = {c: None for c in STORE_COLUMNS}
        row.update(
            battle_at=t, battle_id=f"b{i:04d}", winner=rnd.choice([1, 2, 1, 2, 3]), page=t + 100,
            p1_user_id=1 if seat1 else other, p2_user_id=other if seat1 else 1,
            p1_name=rnd.choice(["ann", "Ann", None]) if seat1 else "x", p2_name="x" if seat1 else rnd.choice(["ann", "Ann", None]),
            p1_rating_before=rnd.randint(1000, 1010), p1_rating_change=rnd.choice([-1, 0, 1, None]),
            p2_rating_before=rnd.randint(1000, 1010), p2_rating_change=rnd.choice([-1, 0, 1]),
            p1_chara_id=rnd.randint(0, 3), p2_chara_id=rnd.randint(0, 3),
        )
        rows.append(tuple(row[c] for c in STORE_COLUMNS))
    # A refetched copy on a later page must not count twice.
    rows.append(rows[10][:-1] + (rows[10][-1] + 700,))
    return rows


def _appearances(rows):
    idx = {c: i for i, c in enumerate(STORE_COLUMNS)}
    first = {}
    for r in rows:
        b = r[idx["battle_id"]]
        if b not in first or r[idx["page"]] < first[b][idx["page"]]:
            first[b] = r
    out = {}
    for r in first.values():
        for seat in (1, 2):
            u = r[idx[f"p{seat}_user_id"]]
            out.setdefault(u, []).append(
                (r[idx["battle_at"]], r[idx["battle_id"]], r[idx["winner"]] == seat, r[idx[f"p{seat}_name"]],
                 r[idx[f"p{seat}_rating_before"]], r[idx[f"p{seat}_rating_change"]])
            )
    return {u: sorted(v) for u, v in out.items()}


@pytest.mark.parametrize("bucket", [60, 3600, DAY])
def test_sessions_match_brute_force(spark, bucket):
    rows = _history()
    got = sorted(
        (r.user_id, r.start_at, r.end_at, r.n_games)
        for r in P.player_sessions(spark.createDataFrame(rows, STORE_SCHEMA), bucket_seconds=bucket).collect()
    )
    exp = []
    for u, apps in _appearances(rows).items():
        start = prev = None
        n = 0
        for t, *_ in apps:
            if prev is not None and t - prev > 1800:
                exp.append((u, start, prev, n))
                start, n = None, 0
            start = t if start is None else start
            n += 1
            prev = t
        exp.append((u, start, prev, n))
    assert got == sorted(exp)


@pytest.mark.parametrize("bucket", [60, DAY])
def test_streaks_match_brute_force(spark, bucket):
    rows = _history(seed=9)
    df = spark.createDataFrame(rows, STORE_SCHEMA)
    got = {r.user_id: (r.streak, r.start_at, r.end_at) for r in P.longest_win_streak(df, bucket_seconds=bucket).collect()}
    for u, apps in _appearances(rows).items():
        best, run = (0, None, None), []
        for t, _, won, *_ in apps + [(None, None, False, None, None, None)]:
            if won:
                run.append(t)
            else:
                if len(run) > best[0]:
                    best = (len(run), run[0], run[-1])
                run = []
        assert got[u] == best


def test_rating_carry_over_matches_brute_force(spark):
    rows = _history(seed=4)
    got = sorted(
        (r.user_id, r.battle_id, r.previous_battle_id, r.gap)
        for r in P.rating_consistency_check(spark.createDataFrame(rows, STORE_SCHEMA)).collect()
    )
    exp = []
    for u, apps in _appearances(rows).items():
        for prev, cur in zip(apps, apps[1:]):
            if prev[5] is None or prev[4] is None or cur[4] is None:
                continue
            expected = prev[4] + prev[5]
            if expected != cur[4]:
                exp.append((u, cur[1], prev[1], cur[4] - expected))
    assert got == sorted(exp)


def test_name_periods_match_brute_force(spark):
    rows = _history(seed=5)
    got = sorted(
        (r.user_id, r.valid_from, r.valid_to, r.name, r.n_games)
        for r in P.player_name_history(spark.createDataFrame(rows, STORE_SCHEMA)).collect()
    )
    exp = []
    for u, apps in _appearances(rows).items():
        periods = []
        for t, _, _, name, *_ in apps:
            if periods and periods[-1][2] == name:
                periods[-1][1] += 1
            else:
                periods.append([t, 1, name])
        for i, (start, n, name) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            exp.append((u, start, nxt, name, n))
    assert got == sorted(exp)


def test_previous_and_running_count_cross_buckets(spark):
    df = spark.createDataFrame(
        [("k", t, t % 3 == 0) for t in [5, 10, DAY + 1, 3 * DAY + 7, 3 * DAY + 9]], "key string, t long, f boolean"
    )
    b = add_bucket(df, "t")
    p = with_previous(b, ["key"], ["t"], ["t"])
    c = with_running_count(p, ["key"], ["t"], "f", "n")
    got = [(r.t, r.prev_t, r.n) for r in c.orderBy("t").collect()]
    assert got == [(5, None, 0), (10, 5, 0), (DAY + 1, 10, 0), (3 * DAY + 7, DAY + 1, 0), (3 * DAY + 9, 3 * DAY + 7, 1)]
