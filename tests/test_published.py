"""Table sets that switch in one step: publishing, the page ledger and the name history, also when a run fails."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from rivalry.jobs import report
from rivalry.plans import names as N
from rivalry.plans.apply import BAD_PAGES_SCHEMA, apply_feed_pages, store_set
from rivalry.schemas import STORE_COLUMNS, STORE_SCHEMA
from rivalry.sources import feed
from rivalry.sources.versions import TableSet

PAGES = "fetch_id long, cursor long, fetched_at timestamp, status int, body string"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def fetch(number: int, cursor: int, body, status: int = 200, minute: int | None = None):
    """A made-up fetch of a feed page."""
    at = dt.datetime(2031, 1, 1, 0, number if minute is None else minute, tzinfo=dt.timezone.utc)
    return number, cursor, at, status, body if isinstance(body, str) else json.dumps(body)


def match(i: str, at: int, a: int, b: int, name_a: str | None = "ann", name_b: str | None = "bob"):
    """A made-up match record."""
    return {"battle_id": i, "battle_at": at, "winner": 1, "p1_user_id": a, "p2_user_id": b, "p1_name": name_a, "p2_name": name_b}


def store_of(spark, folder, matches: list[dict]) -> str:
    path = str(folder / "replays")
    data = [tuple({"page": m["battle_at"] + 700, **m}.get(c) for c in STORE_COLUMNS) for m in matches]
    spark.createDataFrame(data, STORE_SCHEMA).write.parquet(path)
    return path


def test_set_switches_in_one_step(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.version() == 0 and tables.read("a", "x int").count() == 0
    one, two = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2,)], "x int")
    tables.commit(replace={"a": tables.write(one, "a"), "b": tables.write(one, "b")})
    old = tables.read("a", "x int")
    tables.write(two, "a")  # written, never committed: nobody sees it
    assert rows(tables.read("a", "x int")) == [(1,)]
    tables.commit(replace={"a": tables.write(two, "a")}, append={"b": tables.write(two, "b")})
    assert rows(tables.read("a", "x int")) == [(2,)] and rows(tables.read("b", "x int")) == [(1,), (2,)]
    assert rows(old) == [(1,)] and tables.version() == 2


def test_failed_publishing_leaves_the_old_set(spark, small_dir, tmp_path, monkeypatch):
    place = str(tmp_path / "results")
    facts = rows(report.publish_results(spark, small_dir, place))
    cells = rows(report.build_report(spark, small_dir, place))
    write = TableSet.write

    def fail_late(self, df, name, *args):
        if name == "matchup_diffs":
            raise OSError("disk full")
        return write(self, df, name, *args)

    monkeypatch.setattr(TableSet, "write", fail_late)
    with pytest.raises(OSError):
        report.publish_results(spark, small_dir, place)
    assert TableSet(spark, place).version() == 1 and rows(report.build_report(spark, small_dir, place)) == cells
    monkeypatch.undo()
    assert rows(report.publish_results(spark, small_dir, place)) == facts and TableSet(spark, place).version() == 2


def test_pages_are_applied_once(spark, tmp_path):
    stored = store_of(spark, tmp_path, [match("a", 100, 1, 2)])
    store = store_set(TableSet(spark, str(tmp_path / "set")), stored)
    first = [
        fetch(1, 700, [match("a", 100, 1, 2), match("b", 200, 1, 2), {"battle_at": 5}, 7]),
        fetch(2, 1400, [match("b", 200, 1, 2), match("c", 300, 1, 2), match("c", 300, 1, 2)]),
        fetch(3, 2100, "[]"), fetch(4, 2800, "oops", 502), fetch(5, 3500, '[{"battle_id"'), fetch(6, 4200, "{}"),
        fetch(7, 4900, [match("d", 400, 1, 2)], minute=9), fetch(8, 5600, [match("d", 400, 1, 2)], minute=8),
    ]
    ledger = [
        (1, 700, "applied", 3, 1), (2, 1400, "applied", 3, 1), (3, 2100, "applied", 0, 0), (4, 2800, "status", 0, 0),
        (5, 3500, "invalid_json", 0, 0), (6, 4200, "not_array", 0, 0), (7, 4900, "applied", 1, 0), (8, 5600, "applied", 1, 1),
    ]
    pages = spark.createDataFrame(first, PAGES)
    assert rows(apply_feed_pages(store, pages)) == ledger
    matches = [("a", 800), ("b", 700), ("c", 1400), ("d", 5600)]
    assert rows(store.read("matches", STORE_SCHEMA).select("battle_id", "page")) == matches
    assert [r[0] for r in rows(store.read("bad_pages", BAD_PAGES_SCHEMA))] == [4, 5, 6]

    version = store.version()
    assert rows(apply_feed_pages(store, pages)) == ledger and store.version() == version
    more = spark.createDataFrame([*first, fetch(9, 6300, [match("a", 100, 1, 2), match("e", 500, 1, 2)])], PAGES)
    assert rows(apply_feed_pages(store, more)) == [*ledger, (9, 6300, "applied", 2, 1)]
    assert store.read("matches", STORE_SCHEMA).count() == 5


def test_bodies_with_repeated_keys_and_closing_brackets(spark):
    bodies = {1: '[{"battle_id": "a", "battle_id": "b"}]', 2: '[{"battle_id": "c"}],0]', 3: '[{"battle_id": "d"}],"x"]', 4: "[]]"}
    pages = spark.createDataFrame([fetch(i, 700, b) for i, b in bodies.items()], PAGES)
    assert {r.fetch_id: r.reason for r in feed.quarantine_bad_pages(pages).collect()} == dict.fromkeys((2, 3, 4), "invalid_json")
    assert [r.battle_id for r in feed.decode_pages(pages).collect()] == ["b"]
    with pytest.raises(Exception, match="the body of fetch 2 is not valid JSON"):
        feed.decode_pages(pages.where("fetch_id = 2"), on_invalid="fail").collect()


def test_late_matches_repair_closed_name_periods(spark, tmp_path):
    """Made-up matches arrive in any order, some as copies with other names; the history equals one built at once."""
    r = random.Random(7)
    all_matches = [
        match(f"m{i:02}", r.randrange(0, 300_000, 1000), r.randint(1, 3), r.randint(4, 6), r.choice(["ann", "Ann", None]), r.choice(["bob", "rob"]))
        for i in range(60)
    ]
    stored = store_of(spark, tmp_path, all_matches[:25])
    names = N.begin_history(TableSet(spark, str(tmp_path / "set")), stored)
    before = rows(names.read("names", N.NAMES_SCHEMA))
    late = [fetch(i, 400_000 + i, all_matches[20 + 10 * i : 30 + 10 * i]) for i in range(4)]
    late.append(fetch(9, 1, [{**all_matches[3], "p1_name": "zoe"}]))  # a copy from a smaller page than the stored one
    for i in (2, 4, 0, 3, 1):
        got = rows(N.refresh_history(names, spark.createDataFrame([late[i]], PAGES)))
        periods = {}
        for user, no, name, start, end, current, n in sorted(got, key=lambda x: (x[0], x[1])):
            periods.setdefault(user, []).append((no, start, end, current))
        for own in periods.values():
            assert [p[0] for p in own] == list(range(1, len(own) + 1))
            assert [p[2] for p in own] == [p[1] for p in own[1:]] + [None] and [p[3] for p in own] == [p[2] is None for p in own]
    version = names.version()
    assert rows(N.refresh_history(names, spark.createDataFrame(late, PAGES))) == got != before and names.version() == version

    (tmp_path / "once").mkdir()
    at_once = [{**m, "page": 1, "p1_name": "zoe"} if i == 3 else m for i, m in enumerate(all_matches)]
    once = N.begin_history(TableSet(spark, str(tmp_path / "other")), store_of(spark, tmp_path / "once", at_once))
    assert rows(once.read("names", N.NAMES_SCHEMA)) == got


def test_matches_within_a_name_period_only_add_games(spark, tmp_path, monkeypatch):
    """Made-up matches: only players whose periods may change have them made again from all their matches."""
    old = [match("a", 1000, 1, 2), match("b", 5000, 1, 2, "Ann"), match("c", 9000, 3, 4, None), match("d", 9500, 5, 6), match("e", 9000, 7, 8)]
    new = [
        match("f", 2000, 1, 2), match("g", 6000, 1, 2, "Ann"), match("h", 9900, 3, 3, None, None),  # within periods
        match("i", 9000, 5, 4), match("j", 9500, 2, 6, "bob", "rob"), match("k", 9000, 7, 9),  # before one, renamed, at its start
        match("l", 9900, None, 2), {**match("e", 9000, 10, 8), "page": 1},  # an unknown player, a copy that replaces one
    ]
    again, make = set(), N.name_periods

    def noted(seats, *args):
        again.update(r.user_id for r in seats.collect())
        return make(seats, *args)

    names = N.begin_history(TableSet(spark, str(tmp_path / "set")), store_of(spark, tmp_path, old))
    monkeypatch.setattr(N, "name_periods", noted)
    got = rows(N.refresh_history(names, spark.createDataFrame([fetch(1, 1, new)], PAGES)))
    assert again == {4, 5, 6, 7, 8, 9, 10}

    (tmp_path / "once").mkdir()
    at_once = store_of(spark, tmp_path / "once", [m for m in old if m["battle_id"] != "e"] + new)
    once = N.begin_history(TableSet(spark, str(tmp_path / "other")), at_once)
    assert rows(once.read("names", N.NAMES_SCHEMA)) == got
