"""Scalar expressions, readers and cursor helpers on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from rivalry.functions.time import iso_weekday, utc_hour, year_week
from rivalry.operators.dims import assign_eras, list_eras
from rivalry.operators.volume import character_winrate_by_region, daily_active_players
from rivalry.schemas import RELEASES_SCHEMA, STORE_SCHEMA
from rivalry.sources import feed
from rivalry.sources.tables import read_releases, scan_matches


def _epoch(y, m, d, h=0):
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp())


def test_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(_epoch(2024, 12, 30),), (_epoch(2027, 1, 1),)], "t long")
    got = [tuple(r) for r in df.select(*year_week("t")).collect()]
    assert got == [(2024, 1), (2027, 53)]


def test_weekday_and_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(_epoch(2024, 3, 31, 23),)], "t long")  # a Sunday, 23:00 UTC
        assert tuple(df.select(iso_weekday("t"), utc_hour("t")).first()) == (7, 23)
        assert tuple(df.select(*year_week("t")).first()) == (2024, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_eras_follow_release_date_not_id(spark):
    rows = [
        (100, "1", dt.date(2024, 1, 2), True, 5, ""),
        (101, "1", dt.date(2024, 1, 3), False, 5, ""),
        (200, "2", dt.date(2024, 1, 4), True, 5, ""),
        (150, "x", dt.date(2024, 1, 5), False, 5, ""),
        (90, "0", dt.date(2024, 1, 1), False, 5, ""),
    ]
    eras = {r.game_version: r.significant_version for r in assign_eras(spark.createDataFrame(rows, RELEASES_SCHEMA)).collect()}
    assert eras == {100: "100", 101: "100", 200: "200", 150: "200", 90: None}
    listed = [(r.significant_version, r.version_name) for r in list_eras(spark.createDataFrame(rows, RELEASES_SCHEMA)).collect()]
    assert listed == [("100", "1"), ("200", "2")]


def test_eras_of_releases_that_share_a_date(spark):
    day = dt.date(2031, 5, 4)
    rows = [
        (100, "a", dt.date(2031, 1, 1), True, 5, ""), (150, "b", day, False, 5, ""), (200, "c", day, True, 5, ""),
        (180, "d", day, True, 5, ""), (210, "e", None, False, 5, ""), (220, "f", dt.date(2031, 9, 1), None, 5, ""),
    ]
    eras = {r.game_version: r.significant_version for r in assign_eras(spark.createDataFrame(rows, RELEASES_SCHEMA)).collect()}
    assert eras == {100: "100", 150: "200", 200: "200", 180: "200", 210: None, 220: "200"}


def test_page_bodies_are_one_json_value(spark):
    bodies = {1: '[{"battle_id": "a"}]', 2: '[{"battle_id": "b"}] more', 3: "", 4: "null", 5: None, 6: "[],[]", 7: "[]", 8: '[{"battle_id"', 9: " [ ]\n"}
    pages = spark.createDataFrame([(i, 700, None, 200, b) for i, b in bodies.items()], "fetch_id long, cursor long, fetched_at timestamp, status int, body string")
    reasons = {r.fetch_id: r.reason for r in feed.quarantine_bad_pages(pages).collect()}
    assert reasons == {2: "invalid_json", 3: "invalid_json", 4: "not_array", 5: "invalid_json", 6: "invalid_json", 8: "invalid_json"}
    assert [r.fetch_id for r in feed.decode_pages(pages).collect()] == [1]
    assert [r.fetch_id for r in feed.page_records(pages).collect()] == [1]


def test_days_without_player_ids_stay(spark):
    rows = [(0, 1, 2), (90_000, None, None), (180_000, 1, 3), (180_001, 1, None)]
    matches = spark.createDataFrame([(*r, 1, 1) for r in rows], "battle_at long, p1_user_id long, p2_user_id long, p1_chara_id int, p2_chara_id int")
    got = sorted((r.n_players, r.n_new) for r in daily_active_players(matches).collect())
    assert got == [(0, 0), (2, 1), (2, 2)]


def test_csv_releases_with_padding_and_quoted_blanks(spark, tmp_path):
    path = tmp_path / "releases.csv"
    path.write_text(
        "game_version,version_name,release_date,significant_balance_update,significant_rank,patch_notes\n"
        '71,"9.1 ",2031-05-04,false, 12 ,""\n'
        '72, 9.2,2031-06-08, true,12,"https://example.invalid/notes"\n'
    )
    rows = read_releases(spark, str(path)).orderBy("game_version").collect()
    assert rows[0].significant_rank == 12 and rows[0].patch_notes is None
    assert [r.version_name for r in rows] == ["9.1 ", " 9.2"] and rows[1].significant_balance_update
    assert rows[1].patch_notes == "https://example.invalid/notes"


def test_csv_releases_reject_bad_values(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text(
        "game_version,version_name,release_date,significant_balance_update,significant_rank,patch_notes\n"
        "71,9.1,2031-05-04,true,twenty,x\n"
    )
    with pytest.raises(Exception):
        read_releases(spark, str(path)).collect()


def test_store_scan_widens_integer_columns(spark, tmp_path):
    narrow = spark.createDataFrame([(1, "a", 700)], "battle_at long, battle_id string, page int")
    wide = spark.createDataFrame([(2, "b", 1400)], "battle_at long, battle_id string, page long")
    narrow.write.parquet(str(tmp_path / "store" / "part=1"))
    wide.write.parquet(str(tmp_path / "store" / "part=2"))
    df = scan_matches(spark, str(tmp_path / "store" / "part=*"))
    assert dict(df.dtypes)["page"] == "bigint"
    assert sorted(r.page for r in df.collect()) == [700, 1400]


# Made-up feed bodies: a good page, an empty page, a non-array, a cut-off body and an error page.
PAGES = [
    (1, 700, 200, '[{"battle_id": "x", "battle_at": 650, "winner": 1, "extra": 5}, {"battle_id": "y", "Winner": 2}, 7]'),
    (2, 1400, 200, "[]"),
    (3, 2100, 200, '{"error": "rate limited"}'),
    (4, 2800, 200, '[{"battle_id": "z"'),
    (5, 3500, 502, "<html>bad gateway</html>"),
]


@pytest.fixture()
def pages(spark):
    rows = [(f, c, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), s, b) for f, c, s, b in PAGES]
    return spark.createDataFrame(rows, "fetch_id long, cursor long, fetched_at timestamp, status int, body string")


def test_decode_records(pages):
    rows = {r.battle_id: r for r in feed.decode_pages(pages).collect()}
    assert set(rows) == {"x", "y"}
    assert rows["x"].battle_at == 650 and rows["x"].winner == 1
    assert rows["y"].winner is None  # keys are case-sensitive


def test_decode_fails_on_broken_json_when_asked(pages):
    with pytest.raises(Exception):
        feed.decode_pages(pages, on_invalid="fail").collect()


def test_quarantine_reasons(pages):
    got = {r.fetch_id: r.reason for r in feed.quarantine_bad_pages(pages).collect()}
    assert got == {3: "not_array", 4: "invalid_json", 5: "status"}


def test_plan_and_resume_cursors(spark):
    store = spark.createDataFrame([(1, "a", 1400), (2, "a", 1400), (3, "b", 700)], "battle_at long, battle_id string, page long")
    assert feed.resume_cursor(store).first().next_cursor == 2100
    assert [r.cursor for r in feed.plan_pages(spark, store, 3500).collect()] == [2100, 2800]
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert feed.resume_cursor(empty).first().next_cursor == 1711496900
    assert feed.latest_page(empty).first().latest_page is None
    zero = spark.createDataFrame([(1, "a", -700)], "battle_at long, battle_id string, page long")
    assert [r.cursor for r in feed.plan_pages(spark, zero, 2100).collect()] == [0, 700, 1400]


def test_store_round_trip_caps_rows_per_file(spark, small_dir, tmp_path):
    import pyarrow.parquet as pq

    from rivalry.plans.ingest import compact_store
    from rivalry.sources.store import write_matches

    src = scan_matches(spark, f"{small_dir}/replays.parquet")
    out = str(tmp_path / "store")
    write_matches(src, out, rows_per_file=200)
    back = scan_matches(spark, out)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    files = [f for f in (tmp_path / "store").iterdir() if f.suffix == ".parquet"]
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 200 for f in files)
    assert all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
    compacted = compact_store(spark, out, str(tmp_path / "compact"), rows_per_file=1000)
    assert compacted.exceptAll(src).count() == 0 and src.exceptAll(compacted).count() == 0
    n_files = len([f for f in (tmp_path / "compact").iterdir() if f.suffix == ".parquet"])
    assert n_files == -(-src.count() // 1000)


def test_winrate_by_region_counts_each_seat_in_its_own_region(spark):
    # era, winner, region and character of seat 1, then of seat 2
    rows = [("7", 1, 1, 5, 2, 6), ("7", 2, 1, 5, 2, 6), (None, 1, 1, 5, None, 6), ("7", 3, 1, 5, 2, 6), ("8", 1, 1, 5, 2, 6)]
    columns = "significant_version string, winner int, p1_region_id int, p1_chara_id int, p2_region_id int, p2_chara_id int"
    got = {tuple(r)[:4]: r.winrate for r in character_winrate_by_region(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        (None, 1, 5, 4): 25.0, (None, 2, 6, 3): pytest.approx(100 / 3 - 50), ("7", 1, 5, 2): 0.0, ("7", 2, 6, 2): 0.0,
    }
