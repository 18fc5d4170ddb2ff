"""Streams over a made-up feed: stop part way, restart, and compare with batch ingest."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rivalry.plans import ingest as I
from rivalry.schemas import RELEASES_SCHEMA
from rivalry.sources import feed
from rivalry.sources.feed_source import FEED_SCHEMA_DDL
from rivalry.streaming import feed_stream as S


def _record(i: int, cursor: int) -> dict:
    return {"battle_id": f"r{i}", "battle_at": cursor - 100 - i, "winner": 1 + i % 2, "game_version": 1,
            "p1_chara_id": i % 3, "p2_chara_id": (i + 1) % 3, "p1_rank": 30, "p2_rank": 1}


def add_fetches(spark, path: str, first_id: int, fetches) -> None:
    rows = []
    for fetch_id, (cursor, status, records) in enumerate(fetches, first_id):
        body = "service unavailable" if records is None else json.dumps([_record(i, cursor) for i in records])
        rows.append((fetch_id, cursor, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), status, body))
    spark.createDataFrame(rows, FEED_SCHEMA_DDL).write.mode("append").parquet(path)


# Made-up fetches: cursor 700 was empty at first, 2100 failed once; both were fetched again later.
EARLY = [(0, 200, [0, 1]), (700, 200, []), (1400, 200, [2, 3, 4]), (2100, 503, None)]
LATE = [(2100, 200, [5]), (700, 200, [8, 9]), (2800, 200, [6, 7])]


@pytest.fixture()
def feed_path(spark, tmp_path):
    path = str(tmp_path / "feed")
    add_fetches(spark, path, 1, EARLY)
    return path


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pages_fetched_again_after_a_restart_arrive_once(spark, tmp_path, feed_path):
    out, bad, ck = (str(tmp_path / n) for n in ("store", "bad", "ck"))
    assert S.ingest_feed_stream(spark, feed_path, out, bad, ck).count() == 5
    assert S.ingest_feed_stream(spark, feed_path, out, bad, ck).count() == 5
    add_fetches(spark, feed_path, 5, LATE)
    final = S.ingest_feed_stream(spark, feed_path, out, bad, ck)
    batch = I.ingest_feed_batch(spark, spark.read.parquet(feed_path), str(tmp_path / "b"), str(tmp_path / "bq"))
    assert rows_of(final) == rows_of(batch) and final.count() == 10
    assert [tuple(r) for r in spark.read.parquet(bad).select("cursor", "reason").collect()] == [(2100, "status")]


def test_count_streams_equal_batch_after_a_restart(spark, tmp_path, feed_path):
    releases = spark.createDataFrame([(1, "1.0", dt.date(2024, 1, 1), True, 20, None)], RELEASES_SCHEMA)
    streams = {
        "weekly": (lambda *a: S.streaming_weekly_volume(spark, feed_path, *a), lambda p: S.weekly_counts(feed.page_records(p))),
        "pairs": (lambda *a: S.streaming_matchup_counts(spark, feed_path, releases, *a), lambda p: S.pair_counts(feed.page_records(p), releases)),
        "health": (lambda *a: S.feed_health_stream(spark, feed_path, *a), S.health_counts),
    }
    folders = {name: (str(tmp_path / name), str(tmp_path / f"{name}-ck")) for name in streams}
    for name, (run, _) in streams.items():
        run(*folders[name])
    add_fetches(spark, feed_path, 5, LATE)
    for name, (run, expected) in streams.items():
        assert rows_of(run(*folders[name])) == rows_of(expected(spark.read.parquet(feed_path))), name


def test_batch_source_reads_cursor_ranges(spark, feed_path):
    add_fetches(spark, feed_path, 5, LATE)
    from rivalry.sources.feed_source import read_pages

    direct = sorted(tuple(r) for r in spark.read.parquet(feed_path).select("fetch_id", "cursor", "status").collect())
    whole = read_pages(spark, feed_path, cursorsPerPartition=1)
    assert whole.rdd.getNumPartitions() >= 4
    assert sorted(tuple(r) for r in whole.select("fetch_id", "cursor", "status").collect()) == direct
    part = read_pages(spark, feed_path, start=700, end=2100)
    assert sorted(r.cursor for r in part.collect()) == [1400, 2100, 2100]
