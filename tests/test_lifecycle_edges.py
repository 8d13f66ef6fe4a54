"""Lifecycle rules on hand-written games: live records, ended records and pending games."""

from __future__ import annotations

import pytest

from gamestream.operators import lifecycle, records, watch_reports
from tests.rows import feed, game


@pytest.fixture(scope="module")
def feeds(spark):
    tv = [
        game("a", 0), game("a", 2),
        game("b", 0),
        game("c", 0),
        game("d", 0, status="resign", winner="black"),
        game("e", 0, speed="rapid", channel="rapid"), game("e", 2, speed="rapid", channel="rapid"),
        game("g", 0),
        game("h", 0, black_user=False),
        game("i", 10),
    ]
    export = [
        game("a", 5, status="mate", winner="white"),
        game("b", 5),
        game("c", 5, status="draw"),
        game("d", 5, status="resign", winner="black"),
        game("e", 5, status="outoftime", speed="rapid", channel="rapid", winner="white"),
        game("e", 8, status="outoftime", speed="rapid", channel="rapid", winner="white"),
        game("f", 5, status="mate", winner="white"),
        game("g", 5, status="aborted", opening=None),
        game("i", 5, status="mate", winner="black"),
    ]
    return feed(spark, tv), feed(spark, export)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_live_records_per_running_poll(feeds):
    tv, _ = feeds
    live = lifecycle.live_records(tv)
    counts = {}
    for r in live.collect():
        counts[r["id"]] = counts.get(r["id"], 0) + 1
        assert r["type"] == "real_time" and r["opening_name"] == "" and r["winner"] is None
    assert counts == {"a": 2, "b": 1, "c": 1, "e": 2, "g": 1, "h": 1, "i": 1}
    assert by_id(live)["h"]["black"] is None


def test_ended_records_first_finished_after_first_sighting(feeds):
    tv, export = feeds
    ended = by_id(lifecycle.ended_records(tv, export))
    assert set(ended) == {"a", "c", "d", "e", "g"}
    assert ended["a"]["winner"] == "white"
    assert ended["c"]["winner"] is None
    assert ended["g"]["opening_name"] is None
    assert ended["e"]["observed_at"].minute == 5


def test_pending_games_are_watched_without_result(feeds):
    tv, export = feeds
    watch = lifecycle.watchlist(tv)
    pending = lifecycle.pending_games(watch, lifecycle.ended_records(tv, export))
    assert {r["id"] for r in pending.collect()} == {"b", "h", "i"}
    ended_ids = {r["id"] for r in lifecycle.ended_records(tv, export).collect()}
    watched = {r["id"] for r in watch.collect()}
    assert watched == ended_ids | {"b", "h", "i"} and not ended_ids & {"b", "h", "i"}


def test_encoded_record_omits_null_winner_and_decodes_back(spark, feeds):
    tv, export = feeds
    enc = records.encode_records(lifecycle.ended_records(tv, export))
    values = {r["id"]: r["value"] for r in enc.collect()}
    assert '"winner"' not in values["c"] and '"winner":"white"' in values["a"].replace(" ", "")
    assert '"opening_name":null' in values["g"].replace(" ", "")
    msgs = spark.createDataFrame([(i, "all_games", v) for i, v in enumerate(values.values())],
                                 "offset BIGINT, topic STRING, v STRING").selectExpr("offset", "topic", "CAST(v AS BINARY) AS value")
    decoded = by_id(records.decode_ended(msgs))
    assert decoded["a"]["white_rating"] == 1500 and decoded["c"]["winner"] is None


def test_lookup_batches_cover_each_pending_id_once(spark):
    rows = [(f"id{i:04d}", "blitz" if i % 3 else "rapid", None) for i in range(700)]
    pend = spark.createDataFrame(rows, "id STRING, channel STRING, first_seen TIMESTAMP") \
        .selectExpr("id", "channel", "timestamp'2026-06-01 00:00:00' + make_interval(0,0,0,0,0,0, CAST(substr(id, 3) AS INT)) AS first_seen")
    batches = watch_reports.lookup_batches(pend, size=300).collect()
    seen = [x for b in batches for x in b["ids"].split(",")]
    assert sorted(seen) == sorted(r[0] for r in rows)
    assert all(1 <= b["n"] <= 300 and b["n"] == len(b["ids"].split(",")) for b in batches)
    blitz = sorted((b for b in batches if b["channel"] == "blitz"), key=lambda b: b["batch"])
    assert [b["n"] for b in blitz] == [300, 166]
