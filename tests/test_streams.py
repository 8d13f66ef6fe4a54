"""Streams read several time-ordered files and must equal their batch forms (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from gamestream.operators import flatten, lifecycle, records, state
from gamestream.operators.windows import live_games_per_window
from gamestream.sources.feeds import read_feed
from gamestream.sources.topics import read_inbound, read_messages
from gamestream.streaming import dedupe, ingest, pending, router, windows
from gamestream.streaming.lifecycle import lifecycle_stream
from gamestream.streaming.runner import run_available
from tests.rows import at, feed, game


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(df, path, pieces):
    """Append ``pieces`` (lists of rows) to ``path`` one write after another."""
    for rows in pieces:
        df.sparkSession.createDataFrame(rows, df.schema).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def games_rows():
    tv, export = [], []
    for n in range(30):
        gid, start = f"s{n:02d}", n * 20
        tv += [game(gid, start), game(gid, start + 2)]
        if n % 5 == 0:
            continue
        export.append(game(gid, start + 4, status="started"))
        export.append(game(gid, start + 6, status="mate", winner="white" if n % 2 else None))
        export.append(game(gid, start + 9, status="mate", winner="white" if n % 2 else None))
    export.append(game("never-on-tv", 50, status="mate"))
    return tv, export


def test_lifecycle_stream_equals_batch(spark):
    tv_rows, ex_rows = games_rows()
    tv_dir, ex_dir, base = folder() + "/tv", folder() + "/ex", folder()
    schema = feed(spark, tv_rows[:1])
    tv_rows = sorted(tv_rows, key=lambda r: r["landed_at"])
    ex_rows = sorted(ex_rows, key=lambda r: r["landed_at"])
    land(schema, tv_dir, [tv_rows[i:i + 15] for i in range(0, len(tv_rows), 15)])
    land(schema, ex_dir, [ex_rows[i:i + 20] for i in range(0, len(ex_rows), 20)])
    tv = read_feed(spark, tv_dir, streaming=True, max_files_per_trigger=1)
    ex = read_feed(spark, ex_dir, streaming=True, max_files_per_trigger=1)
    run_available(lifecycle_stream(tv, ex, base + "/ended", base + "/ck"))
    got = {r["id"]: (r["status"], r["winner"]) for r in spark.read.parquet(base + "/ended").collect()}
    want = {r["id"]: (r["status"], r["winner"]) for r in
            lifecycle.ended_records(feed(spark, tv_rows), feed(spark, ex_rows)).collect()}
    assert got == want and len(got) == 24


def test_games_seen_again_or_beyond_the_horizon_are_not_written(spark):
    def ended(gid, minute):
        return game(gid, minute, status="mate", winner="white")

    tv_pieces = [[game("again", 0), game("long", 0)], [game("skewed", 190)], [game("again", 600), game("long", 590)], [game("end", 1500)]]
    ex_pieces = [[ended("again", 20)], [ended("skewed", 180), ended("skewed", 200)], [ended("again", 610), ended("long", 600)],
                 [ended("again", 611), ended("long", 601)]]
    tv_dir, ex_dir, base = folder() + "/tv", folder() + "/ex", folder()
    schema = feed(spark, tv_pieces[0])
    land(schema, tv_dir, tv_pieces)
    land(schema, ex_dir, ex_pieces)
    tv = read_feed(spark, tv_dir, streaming=True, max_files_per_trigger=1)
    ex = read_feed(spark, ex_dir, streaming=True, max_files_per_trigger=1)
    run_available(lifecycle_stream(tv, ex, base + "/ended", base + "/ck"))
    assert sorted(r["id"] for r in spark.read.parquet(base + "/ended").collect()) == ["again", "skewed"]


def test_results_wait_for_a_later_sighting(spark):
    tv_dir, ex_dir, base = folder() + "/tv", folder() + "/ex", folder()
    schema = feed(spark, [game("x", 0)])
    land(schema, tv_dir, [[game("other", 0)], [game("other", 5)], [game("x", 10)]])
    land(schema, ex_dir, [[game("x", 8, status="draw"), game("x", 30, status="mate", winner="black")]])
    tv = read_feed(spark, tv_dir, streaming=True, max_files_per_trigger=1)
    ex = read_feed(spark, ex_dir, streaming=True, max_files_per_trigger=1)
    run_available(lifecycle_stream(tv, ex, base + "/ended", base + "/ck"))
    assert [(r["id"], r["status"]) for r in spark.read.parquet(base + "/ended").collect()] == [("x", "mate")]


def test_a_batch_touches_only_the_state_of_its_own_games(spark):
    tv_dir, ex_dir, base = folder() + "/tv", folder() + "/ex", folder()
    schema = feed(spark, [game("x", 0)])
    batches = 20
    land(schema, tv_dir, [[game(f"g{n}-{k}", n * 10) for k in range(3)] + [game("again", n * 10)] for n in range(batches)])
    land(schema, ex_dir, [[game(f"g{n}-{k}", n * 10 + 5, status="mate") for k in range(2)] + [game("again", n * 10 + 5, status="mate")] for n in range(batches)])
    tv = read_feed(spark, tv_dir, streaming=True, max_files_per_trigger=1)
    ex = read_feed(spark, ex_dir, streaming=True, max_files_per_trigger=1)
    query = run_available(lifecycle_stream(tv, ex, base + "/ended", base + "/ck"))
    states = [p["stateOperators"][0] for p in query.recentProgress if p["numInputRows"]]
    assert len(states) == batches and states[-1]["numRowsTotal"] == 3 * batches + 1
    assert {s["numRowsUpdated"] for s in states} == {4}
    ids = [r["id"] for r in spark.read.parquet(base + "/ended").select("id").collect()]
    assert len(ids) == len(set(ids)) == 2 * batches + 1


def test_pending_stream_equals_batch(spark):
    tv_rows, ex_rows = games_rows()
    tv_dir, ex_dir, base = folder() + "/tv", folder() + "/ex", folder()
    schema = feed(spark, tv_rows[:1])
    land(schema, tv_dir, [tv_rows[:20], tv_rows[20:]])
    land(schema, ex_dir, [ex_rows[40:], ex_rows[:40]])
    tv = read_feed(spark, tv_dir, streaming=True, max_files_per_trigger=1)
    ex = read_feed(spark, ex_dir, streaming=True, max_files_per_trigger=1)
    run_available(pending.pending_stream(tv, ex, base + "/log", base + "/ck"))
    got = {r["id"] for r in pending.read_pending(spark, base + "/log").collect()}
    pending.compact_pending(spark, base + "/log", base + "/snap")
    assert {r["id"] for r in pending.read_pending(spark, base + "/log", base + "/snap").collect()} == got
    tvb, exb = feed(spark, tv_rows), feed(spark, ex_rows)
    want = {r["id"] for r in lifecycle.pending_games(lifecycle.watchlist(tvb), lifecycle.ended_records(tvb, exb)).collect()}
    assert got == want == {f"s{n:02d}" for n in range(0, 30, 5)}


def test_router_stream_restart_repeats_nothing(spark):
    lines = ['{"type": "ended", "id": "a"}', '{"type": "real_time"}', 'junk', '{"type":"ended"}{"x":1}'] * 5
    rows = [(at(i), "10.0.0.1:1", line) for i, line in enumerate(lines)]
    src, base = folder() + "/in", folder()
    schema = spark.createDataFrame(rows[:1], "received_at TIMESTAMP, peer STRING, line STRING")
    land(schema, src, [rows[:8], rows[8:12]])
    run_available(router.router(read_inbound(spark, src, streaming=True, max_files_per_trigger=1), base + "/t", base + "/ck"))
    land(schema, src, [rows[12:]])
    run_available(router.router(read_inbound(spark, src, streaming=True, max_files_per_trigger=1), base + "/t", base + "/ck"))
    out = spark.read.parquet(base + "/t")
    assert out.count() == len(rows)
    assert sorted(r["topic"] for r in out.collect()) == sorted(["all_games"] * 5 + ["real_time"] * 15)


def test_ended_ingest_restart_equals_batch(spark):
    values = ['{"id": "g%d", "status": "mate", "white_rating": %s}' % (i, "1500" if i % 3 else '"x"') for i in range(30)]
    rows = [(i, "all_games" if i % 4 else "real_time", 0, at(i), None, v.encode()) for i, v in enumerate(values)]
    src, base = folder() + "/msgs", folder()
    schema = spark.createDataFrame(rows[:1], "offset BIGINT, topic STRING, partition INT, ts TIMESTAMP, key BINARY, value BINARY")
    land(schema, src, [rows[:10], rows[10:20]])
    run_available(ingest.ended_ingest(read_messages(spark, src, streaming=True, max_files_per_trigger=1), base + "/chess", base + "/ck"))
    land(schema, src, [rows[20:]])
    run_available(ingest.ended_ingest(read_messages(spark, src, streaming=True, max_files_per_trigger=1), base + "/chess", base + "/ck"))
    got = sorted((r["offset"], r["white_rating"]) for r in spark.read.parquet(base + "/chess").collect())
    want = sorted((r["offset"], r["white_rating"]) for r in records.decode_ended(spark.createDataFrame(rows, schema.schema)).collect())
    assert got == want and len({o for o, _ in got}) == len(got)


def test_stream_dedupe_forgets_after_horizon(spark):
    base = dt.datetime(2026, 6, 1)
    rows = [(0, "t", base, b"v"), (1, "t", base + dt.timedelta(minutes=8), b"v"),
            (2, "t", base + dt.timedelta(minutes=16), b"v"), (3, "t", base + dt.timedelta(minutes=40), b"v"),
            (4, "t", base + dt.timedelta(minutes=41), None), (5, "u", base + dt.timedelta(minutes=41), b"v")]
    src, out = folder() + "/m", folder()
    schema = spark.createDataFrame([(0, "t", 0, base, None, b"")],
                                   "offset BIGINT, topic STRING, partition INT, ts TIMESTAMP, key BINARY, value BINARY")
    full = [(o, t, 0, ts, None, v) for o, t, ts, v in rows]
    land(schema, src, [full[:2], full[2:]])
    run_available(dedupe.dedupe_stream(read_messages(spark, src, streaming=True, max_files_per_trigger=1),
                                       out + "/kept", out + "/log", out + "/ck"))
    assert sorted(r["offset"] for r in spark.read.parquet(out + "/kept").collect()) == [0, 3, 4, 5]


def test_late_messages_are_kept_and_counted(spark):
    base = dt.datetime(2026, 6, 1)
    minutes = [(0, b"v"), (15, b"v"), (5, b"v"), (60, b"w"), (35, b"x"), (61, b"w"), (1, b"y"), (3, b"y")]
    full = [(i, "t", i % 2, base + dt.timedelta(minutes=m), None, v) for i, (m, v) in enumerate(minutes)]
    src, out = folder() + "/m", folder()
    schema = spark.createDataFrame(full[:1], "offset BIGINT, topic STRING, partition INT, ts TIMESTAMP, key BINARY, value BINARY")
    land(schema, src, [full[:2], full[2:4], full[4:5], full[5:]])
    stream = lambda: read_messages(spark, src, streaming=True, max_files_per_trigger=1)
    run_available(dedupe.dedupe_stream(stream(), out + "/kept", out + "/log", out + "/ck"))
    assert sorted(r["offset"] for r in spark.read.parquet(out + "/kept").collect()) == [0, 1, 3, 4, 6]
    run_available(windows.topic_rate_stream(stream(), out + "/parts", out + "/ck2"))
    rates = {(r["window_start"] - base).seconds // 60: r["messages"] for r in windows.read_topic_rates(spark, out + "/parts").collect()}
    assert rates == {0: 3, 5: 1, 15: 1, 35: 1, 60: 2}


def test_live_window_stream_equals_batch(spark):
    tv_rows = [game(f"w{n}", n * 3, lag_minutes=1 if n != 7 else 200) for n in range(40)] + [game("w1", 4)]
    src, base = folder() + "/tv", folder()
    schema = feed(spark, tv_rows[:1])
    ordered = sorted(tv_rows, key=lambda r: r["landed_at"])
    marker = game("end", 60 * 24, channel="end")
    land(schema, src, [ordered[:15], ordered[15:], [marker]])
    run_available(windows.window_sink(windows.live_window_counts(read_feed(spark, src, streaming=True, max_files_per_trigger=1)),
                                      base + "/w", base + "/ck"))
    got = sorted((r["window_start"], r["games"], r["polls"]) for r in spark.read.parquet(base + "/w").collect())
    counted = [r for r in tv_rows if (r["landed_at"] - r["observed_at"]) <= dt.timedelta(hours=2)]
    want = sorted((r["window_start"], r["games"], r["polls"]) for r in live_games_per_window(feed(spark, counted)).collect())
    assert got == want


def test_state_merge_is_order_independent(spark):
    tv_rows, ex_rows = games_rows()
    flat = flatten.flatten_games(feed(spark, tv_rows), feed(spark, ex_rows))
    one = state.merge_state(None, flat)
    first, second = flat.where(F.col("feed") == "export"), flat.where(F.col("feed") == "tv")
    twice = state.merge_state(state.merge_state(state.merge_state(None, first), second), second)
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in twice.collect())


def test_merges_equal_one_pass_and_survive_a_break(spark):
    tv_rows, ex_rows = games_rows()
    flat = flatten.flatten_games(feed(spark, tv_rows), feed(spark, ex_rows))
    base = folder()
    rows = lambda df: sorted(tuple(r) for r in df.select(*state.STATE_COLUMNS).collect())
    want = rows(state.merge_state(None, flat))
    first, second = flat.where(F.col("feed") == "export"), flat.where(F.col("feed") == "tv")
    state.merge_batch(first, base + "/changes", 0)
    state.write_snapshot(spark, base + "/changes", base + "/one")

    def broken(n):
        raise OSError("made up: the job breaks off")

    torn = second.withColumn("speed", F.udf(broken, "string")("speed"))
    with pytest.raises(Exception, match="breaks off"):
        state.merge_batch(torn, base + "/changes", 1)
    assert rows(state.read_state(spark, base + "/changes", base + "/one")) == rows(state.merge_state(None, first))
    for batch_id in (1, 1, 2):
        state.merge_batch(second, base + "/changes", batch_id)
    assert rows(state.read_state(spark, base + "/changes", base + "/one")) == want == rows(state.read_state(spark, base + "/changes"))
    state.write_snapshot(spark, base + "/changes", base + "/two", previous=base + "/one")
    assert rows(spark.read.parquet(base + "/two")) == want
