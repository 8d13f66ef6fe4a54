"""Jobs without reference SQL, checked against exact counts, plain Python or their batch forms."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gamestream.plans import dashboard, feeds, lifecycle, messages, model, players, streams
from gamestream.sources.files import table_path
from tests.conftest import tables_dir

D = tables_dir("sf0.01")


def test_approx_distinct_players_within_five_percent(spark):
    tv = spark.read.parquet(table_path(D, "tv_polls"))
    exact = (tv.select(F.to_date("observed_at").alias("day"),
                       F.explode(F.array("players.white.user.name", "players.black.user.name")).alias("p"))
             .groupBy("day").agg(F.countDistinct("p").alias("exact")))
    got = players.approx_distinct_players(spark, D).join(exact, "day", "full_outer").collect()
    assert got and all(r["players"] is not None and abs(r["players"] - r["exact"]) <= 0.05 * r["exact"] for r in got)


def test_approx_quantiles_rank_error(spark):
    ex = spark.read.parquet(table_path(D, "export_polls"))
    ratings = defaultdict(list)
    for r in ex.select("speed", "players.white.rating", "players.black.rating").collect():
        for v in (r[1], r[2]):
            if v is not None:
                ratings[r[0]].append(v)
    for r in players.approx_rating_quantiles(spark, D).collect():
        values = sorted(ratings[r["speed"]])
        assert r["n"] == len(values)
        lo, hi = values.index(r["rating"]), len(values) - 1 - values[::-1].index(r["rating"])
        target = r["p"] * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 1 + 0.01 * len(values)


def test_frequent_openings_are_exact_above_support(spark):
    tv = spark.read.parquet(table_path(D, "tv_polls")).select(F.col("opening.name").alias("o")).collect()
    counts = Counter(r["o"] for r in tv if r["o"] is not None)
    n = sum(counts.values())
    got = {r["opening_name"]: r["count"] for r in players.approx_frequent_openings(spark, D).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * n}


def test_repeated_ended_ids_against_python(spark):
    msgs = spark.read.parquet(table_path(D, "messages")).where(F.col("topic") == "all_games").collect()
    by_id = defaultdict(list)
    for m in msgs:
        if m["value"] is None:
            continue
        text = bytes(m["value"]).decode("utf-8", "replace")
        try:
            obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            continue
        gid = obj.get("id") if isinstance(obj, dict) else None
        if gid is not None:
            by_id[str(gid)].append((bytes(m["value"]), m["ts"]))
    want = {k: (len(v), len({x for x, _ in v})) for k, v in by_id.items() if len({x for x, _ in v}) >= 2}
    got = {r["id"]: (r["messages"], r["distinct_values"]) for r in messages.repeated_ended_ids(spark, D).collect()}
    assert got == want


def test_backfill_is_idempotent_and_equals_decode(spark, scratch):
    path = f"{scratch}/backfill-chess"
    first = sorted(tuple(r) for r in messages.backfill_ended_index(spark, D, path).collect())
    second = sorted(tuple(r) for r in messages.backfill_ended_index(spark, D, path).collect())
    assert first == second == sorted(tuple(r) for r in messages.decode_ended(spark, D).collect())


def test_body_ingest_equals_explode(spark):
    got = streams.ingest_feed_bodies(spark, D)
    want = feeds.explode_ndjson(spark, D)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_live_scoring_stream_equals_batch(spark):
    got = streams.stream_live_scoring(spark, D)
    want = model.score_live_games(spark, D)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_routed_records_equal_live_and_ended(spark):
    routed = lifecycle.track_and_route_games(spark, D)
    live = lifecycle.live_records(spark, D)
    ended = lifecycle.ended_records(spark, D)
    assert routed.where(F.col("topic") == "real_time").count() == live.count()
    assert routed.where(F.col("topic") == "all_games").count() == ended.count()
    sample = routed.where(F.col("topic") == "all_games").first()
    assert json.loads(sample["value"])["type"] == "ended"


def test_panels_view_keeps_every_document(spark):
    assert dashboard.dashboard_view(spark, D).count() == spark.read.parquet(table_path(D, "index_docs")).count()


def test_whole_flow_counts_every_record_once(spark):
    panels = dashboard.feeds_to_dashboard(spark, D).collect()
    ended, live = lifecycle.ended_records(spark, D), lifecycle.live_records(spark, D)
    openings = {r["label"]: r["count"] for r in panels if r["panel"] == "openings"}
    played = {r["opening_name"]: r["count"] for r in ended.groupBy("opening_name").count().collect()}
    assert len(openings) == 7 and all(played[name] == n for name, n in openings.items())
    for side in ("white_rating", "black_rating"):
        shown = sum(r["count"] or 0 for r in panels if r["panel"] == side)
        assert shown == ended.where(f"{side} IS NOT NULL").count() + live.where(f"{side} IS NOT NULL").count()
