"""Streaming jobs run over the data present now (available-now trigger), reading their sinks back.

Each run gets fresh sink and checkpoint folders below the shared folder; a
long-running deployment starts the same writers with a processing-time
trigger instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.operators import flatten, model, state
from gamestream.plans import tables
from gamestream.session import run_dir
from gamestream.streaming import dedupe, ingest, lifecycle, pending, router, scoring, windows
from gamestream.streaming.runner import run_available

ENDED_COLUMNS = ["offset", "id", "rated", "speed", "status", "white", "black", "white_rating", "black_rating",
                 "opening_name", "winner"]


def stream_route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route received lines continuously into one folder per topic."""
    base = run_dir(spark, "router")
    run_available(router.router(tables.inbound_events(spark, tables_dir, streaming=True),
                                f"{base}/topics", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topics").select("received_at", "topic", "value")


def stream_ended_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode all_games messages continuously into the ended index."""
    base = run_dir(spark, "ended-ingest")
    run_available(ingest.ended_ingest(tables.messages(spark, tables_dir, streaming=True),
                                      f"{base}/chess", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/chess").select(*ENDED_COLUMNS)


def stream_live_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the winner model, then score live messages continuously into the live index."""
    base = run_dir(spark, "live-scoring")
    training = tables.training_games(spark, tables_dir)
    fitted = model.train(training)
    model.evaluate(fitted, training).write.mode("overwrite").parquet(f"{base}/accuracy")
    run_available(scoring.live_scoring(tables.messages(spark, tables_dir, streaming=True), fitted,
                                       f"{base}/chess_real_time", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/chess_real_time").select(*scoring.SCORED_COLUMNS)


def ingest_feed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split landed response bodies continuously into game tables per feed and a quarantine table."""
    base = run_dir(spark, "body-ingest")
    run_available(ingest.body_ingest(tables.feed_bodies(spark, tables_dir, streaming=True),
                                     f"{base}/games", f"{base}/quarantine", f"{base}/checkpoint"))
    games = spark.read.parquet(f"{base}/games")
    return games.select("body_id", "line_no", "feed", "channel", "fetched_at", *flatten.GAME_COLUMNS)


def stream_game_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track games from both feeds as streams and write each ended record once."""
    base = run_dir(spark, "lifecycle")
    run_available(lifecycle.lifecycle_stream(tables.tv_polls(spark, tables_dir, streaming=True),
                                             tables.export_polls(spark, tables_dir, streaming=True),
                                             f"{base}/ended", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/ended").select(*lifecycle.ENDED_COLUMNS)


def stream_pending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the pending-games table while both feeds stream in."""
    base = run_dir(spark, "pending")
    run_available(pending.pending_stream(tables.tv_polls(spark, tables_dir, streaming=True),
                                         tables.export_polls(spark, tables_dir, streaming=True),
                                         f"{base}/log", f"{base}/checkpoint"))
    return pending.read_pending(spark, f"{base}/log")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop redelivered messages from the topic stream."""
    base = run_dir(spark, "dedupe")
    run_available(dedupe.dedupe_stream(tables.messages(spark, tables_dir, streaming=True),
                                       f"{base}/kept", f"{base}/log", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/kept").select(*dedupe.COLUMNS)


def game_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both feeds into the game-state table week by week of landing, then merge the last week again.

    Each merge adds a small table of changes; a snapshot then brings them together.  Merging the last week a second time
    changes nothing.
    """
    base = run_dir(spark, "game-state")
    flat = flatten.flatten_games(tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir),
                                 keep_landed=True)
    week = F.date_trunc("week", "landed_at")
    weeks = [r[0] for r in flat.select(week.alias("w")).distinct().orderBy("w").collect()]
    for n, start in enumerate(weeks + weeks[-1:]):
        landed = F.col("landed_at")
        inside = landed.isNull() if start is None else (landed >= F.lit(start)) & (landed < F.lit(start + timedelta(days=7)))
        batch = flat.where(inside).drop("landed_at")
        state.merge_batch(batch, f"{base}/changes", n)
    state.write_snapshot(spark, f"{base}/changes", f"{base}/snapshot")
    return spark.read.parquet(f"{base}/snapshot").select(*state.STATE_COLUMNS)
