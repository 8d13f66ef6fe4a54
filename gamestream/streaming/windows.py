"""Windowed counts over streams, emitted once per window after the watermark passes it.

Spark has no distinct count in streaming aggregations, so distinct values are
first deduplicated per window by watermarked ``dropDuplicates`` (its state is
dropped with the window), then counted with a plain sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.functions.json import parse_json
from gamestream.operators.lifecycle import RUNNING_STATUSES
from gamestream.schemas import LIVE
from gamestream.sources.sinks import write_batch
from gamestream.streaming.runner import file_sink

LIVE_WINDOW = "10 minutes"
LIVE_LATENESS_SECONDS = 2 * 3600
TOPIC_WINDOW = "5 minutes"


def live_window_counts(tv: DataFrame, duration: str = LIVE_WINDOW, lateness_seconds: int = LIVE_LATENESS_SECONDS,
                       running=RUNNING_STATUSES) -> DataFrame:
    """Distinct running games and polls per channel and window; rows landing later than the lateness are left out."""
    lag_ok = (F.unix_micros("landed_at") - F.unix_micros("observed_at")) <= lateness_seconds * 1_000_000
    rows = (tv.where(F.col("status").isin(*running) & lag_ok)
            .select("channel", "id", "observed_at")
            .withWatermark("observed_at", f"{lateness_seconds} seconds"))
    polls = (rows.dropDuplicates(["channel", "id", "observed_at"])
             .select("channel", F.window("observed_at", duration).alias("w"),
                     F.lit(1).alias("poll"), F.lit(0).alias("game")))
    games = (rows.withColumn("w", F.window("observed_at", duration))
             .dropDuplicates(["channel", "w", "id"])
             .select("channel", "w", F.lit(0).alias("poll"), F.lit(1).alias("game")))
    counted = (polls.unionByName(games).groupBy("channel", "w")
               .agg(F.sum("game").cast("bigint").alias("games"), F.sum("poll").cast("bigint").alias("polls")))
    return counted.select("channel", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "games", "polls")


def topic_rate_stream(messages: DataFrame, path: str, checkpoint: str, duration: str = TOPIC_WINDOW) -> DataStreamWriter:
    """Append each batch's messages per topic, window and decoded game id to ``path``.

    ``read_topic_rates`` adds the parts up, so a window is readable once the stream has reached it and is
    corrected by every later message, however late.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        game = parse_json(F.col("value").cast("string"), LIVE)["id"]
        write_batch(batch.groupBy("topic", F.window("ts", duration).alias("w"), game.alias("id")).agg(F.count("*").alias("messages"))
                    .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "messages"), path, batch_id)

    return messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)


def read_topic_rates(spark: SparkSession, path: str) -> DataFrame:
    """Messages and distinct decoded game ids per topic and window, as far as the stream has come."""
    return (spark.read.parquet(path).groupBy("topic", "window_start", "window_end", "id").agg(F.sum("messages").alias("messages"))
            .groupBy("topic", "window_start", "window_end")
            .agg(F.sum("messages").cast("bigint").alias("messages"), F.count("id").alias("games")))


def window_sink(counts: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append final windows to a table."""
    return file_sink(counts, path, checkpoint)
