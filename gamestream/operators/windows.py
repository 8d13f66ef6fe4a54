"""Event-time windows over the tv feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.lifecycle import RUNNING_STATUSES

LIVE_WINDOW = "10 minutes"


def live_games_per_window(tv: DataFrame, duration: str = LIVE_WINDOW, running=RUNNING_STATUSES) -> DataFrame:
    """Distinct running games and distinct polls per channel in tumbling windows on observed_at."""
    rows = tv.where(F.col("status").isin(*running)).select("channel", "id", "observed_at")
    return (rows.groupBy("channel", F.window("observed_at", duration).alias("w"))
            .agg(F.countDistinct("id").alias("games"), F.countDistinct("id", "observed_at").alias("polls"))
            .select("channel", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "games", "polls"))
