"""How many different players appeared in any span of days, from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamestream.operators.flatten import flatten_feed

#: Sketch size as a power of two; 14 gives a standard error of about 0.8%.
SKETCH_SIZE = 14


def store_day_sketches(tv: DataFrame, path: str) -> None:
    """Write one sketch of the players seen on each day of ``tv``; days that aren't in ``tv`` stay as they are."""
    players = flatten_feed(tv).select(F.to_date("observed_at").alias("day"), F.explode(F.array("white", "black")).alias("player"))
    sketches = players.groupBy("day").agg(F.hll_sketch_agg("player", F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_players_any_range(sketches: DataFrame) -> DataFrame:
    """Estimated players for every span of the stored days: ``first_day``, ``last_day`` and ``players``.

    From each first day on, one running union answers all its spans.
    """
    days = sketches.agg(F.collect_set("day")).scalar()
    starts = sketches.withColumn("days", days).select("day", "sketch", F.explode("days").alias("first_day")).where("first_day <= day")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("players"))
