"""Load both feeds one landing day at a time and keep the finished games up to date.

Each run adds the games that its day's rows touch, in their new state, to a table.  A day has a partition of its own
and builds on earlier days only, so loading it again writes the same partition.  A game's earlier finished lookups are
kept up to the one that counts, because a late tv row can make an earlier one count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamestream.operators.flatten import flatten_feed
from gamestream.operators.lifecycle import finished
from gamestream.sources.sinks import write_batch

_RECORD = ["observed_at", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "winner"]
#: ``lookups`` are the finished ones so far, ``record`` the one that counts; ``day`` is its day and ``previous`` that before the load.
KNOWN_GAMES = """id STRING, first_seen TIMESTAMP, lookups ARRAY<{record}>, record {record}, previous DATE, day DATE, batch_id BIGINT""".format(
    record="STRUCT<observed_at: TIMESTAMP, speed: STRING, status: STRING, white: STRING, black: STRING, white_rating: INT, "
           "black_rating: INT, opening_name: STRING, winner: STRING>")


def create_known_games(spark: SparkSession, path: str) -> None:
    """Create the empty table; an existing one is never replaced."""
    spark.createDataFrame([], KNOWN_GAMES).write.partitionBy("batch_id").parquet(path)


def known_games(spark: SparkSession, path: str) -> DataFrame:
    """Every load's changed games."""
    return spark.read.schema(KNOWN_GAMES).parquet(path)


def landing_days(*feeds: DataFrame) -> list[dt.date]:
    """The days on which rows landed in any feed, in order."""
    days = {row.day for feed in feeds for row in feed.select(F.to_date("landed_at").alias("day")).distinct().collect()}
    return sorted(days - {None})


def landed_on(feed: DataFrame, day: dt.date) -> DataFrame:
    """The rows that landed on ``day``; the range reaches the Parquet scan."""
    start, end = (F.lit(str(d)).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    return feed.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))


def merge_games(known: DataFrame, tv: DataFrame, export: DataFrame) -> DataFrame:
    """The new state of the games in ``tv`` and ``export``, given every load's changed games in ``known``."""
    seen = tv.select("id", F.col("observed_at").alias("seen_at"))
    looked_up = finished(flatten_feed(export)).select("id", F.struct(*_RECORD).alias("lookup"))
    touched = (seen.unionByName(looked_up, allowMissingColumns=True).where("id IS NOT NULL")
               .groupBy("id").agg(F.min("seen_at").alias("new_seen"), F.collect_set("lookup").alias("new_lookups")))
    before = known.groupBy("id").agg(F.max_by(F.struct("first_seen", "lookups", "day"), "batch_id").alias("old"))
    merged = touched.join(before, "id", "left").select(
        "id", F.least("new_seen", "old.first_seen").alias("first_seen"), F.col("old.day").alias("previous"),
        F.sort_array(F.array_union("new_lookups", F.coalesce("old.lookups", F.array().cast(known.schema["lookups"].dataType)))).alias("lookups"))
    counted = merged.withColumn("record", F.get(F.filter("lookups", lambda r: r["observed_at"] >= F.col("first_seen")), F.lit(0)))
    needed = F.filter("lookups", lambda r: F.col("record").isNull() | (r["observed_at"] <= F.col("record.observed_at")))
    return counted.select("id", "first_seen", needed.alias("lookups"), "record", "previous", F.to_date("record.observed_at").alias("day"))


def load_day(tv: DataFrame, export: DataFrame, path: str, day: dt.date) -> None:
    """Load the rows that landed on ``day`` into the table at ``path``; days are loaded in order, and any may be loaded again."""
    number = (day - dt.date(1970, 1, 1)).days
    earlier = known_games(tv.sparkSession, path).where(F.col("batch_id") < number)
    write_batch(merge_games(earlier, landed_on(tv, day), landed_on(export, day)), path, number)


def revised_counts(known: DataFrame) -> DataFrame:
    """Finished games per day after each load that changed their number: (load_day, day, games, change)."""
    moves = F.explode(F.array(F.struct(F.col("previous").alias("day"), F.lit(-1).alias("change")),
                              F.struct(F.col("day"), F.lit(1).alias("change"))))
    changes = (known.where(~F.col("previous").eqNullSafe(F.col("day"))).select("batch_id", moves.alias("move")).where("move.day IS NOT NULL")
               .groupBy("batch_id", "move.day").agg(F.sum("move.change").alias("change")).where("change <> 0"))
    so_far = Window.partitionBy("day").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(F.date_from_unix_date(F.col("batch_id").cast("int")).alias("load_day"), "day",
                          F.sum("change").over(so_far).alias("games"), "change")
