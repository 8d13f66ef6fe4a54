"""How finished games ended: by opening, by rating band, by rating gap, by speed and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamestream.session import RoundTables


def _results():
    return [F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("winner") == "white", True)).alias("white_wins"),
            F.count(F.when(F.col("winner") == "black", True)).alias("black_wins"),
            F.count(F.when(F.col("winner").isNull(), True)).alias("no_winner")]


def opening_outcomes(ended: DataFrame) -> DataFrame:
    """Per opening: games, white and black wins, games without a winner, white win share."""
    return (ended.where(F.col("opening_name").isNotNull())
            .groupBy("opening_name").agg(*_results())
            .withColumn("white_share", F.col("white_wins") / F.col("games")))


def openings_by_rating_band(ended: DataFrame, band_width: int = 200, k: int = 3) -> DataFrame:
    """The ``k`` most played openings per band of average rating.

    ``row_number() <= k`` lets Spark keep only the top rows of each band in every
    task before the shuffle (window group limit).
    """
    band = (F.floor((F.col("white_rating") + F.col("black_rating")) / F.lit(2 * band_width)) * band_width).cast("int")
    counts = (ended.where(F.col("opening_name").isNotNull() & F.col("white_rating").isNotNull()
                          & F.col("black_rating").isNotNull())
              .groupBy(band.alias("band"), "opening_name").agg(F.count(F.lit(1)).alias("games")))
    order = Window.partitionBy("band").orderBy(F.desc("games"), F.asc("opening_name"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("band", "rank", "opening_name", "games"))


def rating_gap_outcomes(ended: DataFrame, width: int = 100) -> DataFrame:
    """Results by white-minus-black rating gap in buckets of ``width``."""
    gap = F.col("white_rating") - F.col("black_rating")
    return (ended.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
            .groupBy((F.floor(gap / F.lit(width)) * width).cast("int").alias("bucket")).agg(*_results()))


def status_breakdown(ended: DataFrame) -> DataFrame:
    """Finished games per speed and final status, and how many had a winner."""
    return (ended.groupBy("speed", "status")
            .agg(F.count(F.lit(1)).alias("games"), F.count("winner").alias("with_winner")))


def opening_share_trend(ended: DataFrame, k: int = 7) -> DataFrame:
    """Daily games and share of the ``k`` most played openings, with zeros on days without one: day, opening_name, games, share.

    Games are counted per UTC day and opening once and written; the rest works on that small table.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / 86_400_000_000).cast("int"))
    daily = RoundTables(ended.sparkSession, "opening-trend").write(
        ended.where(F.col("opening_name").isNotNull()).groupBy(day.alias("day"), "opening_name").agg(F.count("*").alias("games")))
    top = daily.groupBy("opening_name").agg(F.sum("games").alias("n")).orderBy(F.desc("n"), "opening_name").limit(k)
    names = top.agg(F.collect_list("opening_name")).scalar()
    grid = daily.groupBy("day").agg(F.sum("games").alias("total")).select("day", "total", F.explode(names).alias("opening_name"))
    games = F.coalesce("games", F.lit(0)).cast("bigint")
    return grid.join(daily, ["day", "opening_name"], "left").select("day", "opening_name", games.alias("games"), (games / F.col("total")).alias("share"))


def results_cube(ended: DataFrame, band_width: int = 200) -> DataFrame:
    """Results at every level of detail over speed, band of the average rating, and opening.

    ``by_speed``, ``by_band`` and ``by_opening`` tell which of them a row is for; a null value of one of these is a group of
    its own.
    """
    band = (F.floor((F.col("white_rating") + F.col("black_rating")) / 2 / band_width) * band_width).cast("int")
    chosen = lambda column: F.grouping(column) == 0
    cube = ended.select("speed", band.alias("band"), "opening_name", "winner").cube("speed", "band", "opening_name")
    return cube.agg(chosen("speed").alias("by_speed"), chosen("band").alias("by_band"), chosen("opening_name").alias("by_opening"),
                    F.count("*").alias("games"), F.count_if(F.col("winner") == "white").alias("white_wins"),
                    F.count_if(F.col("winner") == "black").alias("black_wins"),
                    F.count_if(~F.coalesce(F.col("winner").isin("white", "black"), F.lit(False))).alias("no_winner")).select(
        "by_speed", "by_band", "by_opening", "speed", "band", "opening_name", "games", "white_wins", "black_wins", "no_winner")
