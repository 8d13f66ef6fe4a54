"""Approximate statistics over whole feed histories: distinct players, rating percentiles, frequent openings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.flatten import flatten_feed

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_distinct_players(tv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player names seen on tv per UTC day."""
    flat = flatten_feed(tv)
    names = flat.select(F.to_date("observed_at").alias("day"), F.explode(F.array("white", "black")).alias("player"))
    return names.groupBy("day").agg(F.approx_count_distinct("player", rsd).alias("players"))


def approx_rating_quantiles(export: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every rating sighting per speed (Greenwald-Khanna sketches merged per task)."""
    flat = flatten_feed(export)
    ratings = (flat.select("speed", F.explode(F.array("white_rating", "black_rating")).alias("rating"))
               .where(F.col("rating").isNotNull()))
    agg = ratings.groupBy("speed").agg(
        F.percentile_approx("rating", list(quantiles), accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return (agg.select("speed", "n", F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("rating"))).alias("z"))
            .select("speed", F.col("z.p").alias("p"), F.col("z.rating").cast("int").alias("rating"), "n"))


def frequent_openings(tv: DataFrame, support: float = 0.01) -> DataFrame:
    """Openings in at least ``support`` of the tv sightings that name one, with their counts.

    Counting is exact: a partial aggregation per opening name is as cheap as a
    frequency sketch and has no error.
    """
    named = tv.select(F.col("opening.name").alias("opening_name")).where(F.col("opening_name").isNotNull())
    counts = named.groupBy("opening_name").agg(F.count(F.lit(1)).alias("count"))
    n = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(support) * n)
