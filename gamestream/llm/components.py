"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Large-star and small-star steps alternate: every node hands its larger, then its smaller
    neighbours to the smallest node it knows, until each component is a star.  Minima are
    pre-aggregated before each shuffle and no neighbourhood is gathered in one place.  Every round is
    written to the shared folder, so a lost executor costs one round.
    """
    tables = RoundTables(links.sparkSession, "components", keep=1)
    edges = tables.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                   .where("a <> b").distinct())
        edges = tables.write(smaller)
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
