"""Rank players by whom they beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables

PASSED_ON = 0.85


def player_influence(pairs: DataFrame, passed_on: float = PASSED_ON, tolerance: float = 5e-4, max_rounds: int = 200) -> DataFrame:
    """(``player``, ``wins``, ``losses``, ``influence``) from ``pairs`` (player, opponent, games, wins).

    Each player hands the share ``passed_on`` of their influence to those who beat them, as often as each did, or to
    everyone alike if nobody did; the rest goes to everyone alike.  Influence sums to one.  Rounds end once no value
    changes by more than the relative ``tolerance``.
    """
    rounds, fixed = RoundTables(pairs.sparkSession, "influence", keep=1), RoundTables(pairs.sparkSession, "influence-pairs")
    pairs = fixed.write(pairs)
    players = fixed.write(pairs.groupBy("player").agg(F.sum("wins").alias("wins"), F.sum(F.col("games") - F.col("wins")).alias("losses")))
    count = players.count()
    if not count:
        return players.withColumn("influence", F.lit(0.0))
    lost = pairs.where("wins < games").select("player", "opponent", (F.col("games") - F.col("wins")).alias("times"))
    state = players.withColumn("influence", F.lit(1.0 / count))
    kept_by_all = players.where("losses = 0").count() / count
    for _ in range(max_rounds):
        handed = (lost.join(state.select("player", (F.col("influence") / F.nullif("losses", F.lit(0))).alias("each")).hint("shuffle_hash"), "player")
                  .groupBy(F.col("opponent").alias("player")).agg(F.sum(F.col("times") * F.col("each")).alias("received")))
        everyone = (1 - passed_on + passed_on * kept_by_all) / count
        new = F.lit(passed_on) * F.coalesce("received", F.lit(0.0)) + F.lit(everyone)
        state = rounds.write(state.withColumnRenamed("influence", "before").join(handed.hint("shuffle_hash"), "player", "left").select(
            "player", "wins", "losses", new.alias("influence"), (F.abs(new - F.col("before")) / new).alias("change")))
        kept_by_all, change = state.agg(F.sum(F.when(F.col("losses") == 0, F.col("influence")).otherwise(0.0)), F.max("change")).first()
        state = state.drop("change")
        if change < tolerance:
            return state
    raise RuntimeError(f"influence did not settle in {max_rounds} rounds")
