"""Openings that many players choose one after another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.ranking import ordered_positions
from gamestream.session import RoundTables


def opening_sequences(ended: DataFrame, min_share: float = 0.01, min_players: int = 2) -> DataFrame:
    """Runs of two or more ``openings`` in consecutive games, with how many ``players`` have them.

    A run counts once per player and is kept if at least ``min_share`` of the players with any game have it, and at least
    ``min_players``.  Runs grow by one game a round, and only where both runs of the round before were kept.
    """
    tables = RoundTables(ended.sparkSession, "opening-sequences")
    games = (ended.where("opening_name IS NOT NULL").select(F.explode(F.array("white", "black")).alias("player"), "observed_at", "id", "opening_name")
             .where("player IS NOT NULL").distinct())
    placed = ordered_positions(games, ["player"], ["observed_at", "id"])
    runs = tables.write(placed.select("player", "position", F.array("opening_name").alias("openings")))
    enough = max(min_players, math.ceil(min_share * runs.select("player").distinct().count()))
    found = None
    while True:
        after = runs.select("player", (F.col("position") - 1).alias("position"), F.element_at("openings", -1).alias("next"))
        longer = tables.write(runs.join(after, ["player", "position"]).select("player", "position", F.concat("openings", F.array("next")).alias("openings")))
        kept = tables.write(longer.select("player", "openings").distinct().groupBy("openings").agg(F.count("*").alias("players")).where(F.col("players") >= enough))
        found = kept if found is None else found.unionByName(kept)
        if kept.isEmpty():
            return found
        runs = tables.write(longer.join(kept.select("openings"), "openings", "left_semi"))
