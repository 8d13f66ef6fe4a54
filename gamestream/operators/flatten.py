"""Flatten nested feed rows into flat game columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME_COLUMNS = ["id", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "winner"]


def flat_game_columns() -> list:
    """Flat columns of a nested game: user names (null without a user), ratings, opening, winner."""
    return [
        F.col("id"), F.col("speed"), F.col("status"),
        F.col("players.white.user.name").alias("white"),
        F.col("players.black.user.name").alias("black"),
        F.col("players.white.rating").alias("white_rating"),
        F.col("players.black.rating").alias("black_rating"),
        F.col("opening.name").alias("opening_name"),
        F.col("winner"),
    ]


def flatten_feed(rows: DataFrame, feed: str | None = None, keep_landed: bool = False) -> DataFrame:
    """One flat row per nested feed row; repeated rows stay.  ``feed`` adds a feed tag column."""
    cols = ([F.lit(feed).alias("feed")] if feed else []) + flat_game_columns() + [F.col("channel"), F.col("observed_at")]
    if keep_landed:
        cols.append(F.col("landed_at"))
    return rows.select(*cols)


def flatten_games(tv: DataFrame, export: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Both feeds flattened into one table, tagged ``tv`` or ``export``."""
    return flatten_feed(tv, "tv", keep_landed).unionByName(flatten_feed(export, "export", keep_landed))


def dedupe_feed_rows(tv: DataFrame, export: DataFrame) -> DataFrame:
    """Remove rows landed twice: one row per (feed, id, observed_at).

    Rows equal in those keys are copies, so any one serves; the shuffle is on
    the full key and partial deduplication runs before it.
    """
    return flatten_games(tv, export, keep_landed=True).dropDuplicates(["feed", "id", "observed_at"])
