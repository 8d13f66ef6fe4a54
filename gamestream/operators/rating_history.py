"""What was known of a player's rating at an earlier moment.

A player's sightings are split by hour, so that a busy player's history is read by many tasks.  Within an hour a window
finds the last sighting before a moment; from earlier hours only the last sightings of two different games are carried
on, which is enough because at most one game, the one asked about, doesn't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamestream.operators.flatten import flatten_feed

_SIGHTING = ["observed_at", "rating", "id"]


def rating_sightings_by_game(*feeds: DataFrame) -> DataFrame:
    """Distinct (player, id, observed_at, rating) of every side with a name and a rating."""
    rows = None
    for feed in feeds:
        sides = F.explode(F.array(*[F.struct(F.col(c).alias("player"), F.col(f"{c}_rating").alias("rating")) for c in ("white", "black")]))
        found = flatten_feed(feed).select("id", "observed_at", sides.alias("s")).select("s.player", "id", "observed_at", "s.rating")
        rows = found if rows is None else rows.unionByName(found)
    return rows.where("player IS NOT NULL AND rating IS NOT NULL").distinct()


def with_last_of_others(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add the last sighting before each row (``last``) and the last before it from another game than that (``other``).

    Sightings are the rows with a struct in ``sighting``; the rest only ask.
    """
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("last", F.last("sighting", ignorenulls=True).over(before))
    first_of_game = F.col("sighting").isNotNull() & ~F.col("last.id").eqNullSafe(F.col("sighting.id"))
    rows = rows.withColumn("turn", F.when(first_of_game, F.struct(F.col("last").alias("sighting"))))
    return rows.withColumn("other", F.last("turn", ignorenulls=True).over(before)["sighting"]).drop("turn")


def last_rating_before(asked: DataFrame, sightings: DataFrame) -> DataFrame:
    """Add to ``asked`` (player, id, moment, more) the ``rating`` and time ``rated_at`` of the player's last sighting before the moment.

    Sightings in the game ``id`` itself don't count.  Of several ratings at that time the largest wins; without any
    sighting both are null.
    """
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    seen = sightings.select("player", hour(F.col("observed_at")), F.struct(*_SIGHTING).alias("sighting"))
    questions = asked.select("player", hour(F.col("moment")), F.struct("*").alias("question"))
    # Questions come before sightings of the same time, which don't count for them.
    time = F.coalesce("question.moment", "sighting.observed_at")
    near = with_last_of_others(seen.unionByName(questions, allowMissingColumns=True), ["player", "hour"], [time, F.col("sighting").asc_nulls_first()])

    newest = Window.partitionBy("player", "hour").orderBy(F.desc("sighting"))
    by_game = seen.groupBy("player", "hour", "sighting.id").agg(F.max("sighting").alias("sighting"))
    carried = by_game.withColumn("place", F.row_number().over(newest)).where("place <= 2").select("player", "hour", "sighting")
    earlier = with_last_of_others(carried.unionByName(questions.select("player", "hour").distinct(), allowMissingColumns=True),
                                  ["player"], [F.col("hour"), F.col("sighting").asc_nulls_first()])
    earlier = earlier.where("sighting IS NULL").select("player", "hour", F.col("last").alias("early_last"), F.col("other").alias("early_other"))

    own = F.col("question.id")
    pick = lambda last, other: F.when(F.col(f"{last}.id") != own, F.col(last)).otherwise(F.col(other))
    answer = F.coalesce(pick("last", "other"), pick("early_last", "early_other"))
    return (near.where("question IS NOT NULL").join(earlier, ["player", "hour"]).withColumn("answer", answer)
            .select("question.*", F.col("answer.rating").alias("rating"), F.col("answer.observed_at").alias("rated_at")))


def rating_at_game_start(ended: DataFrame, watch: DataFrame, sightings: DataFrame) -> DataFrame:
    """For each side of a finished game: the player's last rating in other games before the game first appeared."""
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("colour"), F.col(c).alias("player")) for c in ("white", "black")]))
    asked = (ended.select("id", sides.alias("s")).select("id", "s.*").where("player IS NOT NULL")
             .join(watch.select("id", F.col("first_seen").alias("moment")), "id"))
    return last_rating_before(asked, sightings).select("id", "colour", "player", F.col("moment").alias("first_seen"), "rating", "rated_at")
