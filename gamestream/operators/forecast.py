"""Forecast games when they first appear, from ratings and both players' earlier results.

A forecast uses the game's first tv row and results that were known before it.  A player's results are summed by hour
first, so that a busy player's history is read by many tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamestream.operators.flatten import flatten_feed
from gamestream.operators.predictions import NOT_PLAYED

OUTCOMES = ("white", "draw", "black")
SIDES = ("white", "black")
#: A player's record counts as if so many average games came before it.
AVERAGE_GAMES = 10
_SUMS = ["games", "surplus", "draws"]


def expected_points(rating: Column, other: Column) -> Column:
    """Points that the rating difference promises, a draw being half a point; one half if a rating is missing."""
    return F.coalesce(1 / (1 + F.pow(F.lit(10.0), (other - rating) / 400)), F.lit(0.5))


def played_games(ended: DataFrame, tv: DataFrame) -> DataFrame:
    """Finished games that were played, with ``actual`` result, ``ended_at``, and what their first tv row says."""
    first = F.min(F.struct("observed_at", "speed", *SIDES, "white_rating", "black_rating")).alias("first")
    shown = flatten_feed(tv).groupBy("id").agg(first)
    played = ended.where(~F.col("status").isin(*NOT_PLAYED)).select(
        "id", F.coalesce("winner", F.lit("draw")).alias("actual"), F.col("observed_at").alias("ended_at"))
    return played.join(shown, "id").select("id", "actual", "ended_at", F.col("first.observed_at").alias("first_seen"), "first.speed",
                                           *[F.col(f"first.{c}") for c in (*SIDES, "white_rating", "black_rating")])


def results_by_player(games: DataFrame) -> DataFrame:
    """One row per named side of a game: ``player``, when it ended (``at``), points beyond the expected ones and draws."""
    def side(me: str, other: str) -> Column:
        points = F.when(F.col("actual") == me, 1.0).when(F.col("actual") == other, 0.0).otherwise(0.5)
        return F.struct(F.col(me).alias("player"), F.lit(1).alias("games"), (F.col("actual") == "draw").cast("int").alias("draws"),
                        (points - expected_points(F.col(f"{me}_rating"), F.col(f"{other}_rating"))).alias("surplus"))
    return games.select(F.col("ended_at").alias("at"), F.explode(F.array(side(*SIDES), side(*SIDES[::-1]))).alias("s")).select(
        "at", "s.*").where("player IS NOT NULL")


def earlier_results(games: DataFrame) -> DataFrame:
    """Per game ``id`` and ``side``: the sums of its player's results in games that had ended before it appeared."""
    asked = games.select("id", F.col("first_seen").alias("at"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("side"), F.col(c).alias("player")) for c in SIDES])).alias("s")).select("id", "at", "s.*").where("player IS NOT NULL")
    events = results_by_player(games).unionByName(asked, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    same_hour = Window.partitionBy("player", "hour").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = events.select("*", *[F.sum(c).over(same_hour).alias(f"near_{c}") for c in _SUMS]).where("id IS NOT NULL")
    hours = events.groupBy("player", "hour").agg(*[F.sum(c).alias(c) for c in _SUMS])
    past = Window.partitionBy("player").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("player", "hour", *[F.sum(c).over(past).alias(f"past_{c}") for c in _SUMS])
    return near.join(before, ["player", "hour"]).select("id", "side", *[
        (F.coalesce(f"near_{c}", F.lit(0)) + F.coalesce(f"past_{c}", F.lit(0))).alias(c) for c in _SUMS])


def with_features(games: DataFrame) -> DataFrame:
    """Add the vector ``features``: rating gap, its size, whether a rating is missing, speed, form and draws of both players."""
    per_game = earlier_results(games).groupBy("id").agg(
        *[F.sum(F.when(F.col("side") == c, F.col("surplus") / (F.col("games") + AVERAGE_GAMES))).alias(f"{c}_form") for c in SIDES],
        (F.sum("draws") / (F.sum("games") + AVERAGE_GAMES)).alias("drawn"))
    gap = F.coalesce((F.col("white_rating") - F.col("black_rating")) * (math.log(10) / 400), F.lit(0.0))
    gap = F.greatest(F.least(gap, F.lit(6.0)), F.lit(-6.0))
    unrated = (F.col("white_rating").isNull() | F.col("black_rating").isNull()).cast("double")
    known = lambda column: F.coalesce(column, F.lit(0.0))
    values = [gap, F.abs(gap), unrated, known((F.col("speed") == "rapid").cast("double")),
              known(F.col("white_form")) - known(F.col("black_form")), known(F.col("drawn"))]
    return games.join(per_game, "id", "left").withColumn("features", array_to_vector(F.array(*values))).drop("white_form", "black_form", "drawn")


def fit_forecast(games: DataFrame) -> LogisticRegressionModel:
    """A multinomial regression of ``actual`` on ``features``.

    One made-up even game per outcome joins the fit, so that no outcome is ever impossible.
    """
    label = F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("actual")) - 1
    rows = games.where(F.col("actual").isin(*OUTCOMES)).select(label.cast("double").alias("label"), "features")
    even = games.sparkSession.range(len(OUTCOMES)).select(F.col("id").cast("double").alias("label"), array_to_vector(
        F.array_repeat(F.lit(0.0), 6)).alias("features"))
    return LogisticRegression(family="multinomial", regParam=1e-3).fit(rows.unionByName(even))


def forecast(model: LogisticRegressionModel, games: DataFrame) -> DataFrame:
    """Each game with the probabilities ``p_white``, ``p_draw`` and ``p_black``."""
    chances = vector_to_array("probability")
    return model.transform(games).select("id", "first_seen", "actual", *[chances[i].alias(f"p_{o}") for i, o in enumerate(OUTCOMES)])


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: ``games``, ``accuracy`` of the likeliest outcome and ``log_loss``, the mean -ln of the actual outcome's probability."""
    chance = F.coalesce(*[F.when(F.col("actual") == o, F.col(f"p_{o}")) for o in OUTCOMES])
    best = F.greatest(*[f"p_{o}" for o in OUTCOMES])
    return forecasts.agg(F.count("*").alias("games"), F.avg((chance == best).cast("int")).alias("accuracy"), F.avg(-F.ln(chance)).alias("log_loss"))
