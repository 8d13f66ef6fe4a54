"""Live predictions stored in the index, compared with the games' results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.sources.index import ENDED_INDEX, LIVE_INDEX

# Winner labels in the order the model indexes them (ascending code point order).
LABELS = ("black", "draw", "white")
NOT_PLAYED = ("aborted", "noStart")


def label_of(prediction, labels=LABELS) -> F.Column:
    """Label for a predicted index; null for a null or unknown index."""
    expr = F.lit(None).cast("string")
    for i, label in reversed(list(enumerate(labels))):
        expr = F.when(prediction == F.lit(float(i)), F.lit(label)).otherwise(expr)
    return expr


def last_predictions(docs: DataFrame, labels=LABELS) -> DataFrame:
    """Per finished game: its result and the last live document before its finished document, with the number of those.

    The finished document is the earliest ``chess`` document of the id (then
    smallest doc_id); games aborted or never started are left out.
    """
    fin = (docs.where((F.col("index_name") == ENDED_INDEX) & F.col("id").isNotNull())
           .groupBy("id")
           .agg(F.min(F.struct("indexed_at", "doc_id", "status", "winner", "speed")).alias("f"))
           .select("id", F.col("f.indexed_at").alias("ended_at"), F.col("f.status").alias("status"),
                   F.col("f.winner").alias("winner"), F.col("f.speed").alias("speed"))
           .where(F.col("status").isNull() | ~F.col("status").isin(*NOT_PLAYED)))
    live = docs.where((F.col("index_name") == LIVE_INDEX) & F.col("id").isNotNull()) \
        .select("id", "indexed_at", "doc_id", "prediction", "white_rating", "black_rating")
    last = F.max(F.struct("indexed_at", "doc_id", "prediction", "white_rating", "black_rating")).alias("last")
    per_game = (live.join(fin.select("id", "ended_at"), "id")
                .where(F.col("indexed_at") <= F.col("ended_at"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("live_docs"), last))
    return per_game.join(fin, "id").select(
        "id", "live_docs", F.col("last.prediction").alias("last_prediction"),
        label_of(F.col("last.prediction"), labels).alias("predicted_winner"),
        F.coalesce(F.col("winner"), F.lit("draw")).alias("actual"), "speed",
        F.col("last.white_rating").alias("white_rating"), F.col("last.black_rating").alias("black_rating"))


def predicted_vs_actual(docs: DataFrame, labels=LABELS) -> DataFrame:
    """Per finished game: live documents before its finished document and whether the last one was right."""
    return last_predictions(docs, labels).withColumn("correct", F.coalesce(F.col("predicted_winner") == F.col("actual"), F.lit(False))) \
        .select("id", "live_docs", "last_prediction", "predicted_winner", "actual", "correct", "speed")


def live_prediction_accuracy(compared: DataFrame) -> DataFrame:
    """Games, correct last predictions and accuracy per speed of the finished document."""
    return (compared.groupBy("speed")
            .agg(F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("correct"), True)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("games")))
