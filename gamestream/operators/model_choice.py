"""Choose a winner model by cross-validation, store it, load it, and compare it with stored predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.functions.hashing import hash_bucket
from gamestream.operators import model
from gamestream.operators.lifecycle import RUNNING_STATUSES
from gamestream.operators.predictions import NOT_PLAYED, last_predictions
from gamestream.sources.index import ENDED_INDEX

FEATURES = ("indexed", "numeric")
PENALTIES = (0.3, 0.03, 0.0)
FOLDS = 3


@dataclass(frozen=True)
class StoredModel:
    """A fitted winner model with its settings and held-out accuracy."""

    fitted: PipelineModel
    config: model.ModelConfig
    accuracy: float | None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model below ``folder``; an existing one is never replaced."""
        self.fitted.save(f"{folder}/pipeline")
        row = (self.config.features, self.config.reg_param, self.config.elastic_net, self.config.max_iter, self.accuracy)
        spark.createDataFrame([row], "features STRING, reg_param DOUBLE, elastic_net DOUBLE, max_iter INT, accuracy DOUBLE").coalesce(1).write.json(
            f"{folder}/settings")


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    """The model that ``StoredModel.save`` wrote to ``folder``."""
    row = spark.read.schema("features STRING, reg_param DOUBLE, elastic_net DOUBLE, max_iter INT, accuracy DOUBLE").json(f"{folder}/settings").first()
    config = model.ModelConfig(row.max_iter, row.reg_param, row.elastic_net, row.features)
    return StoredModel(PipelineModel.load(f"{folder}/pipeline"), config, row.accuracy)


def rated(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())


def cross_validate(rows: DataFrame, features: str, penalties: Sequence[float], parallelism: int) -> tuple[list[float], PipelineModel]:
    """Mean accuracy over the folds for each penalty, and the best model fitted on all ``rows`` (ties: the first penalty)."""
    pipeline = model.build_pipeline(model.ModelConfig(features=features))
    grid = ParamGridBuilder().addGrid(pipeline.getStages()[-1].getClassifier().regParam, penalties).build()
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
                            numFolds=FOLDS, foldCol="fold", parallelism=parallelism).fit(rows)
    return [float(share) for share in search.avgMetrics], search.bestModel


def tune(training: DataFrame, penalties: Sequence[float] = PENALTIES, parallelism: int = 4) -> tuple[DataFrame, StoredModel]:
    """Compare rating features and penalties by cross-validation on the training split.

    Returns one row per setting and the winner, fitted on the whole training split.  Folds depend on the game id only.
    The test split is read once, after the choice, for the winner's accuracy.  Of equal settings the first in
    ``FEATURES``, then in ``penalties``, wins.
    """
    base = model.ModelConfig()
    rows = rated(model.labelled_split(training, replace(base, features="numeric")))
    train = rows.where("split = 'train'").withColumn("fold", F.floor(hash_bucket(F.col("id"), model.SPLIT_SEED, 100 * FOLDS) / 100).cast("int")).persist()
    test = rows.where("split = 'test'").persist()
    try:
        found = {features: cross_validate(train, features, penalties, parallelism) for features in FEATURES}
        scores = [(features, penalty, score) for features in FEATURES for penalty, score in zip(penalties, found[features][0])]
        best = max(scores, key=lambda row: row[2])
        fitted = found[best[0]][1]
        size = test.count()
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(fitted.transform(test)) if size else None
        table = [(f, p, s, (f, p) == best[:2], accuracy if (f, p) == best[:2] else None, train.count(), size) for f, p, s in scores]
    finally:
        train.unpersist()
        test.unpersist()
    result = training.sparkSession.createDataFrame(
        table, "features STRING, penalty DOUBLE, cv_accuracy DOUBLE, chosen BOOLEAN, test_accuracy DOUBLE, train_rows BIGINT, test_rows BIGINT")
    return result, StoredModel(fitted, replace(base, reg_param=best[1], features=best[0]), accuracy)


def backtest(docs: DataFrame, candidate: StoredModel) -> DataFrame:
    """What ``candidate`` would have predicted from each game's last live document, beside the stored prediction and the result.

    Both are judged on the same games and the same knowledge; games whose document lacks a rating are left out.
    """
    games = rated(last_predictions(docs)).select(
        "id", "speed", "actual", F.col("predicted_winner").alias("stored_winner"), "white_rating", "black_rating")
    scored = model.score(candidate.fitted, games, candidate.config)
    right = lambda column: F.coalesce(F.col(column) == F.col("actual"), F.lit(False))
    return scored.select("id", "speed", "actual", "stored_winner", F.col("predicted_winner").alias("new_winner"),
                         right("stored_winner").alias("stored_correct"), right("predicted_winner").alias("new_correct"))


def extend_training(training: DataFrame, docs: DataFrame) -> DataFrame:
    """``training`` with a row for each finished game of the index that it lacks.

    A game's first finished document counts.  Games that are running, were never played or have no status are left out.
    Values are written as text as in the training CSV: nulls are empty, and a game without a winner is a draw.
    """
    values = training.columns
    first = F.min(F.struct("indexed_at", "doc_id", *[c for c in values if c != "id"])).alias("first")
    ended = docs.where((F.col("index_name") == ENDED_INDEX) & F.col("id").isNotNull()).groupBy("id").agg(first).select("id", "first.*")
    new = ended.where(~F.col("status").isin(*RUNNING_STATUSES, *NOT_PLAYED)).join(training.select("id"), "id", "left_anti")
    text = [F.coalesce(F.col(c).cast("string"), F.lit("draw" if c == "winner" else "")).alias(c) for c in values]
    return training.unionByName(new.select(*text))


def compare_models(tested: DataFrame) -> DataFrame:
    """Accuracy of both models of a backtest, per speed and in total (``speed`` null and ``total`` true)."""
    share = lambda column: F.avg(F.col(column).cast("int")).alias(column.replace("correct", "accuracy"))
    return tested.rollup("speed").agg((F.grouping("speed") == 1).alias("total"), F.count("*").alias("games"), share("stored_correct"), share("new_correct"))
