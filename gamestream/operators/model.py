"""Winner model: rating features, a one-vs-rest logistic regression, evaluation and scoring.

The model keeps the configuration the dashboard pipeline was built with: each side's rating is a
category indexed by its text order (so '950' ranks above '2400'), the two
indices form the feature vector, and a one-vs-rest binary logistic regression
with 100 iterations, penalty 0.3 and elastic-net mix 0.8 predicts black, draw
or white.  Fitting runs on MLlib, distributed over the training split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.functions.hashing import split_label
from gamestream.functions.text import clean_int, clean_label

SPLIT_SEED = 1001
TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class ModelConfig:
    """Logistic-regression settings and the kind of rating features."""

    max_iter: int = 100
    reg_param: float = 0.3
    elastic_net: float = 0.8
    features: str = "indexed"


NUMERIC = ModelConfig(reg_param=0.0, elastic_net=0.0, features="numeric")


def clean_training(raw: DataFrame) -> DataFrame:
    """Training rows with integer ratings and a lower-case label (null when not white, black or draw)."""
    return raw.select("id", "speed", "white", "black",
                      clean_int(F.col("white_rating")).alias("white_rating"),
                      clean_int(F.col("black_rating")).alias("black_rating"),
                      clean_label(F.col("winner")).alias("winner"))


def with_split(rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` (train or test) from a hash of the id, so it never depends on partitioning."""
    return rows.withColumn("split", split_label(F.col("id"), train_fraction, seed))


def rating_text(rows: DataFrame) -> DataFrame:
    """Ratings written as decimal text, the categories the indexed model learns."""
    return (rows.withColumn("white_rating_text", F.col("white_rating").cast("string"))
            .withColumn("black_rating_text", F.col("black_rating").cast("string")))


def build_pipeline(config: ModelConfig = ModelConfig()) -> Pipeline:
    """Label index, feature stages and the one-vs-rest classifier, unfitted."""
    label = StringIndexer(inputCol="winner", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    if config.features == "indexed":
        stages = [
            StringIndexer(inputCol="white_rating_text", outputCol="white_rating_index",
                          stringOrderType="alphabetAsc", handleInvalid="keep"),
            StringIndexer(inputCol="black_rating_text", outputCol="black_rating_index",
                          stringOrderType="alphabetAsc", handleInvalid="keep"),
            VectorAssembler(inputCols=["white_rating_index", "black_rating_index"], outputCol="features"),
        ]
    else:
        stages = [VectorAssembler(inputCols=["white_rating_d", "black_rating_d"], outputCol="features",
                                  handleInvalid="skip")]
    lr = LogisticRegression(maxIter=config.max_iter, regParam=config.reg_param, elasticNetParam=config.elastic_net)
    return Pipeline(stages=[label, *stages, OneVsRest(classifier=lr)])


def model_input(rows: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Columns the pipeline reads: rating texts for indexed features, doubles for numeric ones."""
    rows = rating_text(rows)
    if config.features == "numeric":
        rows = (rows.withColumn("white_rating_d", F.col("white_rating").cast("double"))
                .withColumn("black_rating_d", F.col("black_rating").cast("double")))
    return rows


def labelled_split(training: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Cleaned training rows with a label and their split; numeric features also need both ratings."""
    rows = with_split(clean_training(training)).where(F.col("winner").isNotNull())
    if config.features == "numeric":
        rows = rows.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    return model_input(rows, config)


def train(training: DataFrame, config: ModelConfig = ModelConfig()) -> PipelineModel:
    """Fit the pipeline on the training split only; null labels are dropped before fitting."""
    rows = labelled_split(training, config).where(F.col("split") == "train")
    rows = rows.persist()
    try:
        return build_pipeline(config).fit(rows)
    finally:
        rows.unpersist()


def fit_features(training: DataFrame, config: ModelConfig = ModelConfig()) -> PipelineModel:
    """Fit the label and feature stages on the training split, without the classifier."""
    stages = build_pipeline(config).getStages()[:-1]
    return Pipeline(stages=stages).fit(labelled_split(training, config).where(F.col("split") == "train"))


def fitted_labels(model: PipelineModel) -> list[str]:
    """Winner labels in index order, as fitted."""
    return list(model.stages[0].labels)


def classifier(model: PipelineModel):
    return model.stages[-1]


def coefficients(model: PipelineModel, spark) -> DataFrame:
    """One row per label: its binary model's intercept and the two coefficients."""
    labels = fitted_labels(model)
    rows = []
    for k, binary in enumerate(classifier(model).models):
        w = binary.coefficients.toArray().tolist()
        rows.append((labels[k], float(k), float(binary.intercept), float(w[0]), float(w[1])))
    return spark.createDataFrame(rows, "label STRING, label_index DOUBLE, intercept DOUBLE, coef_white DOUBLE, coef_black DOUBLE")


def evaluate(model: PipelineModel, training: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Held-out accuracy on the test split: test_rows, correct, accuracy (null without test rows)."""
    test = labelled_split(training, config).where(F.col("split") == "test")
    scored = model.transform(test)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.count(F.when(F.col("prediction") == F.col("label"), True)).alias("correct")) \
        .withColumn("accuracy", F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")))


def accuracy(model: PipelineModel, training: DataFrame, config: ModelConfig = ModelConfig()) -> float:
    """Held-out accuracy as MLlib's evaluator computes it."""
    test = labelled_split(training, config).where(F.col("split") == "test")
    scored = model.transform(test)
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)


def score(model: PipelineModel, games: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Predict the winner of unlabelled games; adds ``prediction`` and a readable ``predicted_winner``."""
    labels = fitted_labels(model)
    rows = model_input(games.withColumn("winner", F.lit(None).cast("string")), config)
    scored = model.transform(rows)
    names = F.array(*[F.lit(x) for x in labels])
    idx = F.col("prediction").cast("int")
    readable = F.when((F.col("prediction") >= 0) & (idx < len(labels)), F.element_at(names, idx + 1))
    return scored.withColumn("predicted_winner", readable)
