"""Jobs that train, evaluate and apply the winner model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.operators import forecast, lifecycle, model, model_choice, records
from gamestream.plans import tables
from gamestream.session import RoundTables, run_dir
from gamestream.sources.training import read_training_csv, write_training_csv

FORECASTS_FROM = "2026-06-22 00:00:00"


def _store(spark: SparkSession, stored: model_choice.StoredModel) -> model_choice.StoredModel:
    """Save a model below the shared folder, tell the user where and how good it is, and load it as later jobs do."""
    folder = run_dir(spark, "winner-model")
    stored.save(spark, folder)
    print(f"winner model: held-out accuracy {stored.accuracy}, stored in {folder}")
    return model_choice.load_model(spark, folder)


def scan_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled games with cleaned ratings and labels, repeats kept."""
    return model.clean_training(tables.training_games(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split of every training row by a hash of its id."""
    rows = model.with_split(model.clean_training(tables.training_games(spark, tables_dir)))
    return rows.select("id", "split")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner labels and their indices as fitted on the training split."""
    fitted = model.fit_features(tables.training_games(spark, tables_dir))
    labels = model.fitted_labels(fitted)
    return spark.createDataFrame([(x, float(i)) for i, x in enumerate(labels)], "label STRING, label_index DOUBLE")


def index_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating texts per side and their category indices as fitted on the training split."""
    fitted = model.fit_features(tables.training_games(spark, tables_dir))
    rows = []
    for side, stage in (("white", fitted.stages[1]), ("black", fitted.stages[2])):
        rows.extend((side, text, float(i)) for i, text in enumerate(stage.labels))
    return spark.createDataFrame(rows, "side STRING, rating_text STRING, rating_index DOUBLE")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two rating indices and the label index of every labelled training row."""
    training = tables.training_games(spark, tables_dir)
    fitted = model.fit_features(training)
    rows = model.labelled_split(training)
    out = fitted.transform(rows)
    return out.select("id", "split", "white_rating_index", "black_rating_index", F.col("label").alias("label_index"))


def train_winner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the penalised one-vs-rest model, one row per label; the model is stored with its held-out accuracy."""
    training = tables.training_games(spark, tables_dir)
    fitted = model.train(training)
    accuracy = model.evaluate(fitted, training).first()["accuracy"]
    return model.coefficients(_store(spark, model_choice.StoredModel(fitted, model.ModelConfig(), accuracy)).fitted, spark)


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the winner model."""
    training = tables.training_games(spark, tables_dir)
    return model.evaluate(model.train(training), training)


def train_numeric_winner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the unpenalised model on numeric ratings."""
    fitted = model.train(tables.training_games(spark, tables_dir), model.NUMERIC)
    return model.coefficients(fitted, spark)


def tune_winner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each setting of the winner model; the best one is stored with its held-out accuracy."""
    compared, best = model_choice.tune(tables.training_games(spark, tables_dir))
    _store(spark, best)
    return compared


def backtest_winner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past live games as the numeric model would have called them, beside the stored predictions and the results."""
    training = tables.training_games(spark, tables_dir)
    fitted = model.train(training, model.NUMERIC)
    accuracy = model.evaluate(fitted, training, model.NUMERIC).first()["accuracy"]
    candidate = _store(spark, model_choice.StoredModel(fitted, model.NUMERIC, accuracy))
    tested = model_choice.backtest(tables.index_docs(spark, tables_dir), candidate)
    model_choice.compare_models(tested).orderBy("total", "speed").show()
    return tested.drop("speed")


def retrain_on_new_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training games with the watched ones added; the model fitted on them is stored with its held-out accuracy."""
    extended = model_choice.extend_training(tables.training_games(spark, tables_dir), tables.index_docs(spark, tables_dir))
    path = run_dir(spark, "training-csv")
    write_training_csv(extended, path)
    training = read_training_csv(spark, path)
    fitted = model.train(training)
    _store(spark, model_choice.StoredModel(fitted, model.ModelConfig(), model.evaluate(fitted, training).first()["accuracy"]))
    return extended


def forecast_winners(spark: SparkSession, tables_dir: str, test_from: str = FORECASTS_FROM) -> DataFrame:
    """Forecasts of the games first seen since ``test_from``, by a model of the games that had ended before."""
    tv, export = tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir)
    work = RoundTables(spark, "forecasts")
    games = work.write(forecast.with_features(work.write(forecast.played_games(lifecycle.ended_records(tv, export), tv))))
    start = F.lit(test_from).cast("timestamp")
    fitted = forecast.fit_forecast(games.where(F.col("ended_at") < start))
    forecasts = forecast.forecast(fitted, games.where(F.col("first_seen") >= start))
    forecast.forecast_quality(forecasts).show()
    return forecasts


def score_live_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted winner of every live game message."""
    fitted = model.train(tables.training_games(spark, tables_dir))
    live = records.decode_live(tables.messages(spark, tables_dir, records.LIVE_TOPIC))
    scored = model.score(fitted, live.drop("status"))
    return scored.select("offset", "id", "speed", "white", "black", "white_rating", "black_rating",
                         "prediction", "predicted_winner")


# DuckDB reference SQL over the tables registered as views under their own names.

TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5(id || ':1001'), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM training_games"""

SCAN_TRAINING_CSV_SQL = """
SELECT id, speed, white, black,
       CASE WHEN regexp_matches(trim(white_rating, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(white_rating, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS white_rating,
       CASE WHEN regexp_matches(trim(black_rating, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(black_rating, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS black_rating,
       CASE WHEN lower(trim(winner, ' ' || chr(9) || chr(10) || chr(13))) IN ('white', 'black', 'draw')
            THEN lower(trim(winner, ' ' || chr(9) || chr(10) || chr(13))) END AS winner
FROM training_games"""

RETRAIN_ON_NEW_RESULTS_SQL = """
SELECT * FROM training_games
UNION ALL
SELECT id, coalesce(speed, ''), status, coalesce(white, ''), coalesce(black, ''), coalesce(CAST(white_rating AS VARCHAR), ''),
       coalesce(CAST(black_rating AS VARCHAR), ''), coalesce(opening_name, ''), coalesce(winner, 'draw')
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY indexed_at, doc_id) AS n FROM index_docs WHERE index_name = 'chess' AND id IS NOT NULL)
WHERE n = 1 AND status NOT IN ('started', 'aborted', 'noStart') AND id NOT IN (SELECT id FROM training_games)"""
