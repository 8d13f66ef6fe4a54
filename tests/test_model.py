"""Winner model: cleaning, split, text-ordered rating indices, fits and scoring (rows made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamestream.operators import model, model_choice


def raw(spark, rows):
    cols = ["id", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "winner"]
    return spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in cols))


def test_cleaning_rules(spark):
    rows = [("g1", "blitz", "mate", "a", "b", " 1650", "1650.0", "", " White"),
            ("g2", "blitz", "mate", "a", "", "?", "", "", "draw"),
            ("g3", "blitz", "mate", "a", "b", "+1500", "-7", "", "finished"),
            ("g3", "blitz", "mate", "a", "b", "+1500", "-7", "", None)]
    out = [r.asDict() for r in model.clean_training(raw(spark, rows)).orderBy("id", "winner").collect()]
    assert (out[0]["white_rating"], out[0]["black_rating"], out[0]["winner"]) == (1650, None, "white")
    assert (out[1]["white_rating"], out[1]["black_rating"], out[1]["winner"]) == (None, None, "draw")
    assert [(o["white_rating"], o["black_rating"], o["winner"]) for o in out[2:]] == [(1500, -7, None), (1500, -7, None)]


def test_split_depends_on_id_only(spark):
    ids = spark.range(2000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    a = {r["id"]: r["split"] for r in model.with_split(ids.repartition(1)).collect()}
    b = {r["id"]: r["split"] for r in model.with_split(ids.repartition(7)).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(1500):
        w, b = int(rng.normal(1700, 300)), int(rng.normal(1700, 300))
        p_white = 1 / (1 + np.exp(-(w - b) / 200))
        u = rng.random()
        label = "draw" if u < 0.1 else "white" if u < 0.1 + 0.9 * p_white else "black"
        rows.append((f"t{i}", "blitz", "mate", "a", "b", str(w), str(b), "", label))
    return raw(spark, rows)


def test_rating_indices_follow_text_order(spark):
    rows = [(f"g{i}", "blitz", "mate", "a", "b", r, "1500", "", "white") for i, r in enumerate(["950", "1500", "2400"] * 5)]
    rows = [r for r in rows if model.with_split(spark.createDataFrame([(r[0],)], "id STRING")).first()["split"] == "train"]
    fitted = model.train(raw(spark, rows))
    assert list(fitted.stages[1].labels) == sorted({r[5] for r in rows})
    probe = spark.createDataFrame([("x", 1500), ("y", 2400), ("z", 950), ("u", 1501), ("n", None)],
                                  "id STRING, white_rating INT").withColumn("black_rating", F.lit(1500))
    idx = {r["id"]: r["white_rating_index"] for r in model.score(fitted, probe).collect()}
    labels = list(fitted.stages[1].labels)
    assert idx["x"] == labels.index("1500") and idx["z"] == labels.index("950")
    assert idx["u"] == len(labels) and idx["n"] == len(labels)


def test_penalised_model_and_accuracy(spark, training):
    fitted = model.train(training)
    assert model.fitted_labels(fitted) == ["black", "draw", "white"]
    acc = model.evaluate(fitted, training).first()
    assert acc["test_rows"] > 0 and acc["accuracy"] == pytest.approx(acc["correct"] / acc["test_rows"])
    assert acc["accuracy"] == pytest.approx(model.accuracy(fitted, training))


def test_numeric_fit_matches_newton_solution(spark, training):
    fitted = model.train(training, model.NUMERIC)
    rows = model.labelled_split(training, model.NUMERIC).where(F.col("split") == "train") \
        .select("white_rating", "black_rating", "winner").collect()
    x = np.array([[1.0, r["white_rating"], r["black_rating"]] for r in rows])
    labels = ["black", "draw", "white"]
    coefs = model.coefficients(fitted, spark).orderBy("label_index").collect()
    mu, sd = x[:, 1:].mean(0), x[:, 1:].std(0)
    z = np.column_stack([np.ones(len(x)), (x[:, 1:] - mu) / sd])
    for k, label in enumerate(labels):
        y = np.array([1.0 if r["winner"] == label else 0.0 for r in rows])
        w = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-z @ w))
            h = z.T @ (z * (p * (1 - p))[:, None])
            w -= np.linalg.solve(h, z.T @ (p - y))
        coef = w[1:] / sd
        intercept = w[0] - (w[1:] * mu / sd).sum()
        c = coefs[k]
        assert c["coef_white"] == pytest.approx(coef[0], rel=1e-3, abs=1e-6)
        assert c["coef_black"] == pytest.approx(coef[1], rel=1e-3, abs=1e-6)
        assert c["intercept"] == pytest.approx(intercept, rel=1e-3, abs=1e-4)
    scored = model.score(fitted, spark.createDataFrame([(2400, 1200)], "white_rating INT, black_rating INT"), model.NUMERIC)
    assert scored.first()["predicted_winner"] == "white"


def test_tuning_chooses_by_folds_and_stores_the_winner(spark, training, scratch):
    compared, best = model_choice.tune(training, penalties=(0.3, 0.0))
    rows = {(r["features"], r["penalty"]): r for r in compared.collect()}
    assert len(rows) == 4 and [k for k, r in rows.items() if r["chosen"]] == [(best.config.features, best.config.reg_param)]
    chosen = rows[best.config.features, best.config.reg_param]
    assert chosen["cv_accuracy"] == max(r["cv_accuracy"] for r in rows.values())
    assert best.accuracy == chosen["test_accuracy"] and sum(r["test_accuracy"] is not None for r in rows.values()) == 1
    # The same fold scores by hand for one setting.
    config = model.ModelConfig(reg_param=0.0, features="numeric")
    folds = model.labelled_split(training, config).where("split = 'train'").withColumn(
        "fold", F.floor(F.conv(F.substring(F.md5(F.concat("id", F.lit(":1001"))), 1, 8), 16, 10).cast("long") / 100) % 3)
    shares = []
    for k in range(3):
        fitted = model.build_pipeline(config).fit(folds.where(F.col("fold") != k))
        shares.append(fitted.transform(folds.where(F.col("fold") == k)).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0])
    assert rows["numeric", 0.0]["cv_accuracy"] == pytest.approx(sum(shares) / 3)

    best.save(spark, scratch + "/winner")
    loaded = model_choice.load_model(spark, scratch + "/winner")
    assert (loaded.config, loaded.accuracy) == (best.config, best.accuracy)
    probe = spark.createDataFrame([(2400, 1200), (1200, 2400)], "white_rating INT, black_rating INT")
    assert [r["predicted_winner"] for r in model.score(loaded.fitted, probe, loaded.config).collect()] == ["white", "black"]


def test_backtest_judges_both_models_on_the_last_live_document(spark, training):
    candidate = model_choice.StoredModel(model.train(training, model.NUMERIC), model.NUMERIC, None)
    columns = "doc_id STRING, index_name STRING, indexed_at INT, id STRING, speed STRING, status STRING, winner STRING, white_rating INT, black_rating INT, prediction DOUBLE"
    docs = [("a1", "chess_real_time", 1, "a", "blitz", None, None, 1200, 2400, 2.0), ("a2", "chess_real_time", 2, "a", "blitz", None, None, 2400, 1200, 0.0),
            ("a3", "chess", 3, "a", "blitz", "mate", "white", 1, 1, None), ("a4", "chess_real_time", 4, "a", "blitz", None, None, 1200, 2400, 2.0),
            ("b1", "chess_real_time", 1, "b", "rapid", None, None, None, 1200, 2.0), ("b2", "chess", 3, "b", "rapid", "mate", "white", 1, 1, None),
            ("c1", "chess_real_time", 1, "c", "rapid", None, None, 1200, 2400, None), ("c2", "chess", 3, "c", "rapid", "draw", None, 1, 1, None)]
    tested = model_choice.backtest(spark.createDataFrame(docs, columns), candidate)
    assert sorted(tuple(r) for r in tested.collect()) == [("a", "blitz", "white", "black", "white", False, True), ("c", "rapid", "draw", None, "black", False, False)]
    assert {(r["speed"], r["total"]): (r["games"], r["stored_accuracy"], r["new_accuracy"]) for r in model_choice.compare_models(tested).collect()} == {
        ("blitz", False): (1, 0.0, 1.0), ("rapid", False): (1, 0.0, 0.0), (None, True): (2, 0.0, 0.5)}
