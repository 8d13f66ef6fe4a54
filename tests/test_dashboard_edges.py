"""Dashboard panels on hand-written rows: Other buckets, bucket widths and gap filling."""

from __future__ import annotations

from gamestream.operators import dashboard


def test_top_terms_with_other(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), ("z",), (None,)], "t STRING")
    out = [(r["rank"], r["term"], r["is_other"], r["count"]) for r in dashboard.top_terms(df, "t", 2, other=True).collect()]
    assert sorted(out) == [(1, "x", False, 2), (2, "y", False, 1), (3, "Other", True, 1)]


def test_no_other_bucket_when_all_terms_shown(spark):
    df = spark.createDataFrame([("x",), ("y",)], "t STRING")
    assert dashboard.top_terms(df, "t", 3, other=True).count() == 2


def test_share_of_shown_terms(spark):
    df = spark.createDataFrame([("a",)] * 2 + [("b",)] * 1, "t STRING")
    shares = {r["term"]: r["share"] for r in dashboard.with_share(dashboard.top_terms(df, "t", 7)).collect()}
    assert shares == {"a": 66.67, "b": 33.33}


def test_histogram_fills_gaps_with_null(spark):
    df = spark.createDataFrame([(1000,), (1099,), (1300,), (None,)], "r INT")
    out = {r["bucket_start"]: r["count"] for r in dashboard.histogram(df, "r", width=100).collect()}
    assert out == {1000: 2, 1100: None, 1200: None, 1300: 1}


def test_automatic_width_for_one_value(spark):
    df = spark.createDataFrame([(1500,), (1500,)], "r INT")
    out = dashboard.histogram(df, "r").collect()
    assert [(r["bucket_start"], r["width"], r["count"]) for r in out] == [(1500, 1, 2)]


def test_automatic_width_rule(spark):
    df = spark.createDataFrame([(612,), (3189,)], "r INT")
    out = dashboard.histogram(df, "r").collect()
    assert {r["width"] for r in out} == {50}
    assert sum(r["count"] or 0 for r in out) == 2


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([(None,)], "r INT")
    assert dashboard.histogram(df, "r").count() == 0
    assert dashboard.top_terms(spark.createDataFrame([(None,)], "t STRING"), "t", 3, other=True).count() == 0
