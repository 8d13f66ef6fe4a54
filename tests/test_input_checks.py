"""Strict input checks: one JSON object per line, columns by header name, typed columns and null groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamestream.functions.json import is_one_json_object
from gamestream.operators import bodies, dashboard, graph, records
from gamestream.operators.ranking import ordered_positions
from gamestream.sources.training import read_training_csv


def test_glued_and_bracketed_tails_fail(spark):
    texts = {'{"a":1}': True, ' {"a":[1,{"b":2}]} ': True, '{"a":1}{"b":2}': False, '{"type":"ended"},{"b":2}]': False,
             '{"type":"ended"},0] junk': False, '{"a":1},': False, '{"a":1}]': False, '[{"a":1}]': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_one_json_object(F.col("t")).alias("one"))
    assert {r.t: r.one for r in rows.collect()} == texts


def test_one_carriage_return_is_cut(spark):
    rows = spark.createDataFrame([(1, "tv", "blitz", None, 200, "x\r\r\ny\r")], "body_id long, feed string, channel string, fetched_at timestamp, http_status int, body string")
    assert [r.line for r in bodies.body_lines(rows).orderBy("line_no").collect()] == ["x\r", "y"]


def test_large_integers_are_ratings(spark):
    values = ['{"id":"a","white_rating":3000000000}', '{"id":"a","white_rating":1.5}', '{"id":"a","white_rating":"7"}', '{"id":"a"},0] x',
              '{"id":"a","white_rating":123456789012345678901234567890}', '{"id":"a","black_rating":-0}', '{"id":"a","black_rating":1e3}']
    rows = spark.createDataFrame([(i, "all_games", 0, dt.datetime(2026, 6, 1), None, v.encode()) for i, v in enumerate(values)],
                                 "offset long, topic string, partition int, ts timestamp, key binary, value binary")
    assert {r.offset: r.reason for r in records.quarantine_messages(rows).collect()} == {
        1: "bad_rating", 2: "bad_rating", 3: "extra_data", 6: "bad_rating"}


def test_training_columns_follow_the_header(spark, tmp_path):
    path = tmp_path / "games.csv"
    path.write_text("winner,id,white_rating,black_rating,speed,status,white,black,opening_name\nwhite,g1,1500,1400,blitz,mate,a,b,O\n")
    row = read_training_csv(spark, str(path)).first()
    assert (row.id, row.winner, row.white_rating) == ("g1", "white", "1500")


def test_missing_view_columns_have_types(spark):
    view = dashboard.dashboard_view(spark.createDataFrame([("d",)], "doc_id string"))
    assert "void" not in [kind for _, kind in view.dtypes]


def test_null_groups_keep_their_rows(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g string, n int")
    assert sorted((r.n, r.position) for r in ordered_positions(rows, ["g"], ["n"]).collect()) == [(1, 0), (2, 0), (3, 1)]


def test_unfinished_strength_fit_raises(spark):
    games = spark.createDataFrame([("a", "b", "white"), ("b", "c", "white"), ("c", "a", None), ("a", "c", "white")], "white string, black string, winner string")
    with pytest.raises(RuntimeError, match="converge"):
        graph.strength_fit(games, max_iter=1, tol=1e-12)
