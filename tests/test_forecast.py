"""Forecasts, the day-by-day load and the extended training file on made-up games and against simple rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gamestream.operators import daily_load, forecast, lifecycle
from gamestream.plans import model
from gamestream.sources.training import read_training_csv, write_training_csv
from tests.conftest import tables_dir
from tests.rows import feed, game


def test_forecasts_are_as_good_as_the_rating_formula(spark):
    made = {r.id: r for r in model.forecast_winners(spark, tables_dir("sf0.1")).collect()}
    assert all(min(r.p_white, r.p_draw, r.p_black) > 0 and r.p_white + r.p_draw + r.p_black == pytest.approx(1) for r in made.values())
    feeds = [spark.read.parquet(f"{tables_dir('sf0.1')}/{name}.parquet") for name in ("tv_polls", "export_polls")]
    games = forecast.played_games(lifecycle.ended_records(*feeds), feeds[0]).collect()
    start = dt.datetime(2026, 6, 22)
    assert set(made) == {g.id for g in games if g.first_seen >= start}
    past = [g for g in games if g.ended_at < start]
    draws = sum(g.actual == "draw" for g in past) / len(past)
    ours, rule = [], []
    for g in games:
        if g.id in made and g.white_rating is not None and g.black_rating is not None:
            white = (1 - draws) / (1 + 10 ** ((g.black_rating - g.white_rating) / 400))
            rule.append(-math.log({"draw": draws, "white": white, "black": 1 - draws - white}[g.actual]))
            ours.append(-math.log(made[g.id][f"p_{g.actual}"]))
    assert len(ours) >= 500 and sum(ours) / len(ours) <= sum(rule) / len(rule) + 0.02


def test_only_results_known_before_count(spark):
    tv = feed(spark, [game("a", 0), game("b", 10, white="b1", black="w1"), game("c", 20), game("d", 200, black="new")])
    ended = feed(spark, [game("a", 10, "mate", winner="white"), game("b", 19, "draw"), game("c", 30, "mate", winner="black")])
    late = feed(spark, [game("d", 210, "mate", winner="black", black="new")])
    games = forecast.played_games(lifecycle.ended_records(tv, ended.unionByName(late)), tv)
    known = {(r.id, r.side): (r.games, r.draws, r.surplus) for r in forecast.earlier_results(games).collect()}
    # Game a ends at the minute in which b appears, so b doesn't know it.
    assert known[("b", "white")] == known[("a", "white")] == known[("d", "black")] == (0, 0, 0.0)
    assert known[("c", "white")] == (2, 1, 0.5) and known[("c", "black")] == (2, 1, -0.5)
    assert known[("d", "white")] == (3, 1, 0.0)


def test_forecast_without_past_games_is_even(spark):
    empty = feed(spark, [])
    games = forecast.with_features(forecast.played_games(lifecycle.ended_records(empty, empty), empty))
    tv = feed(spark, [game("a", 0, white=None, wr=None)])
    asked = forecast.with_features(forecast.played_games(lifecycle.ended_records(tv, feed(spark, [game("a", 5, "draw")])), tv))
    row = forecast.forecast(forecast.fit_forecast(games), asked).first()
    assert [row.p_white, row.p_draw, row.p_black] == pytest.approx([1 / 3] * 3)


def test_late_rows_revise_earlier_days_and_reloads_change_nothing(spark, scratch):
    day = 24 * 60
    tv = feed(spark, [game("a", day), game("a", 5, lag_minutes=2 * day), game("b", 0)])
    export = feed(spark, [game("a", 10, "mate"), game("a", day + 10, "mate"), game("b", 20, "mate"), game("b", 20, "mate")])
    path = f"{scratch}/known"
    daily_load.create_known_games(spark, path)
    days = daily_load.landing_days(tv, export)
    assert days == [dt.date(2026, 6, n) for n in (1, 2, 3)]
    want = {(days[0], days[0], 1, 1), (days[1], days[1], 1, 1), (days[2], days[0], 2, 1), (days[2], days[1], 0, -1)}
    for again in ([], [days[0]], days):
        for loaded in again or days:
            daily_load.load_day(tv, export, path, loaded)
        assert {tuple(r) for r in daily_load.revised_counts(daily_load.known_games(spark, path)).collect()} == want


def test_training_csv_keeps_odd_text(spark, scratch):
    odd = ['say "hi", then\\', " two\nlines ", "a,b", None, '"', "\\"]  # made up
    rows = spark.createDataFrame([(str(i), "blitz", "mate", v, v, "1500", "", "x", "draw") for i, v in enumerate(odd)],
                                 "id STRING, speed STRING, status STRING, white STRING, black STRING, white_rating STRING, "
                                 "black_rating STRING, opening_name STRING, winner STRING")
    write_training_csv(rows, f"{scratch}/training-csv")
    assert {r.id: r.white for r in read_training_csv(spark, f"{scratch}/training-csv").collect()} == dict(zip(map(str, range(9)), odd))
