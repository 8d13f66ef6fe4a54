"""Ratings, influence and reach of players against plain computations over made-up games."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gamestream.operators import daily_reach, influence, opening_sequences, player_groups, rating_fit
from gamestream.sources.feeds import read_feed
from tests.conftest import tables_dir
from tests.rows import feed, game


@pytest.fixture(scope="module")
def games():
    chance = random.Random(4)
    names = [f"p{i}" for i in range(25)]
    rows = [(a, b, chance.choice(["white", "black", "white", None])) for a, b in (chance.sample(names, 2) for _ in range(120))]
    return rows + [("busy", n, "white") for n in names[:15]] + [("p1", "p1", "white"), (None, "p2", "black"), ("p3", None, "white"), ("solo", "p4", None)]


@pytest.fixture(scope="module")
def pairs(spark, games):
    return rating_fit.won_pairs(spark.createDataFrame(games, "white STRING, black STRING, winner STRING")).persist()


def decided(games):
    """(winner, loser) of every game that counts."""
    return [(w, b) if r == "white" else (b, w) for w, b, r in games if r and w and b and w != b]


def test_fitted_ratings_maximise_the_posterior(spark, games, pairs):
    results = decided(games)
    names = sorted({n for pair in results for n in pair})
    place, slope = {n: i for i, n in enumerate(names)}, np.log(10) / 400
    at = np.zeros(len(names))
    for _ in range(30):
        pull, bend = -at / 350 ** 2, np.eye(len(names)) / 350 ** 2
        for winner, loser in results:
            i, j = place[winner], place[loser]
            lost = 1 / (1 + np.exp(slope * (at[i] - at[j])))
            pull[i] += slope * lost
            pull[j] -= slope * lost
            bend[np.ix_([i, j], [i, j])] += slope ** 2 * lost * (1 - lost) * np.array([[1, -1], [-1, 1]])
        at += np.linalg.solve(bend, pull)
    latest = spark.createDataFrame([("p0", 1500), ("p1", 1900), ("stranger", 5)], "player STRING, rating INT")
    ended = spark.createDataFrame(games, "white STRING, black STRING, winner STRING")
    found = {r["player"]: r for r in rating_fit.strength_vs_rating(ended, latest).collect()}
    assert set(found) == set(names)
    for name in names:
        assert found[name]["fitted_rating"] == pytest.approx(1700 + at[place[name]], abs=0.3)
        assert found[name]["games"] == sum(name in pair for pair in results)
    assert found["p0"]["gap"] == pytest.approx(found["p0"]["fitted_rating"] - 1500) and found["p5"]["gap"] is None


def test_influence_balances(games, pairs):
    results = decided(games)
    names = sorted({n for pair in results for n in pair})
    losses = {n: sum(loser == n for _, loser in results) for n in names}
    flow = np.full((len(names), len(names)), 0.15 / len(names))
    for j, name in enumerate(names):
        if not losses[name]:
            flow[:, j] += 0.85 / len(names)
    for winner, loser in results:
        flow[names.index(winner), names.index(loser)] += 0.85 / losses[loser]
    want = np.linalg.matrix_power(flow, 200) @ np.full(len(names), 1 / len(names))
    rows = {r["player"]: r for r in influence.player_influence(pairs).collect()}
    assert set(rows) == set(names) and sum(r["influence"] for r in rows.values()) == pytest.approx(1)
    assert losses["busy"] == 0
    for name, value in zip(names, want):
        assert rows[name]["influence"] == pytest.approx(value, rel=5e-3)
        assert (rows[name]["wins"], rows[name]["losses"]) == (sum(w == name for w, _ in results), losses[name])


@pytest.mark.parametrize("fit", [rating_fit.fitted_ratings, influence.player_influence])
def test_players_do_not_pass_through_the_driver(spark, written_plans, fit):
    games = spark.createDataFrame([("a", "b", "white"), ("b", "c", "white"), ("c", "a", "white")], "white STRING, black STRING, winner STRING")
    assert fit(rating_fit.won_pairs(games)).count() == 3
    assert any("Join" in plan for plan in written_plans) and not any("Broadcast" in plan for plan in written_plans)


def test_no_decided_games(spark):
    pairs = rating_fit.won_pairs(spark.createDataFrame([("a", "b", None)], "white STRING, black STRING, winner STRING"))
    assert influence.player_influence(pairs).count() == 0 == rating_fit.fitted_ratings(pairs).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spans_of_days_from_stored_sketches(spark, scratch, scale):
    tv = read_feed(spark, f"{tables_dir(scale)}/tv_polls.parquet")
    path = f"{scratch}/reach-{scale}"
    daily_reach.store_day_sketches(tv.where("observed_at < '2026-06-20'"), path)
    before = {f for f in spark.read.parquet(path).inputFiles()}
    daily_reach.store_day_sketches(tv.where("observed_at >= '2026-06-20'"), path)
    sketches = spark.read.parquet(path)
    assert before < set(sketches.inputFiles())
    seen = {}
    for day, *names in tv.selectExpr("to_date(observed_at)", "players.white.user.name AS w", "players.black.user.name AS b").distinct().collect():
        seen.setdefault(day, set()).update(n for n in names if n is not None)
    rows = daily_reach.distinct_players_any_range(sketches).collect()
    assert len(rows) == len(seen) * (len(seen) + 1) // 2
    for first, last, players in rows:
        exact = len(set().union(*(names for day, names in seen.items() if first <= day <= last)))
        assert abs(players - exact) <= max(1, 0.05 * exact)


def test_days_without_names_count_nobody(spark, scratch):
    tv = feed(spark, [game("a", 0, white=None, black=None)])
    daily_reach.store_day_sketches(tv, scratch + "/reach-none")
    assert [r["players"] for r in daily_reach.distinct_players_any_range(spark.read.parquet(scratch + "/reach-none")).collect()] == [0]


def test_sequences_of_openings_equal_brute_force(spark):
    chance = random.Random(6)
    rows = [(f"g{i:03d}", i // 2, *chance.choices(["a", "b", "c", "d", "e", None], k=2), chance.choice(["X", "X", "Y", "Z", None])) for i in range(150)]
    ended = spark.createDataFrame(rows, "id STRING, observed_at INT, white STRING, black STRING, opening_name STRING")
    holders = {}
    for player in "abcde":
        played = [opening for _, _, white, black, opening in rows if opening and player in (white, black)]
        for i in range(len(played)):
            for j in range(i + 2, len(played) + 1):
                holders.setdefault(tuple(played[i:j]), set()).add(player)
    for share in (0.01, 0.6):
        want = {run: len(names) for run, names in holders.items() if len(names) >= (2 if share < 0.1 else 3)}
        got = {tuple(r["openings"]): r["players"] for r in opening_sequences.opening_sequences(ended, share).collect()}
        assert got == want and max(map(len, want)) > 2
    assert opening_sequences.opening_sequences(ended.limit(0)).count() == 0


@pytest.mark.parametrize("least", [0.5, 0.6, 0.75])
def test_similar_repertoires_over_many_blocks_equal_brute_force(spark, monkeypatch, least):
    for name, size in (("BLOCK_SETS", 40), ("ROWS", 7), ("COLUMNS", 5)):
        monkeypatch.setattr(player_groups, name, size)
    chance = random.Random(9)
    openings = {f"p{i:03d}": {f"o{int(chance.paretovariate(0.6)) % 60}" for _ in range(chance.choice([6, 9, 14, 60]))} for i in range(200)}
    openings |= {"twin": openings["p003"], "alone": {"x1", "x2", "x3", "x4", "x5"}}
    rows = [(player, opening) for player, played in openings.items() for opening in played for _ in range(2)]
    found = player_groups.similar_repertoires(spark.createDataFrame(rows, "player STRING, opening_name STRING"), min_similarity=least).collect()
    sets = {player: played for player, played in openings.items() if len(played) >= 5}
    want = {(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b}
    assert sorted(map(tuple, found)) == sorted(row for row in want if row[3] >= least) and len(found) > 5
