"""Connected components against a breadth-first search; the strength fit at a stationary point."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from gamestream.operators import graph


def test_components_match_breadth_first_search(spark):
    rng = random.Random(3)
    names = [f"p{i:03d}" for i in range(120)]
    # A long chain plus random links and lone players.
    pairs = [(names[i], names[i + 1]) for i in range(0, 40)] + \
            [(rng.choice(names[40:100]), rng.choice(names[40:100])) for _ in range(50)]
    flat = spark.createDataFrame(pairs + [(n, None) for n in names[100:]], "white STRING, black STRING")
    comps = {r["player"]: (r["component"], r["size"]) for r in
             graph.component_sizes(graph.connected_components(graph.player_nodes(flat), graph.player_edges(flat))).collect()}
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    present = {n for pair in pairs for n in pair} | set(names[100:])
    want, seen = {}, set()
    for n in sorted(present):
        if n in seen:
            continue
        group, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in group:
                    group.add(m)
                    todo.append(m)
        seen |= group
        for m in group:
            want[m] = (min(group), len(group))
    assert comps == want


def test_strength_fit_is_posterior_mode(spark):
    rng = random.Random(5)
    players = [f"q{i}" for i in range(8)]
    truth = {p: rng.uniform(-1, 1) for p in players}
    games = []
    for _ in range(300):
        a, b = rng.sample(players, 2)
        pa = 1 / (1 + math.exp(truth[b] - truth[a]))
        u = rng.random()
        games.append((a, b, "white" if u < pa * 0.9 else "black" if u > 1 - (1 - pa) * 0.9 else None))
    df = spark.createDataFrame(games, "white STRING, black STRING, winner STRING")
    fit = {r["player"]: r["strength"] for r in graph.strength_fit(df, tol=1e-9, max_iter=300).collect()}
    # At the posterior mode the gradient of the log posterior vanishes for every player:
    # score + 1/2 (virtual draw) = expected score against opponents and the strength-1 reference.
    theta = {name: fit[name] for name in players}
    for name in players:
        expected = sum(1 / (1 + math.exp(theta[b if a == name else a] - theta[name]))
                       for a, b, _ in games if name in (a, b))
        score = sum((1.0 if w == "white" else 0.5 if w is None else 0.0) if a == name else
                    (1.0 if w == "black" else 0.5 if w is None else 0.0)
                    for a, b, w in games if name in (a, b))
        grad = score + 0.5 - expected - 1 / (1 + math.exp(-theta[name]))
        assert abs(grad) < 1e-5, (name, grad)


def test_strengths_do_not_pass_through_the_driver(spark, written_plans):
    games = spark.createDataFrame([("a", "b", "white"), ("b", "c", "white"), ("c", "a", None)], "white STRING, black STRING, winner STRING")
    assert graph.strength_fit(games, tol=1e-3).count() == 3
    assert any("Join" in plan for plan in written_plans) and not any("Broadcast" in plan for plan in written_plans)
