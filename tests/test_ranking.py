"""Positions and running counts within groups against a brute-force ordering."""

from __future__ import annotations

import random

from gamestream.operators.ranking import ordered_positions


def test_positions_match_sorted_order(spark):
    rng = random.Random(7)
    # One hot group holding most rows, as with a very active player.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(20)}", rng.randrange(1000), i, rng.randrange(2))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, t INT, i INT, f INT")
    got = {(r["g"], r["i"]): (r["position"], r["running"])
           for r in ordered_positions(df, ["g"], ["t", "i"], flag_col="f", partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        run = 0
        for pos, r in enumerate(members):
            run += r[3]
            want[(g, r[2])] = (pos, run)
    assert got == want
