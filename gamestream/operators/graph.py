"""Iterative player-graph jobs: connected components and paired-comparison strengths.

Both iterate DataFrame joins and aggregations until they converge.  Every
round's result is written as a table below the shared folder and read back,
so plans, lineage and size estimates stay one round deep and a lost executor
recomputes one round only.  (A checkpointed DataFrame keeps the size estimate
of the plan it came from, and chained joins multiply those estimates.)
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables, keep_partitioned


def player_edges(flat: DataFrame) -> DataFrame:
    """Undirected links between the two named sides of any row, both directions, without repeats."""
    pairs = (flat.where(F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black")))
             .select(F.least("white", "black").alias("a"), F.greatest("white", "black").alias("b")).distinct())
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def player_nodes(flat: DataFrame) -> DataFrame:
    """Every non-null player name on either side."""
    return (flat.select(F.explode(F.array("white", "black")).alias("node"))
            .where(F.col("node").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node of its connected group.

    Each round takes the smallest label among a node and its neighbours, then
    jumps once to the label's own label, which roughly halves the distance to
    the group minimum.  Rounds repeat until no label changes; ``max_rounds`` is
    only a guard against a non-converging input and raises when reached.
    Output: node, component.
    """
    rounds = RoundTables(nodes.sparkSession, "components")
    edges = rounds.write(edges)
    labels = rounds.write(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        from_neighbours = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                           .select(F.col("dst").alias("node"), "label"))
        step = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")))
        new = rounds.write(jumped)
        changed = (new.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def component_sizes(components: DataFrame) -> DataFrame:
    """Each node with its component and the number of nodes in it."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("player"), "component", "size")


def _prior_scale(df: DataFrame, t: float, max_steps: int = 20, eps: float = 1e-12) -> tuple[float, float | None]:
    """Shift t of log-strengths that balances the virtual draws, sum_i tanh((log p_new_i + t) / 2) = 0.

    Newton steps start from ``t``; strengths are rescaled every round, so the
    shift needed is small and one or two steps usually suffice.  The same
    aggregate also returns the largest relative change of the shifted strengths.
    """
    delta = None
    for _ in range(max_steps):
        x = (F.log("p_new") + F.lit(t)) / 2
        shifted = F.col("p_new") * F.lit(math.exp(t))
        f, d, delta = df.agg(F.sum(F.tanh(x)), F.sum(F.lit(0.5) / (F.cosh(x) * F.cosh(x))),
                             F.max(F.abs(shifted - F.col("p")) / F.col("p"))).first()
        if not d:
            break
        step = f / d
        t -= step
        if abs(step) < eps:
            break
    return t, delta


def strength_fit(ended: DataFrame, max_iter: int = 100, tol: float = 1e-6, prior_games: float = 1.0) -> DataFrame:
    """Bradley-Terry strengths per player, fitted iteratively over finished games.

    A game is a comparison between its two named sides; a win scores 1, a game
    without a winner 1/2 to each.  Every player also gets ``prior_games``
    virtual drawn games against a reference player of strength 1, which keeps
    the estimate finite for players who always win or always lose and fixes the
    scale: the result is the posterior mode of the model.  Each round applies
    Newman's fixed-point update (2023),
    p_i = sum_j s_ij p_j / (p_i + p_j) / sum_j (1 - s_ij) / (p_i + p_j),
    with the same fixed point as the classic Zermelo update, then sets the
    common scale exactly: real games do not depend on it, so it solves the
    one-dimensional prior equation sum_i tanh((log p_i + t) / 2) = 0 by Newton
    steps on the per-player table.  Rounds stop when the largest relative
    change is below ``tol``.
    Output: player, games, score, strength (natural log of p), elo (400 log10 p + 1500).
    """
    rounds = RoundTables(ended.sparkSession, "strength-fit")
    games = ended.where(F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black")))
    white_score = F.when(F.col("winner") == "white", 1.0).when(F.col("winner") == "black", 0.0).otherwise(0.5)
    sides = (games.select(F.col("white").alias("player"), F.col("black").alias("opponent"), white_score.alias("score"))
             .unionByName(games.select(F.col("black").alias("player"), F.col("white").alias("opponent"),
                                       (F.lit(1.0) - white_score).alias("score"))))
    # Repeated encounters with one result weigh as one row.
    sides = rounds.write(sides.groupBy("player", "opponent", "score").agg(F.count(F.lit(1)).alias("times")))
    totals = rounds.write(sides.groupBy("player")
                          .agg(F.sum("times").alias("games"), F.sum(F.col("score") * F.col("times")).alias("score")))
    # Start from each player's smoothed win odds, which is already close for most players.
    half_prior = F.lit(0.5 * prior_games)
    strengths = totals.select("player", ((F.col("score") + half_prior) /
                                         (F.col("games") - F.col("score") + half_prior)).alias("p"))
    # Strengths travel between executors, as broadcasts would pass all of them through the driver in every round.
    met = keep_partitioned(sides, "opponent")
    for _ in range(max_iter):
        opp = strengths.select(F.col("player").alias("opponent"), F.col("p").alias("q"))
        pair = F.col("p") + F.col("q")
        sums = (met.join(opp.hint("shuffle_hash"), "opponent").join(strengths.hint("shuffle_hash"), "player")
                .groupBy("player", "p")
                .agg(F.sum(F.col("times") * F.col("score") * F.col("q") / pair).alias("num"),
                     F.sum(F.col("times") * (F.lit(1.0) - F.col("score")) / pair).alias("den")))
        ref = F.lit(1.0) / (F.col("p") + F.lit(1.0))
        new = sums.select("player", "p",
                          ((F.col("num") + half_prior * ref) / (F.col("den") + half_prior * ref)).alias("p_new"))
        new = rounds.write(new)
        shift, delta = _prior_scale(new, 0.0)
        strengths = new.select("player", (F.col("p_new") * F.lit(math.exp(shift))).alias("p"))
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"player strengths did not converge in {max_iter} rounds")
    met.unpersist()
    return (totals.join(strengths, "player")
            .select("player", "games", "score", F.log("p").alias("strength"),
                    (F.lit(400.0) * F.log10("p") + F.lit(1500.0)).alias("elo")))
