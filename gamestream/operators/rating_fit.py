"""Player strengths on the site's rating scale, fitted from finished results with a Gaussian prior.

A Newton step solves one linear system over the table of pairs by conjugate gradients, so the work per round is a join
and an aggregation, and the driver only sees a few sums: joins shuffle, since a broadcast would pass all players through
it.  Rounds are written as tables, which keeps plans short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables, keep_partitioned

#: A difference of this many points means odds of ten to one.
SCALE = 400.0
PRIOR_POINTS = 350.0


def won_pairs(ended: DataFrame) -> DataFrame:
    """For each player and opponent who met in a decided game: ``games`` and ``wins`` of the player."""
    decided = ended.where(F.col("winner").isin("white", "black") & (F.col("white") != F.col("black")))
    sides = F.explode(F.array(*[F.struct(F.col(a).alias("player"), F.col(b).alias("opponent"), (F.col("winner") == a).alias("won"))
                                for a, b in (("white", "black"), ("black", "white"))]))
    return decided.select(sides.alias("s")).select("s.*").groupBy("player", "opponent").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))


def _solve(weights: DataFrame, start: DataFrame, tolerance: float, max_rounds: int) -> tuple[DataFrame, float]:
    """Newton's step ``z`` per player by conjugate gradients, and its largest entry; a far step needs no more than its first digits.

    ``start`` has ``player``, ``at``, the system's diagonal ``d`` and its right side ``r``; ``weights`` has the rest.
    """
    tables = RoundTables(weights.sparkSession, "rating-fit-solve", keep=1)
    weights = keep_partitioned(weights.select("player", "opponent", "w"), "opponent")
    state = start.select("player", "at", "d", F.lit(0.0).alias("z"), "r", (F.col("r") / F.col("d")).alias("p"))
    for _ in range(max_rounds):
        flow = (weights.join(state.select(F.col("player").alias("opponent"), F.col("p").alias("q")).hint("shuffle_hash"), "opponent")
                .groupBy("player").agg(F.sum(F.col("w") * F.col("q")).alias("flow")))
        state = tables.write(state.join(flow.hint("shuffle_hash"), "player").withColumn("ap", F.col("d") * F.col("p") - F.col("flow")).drop("flow"))
        p_ap, r_r, r_ap, ap_ap, longest, farthest = state.agg(
            F.sum(F.col("p") * F.col("ap")), F.sum(F.col("r") * F.col("r") / F.col("d")), F.sum(F.col("r") * F.col("ap") / F.col("d")),
            F.sum(F.col("ap") * F.col("ap") / F.col("d")), F.max(F.abs("p")), F.max(F.abs("z"))).first()
        if not p_ap or not r_r:
            break
        step = r_r / p_ap
        left = max(r_r - 2 * step * r_ap + step * step * ap_ap, 0.0)
        residual = F.col("r") - F.lit(step) * F.col("ap")
        state = state.select("player", "at", "d", (F.col("z") + F.lit(step) * F.col("p")).alias("z"), residual.alias("r"),
                             (residual / F.col("d") + F.lit(left / r_r) * F.col("p")).alias("p"))
        if step * longest < max(tolerance, 0.05 * farthest):
            break
    weights.unpersist()
    return state.select("player", (F.col("at") + F.col("z")).alias("at")), state.agg(F.max(F.abs("z"))).first()[0] or 0.0


def fitted_ratings(pairs: DataFrame, prior_points: float = PRIOR_POINTS, tolerance: float = 0.5, max_steps: int = 25) -> DataFrame:
    """(``player``, ``games``, ``points``): each player's strength as a difference from the mean of all.

    The points together maximise the likelihood of the results times a normal prior with standard deviation
    ``prior_points``.  Steps end once none moves a player by ``tolerance`` points; a fit that doesn't settle raises.
    """
    rounds, fixed = RoundTables(pairs.sparkSession, "rating-fit", keep=2), RoundTables(pairs.sparkSession, "rating-fit-pairs")
    pairs = fixed.write(pairs)
    totals = pairs.groupBy("player").agg(F.sum("games").alias("games"))
    at = totals.select("player", F.lit(0.0).alias("at"))
    slope, hold = math.log(10) / SCALE, 1 / prior_points ** 2
    for _ in range(max_steps):
        other = at.select(F.col("player").alias("opponent"), F.col("at").alias("opponent_at"))
        expected = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(slope) * (F.col("opponent_at") - F.col("at"))))
        weights = rounds.write(pairs.join(at.hint("shuffle_hash"), "player").join(other.hint("shuffle_hash"), "opponent").select(
            "player", "opponent", "at", (F.lit(slope ** 2) * F.col("games") * expected * (1 - expected)).alias("w"),
            (F.lit(slope) * (F.col("wins") - F.col("games") * expected)).alias("pull")))
        start = weights.groupBy("player", "at").agg((F.sum("w") + hold).alias("d"), F.sum("pull").alias("pull")).select(
            "player", "at", "d", (F.col("pull") - hold * F.col("at")).alias("r"))
        moved, farthest = _solve(weights, start, tolerance / 10, 60)
        at = rounds.write(moved)
        if farthest < tolerance:
            return totals.join(at, "player").select("player", "games", F.col("at").alias("points"))
    raise RuntimeError(f"ratings did not settle in {max_steps} steps")


def strength_vs_rating(ended: DataFrame, latest: DataFrame) -> DataFrame:
    """Each player's fitted rating beside the latest observed one (``latest``: player, rating), which also sets the mean."""
    fitted = fitted_ratings(won_pairs(ended)).join(latest.select("player", "rating"), "player", "left")
    mean = F.coalesce(fitted.agg(F.avg("rating")).scalar(), F.lit(0.0))
    return (fitted.withColumn("fitted_rating", F.col("points") + mean)
            .select("player", "games", "rating", "fitted_rating", (F.col("fitted_rating") - F.col("rating")).alias("gap")))
