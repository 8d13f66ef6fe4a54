"""Players who know each other's opponents, and players who play the same openings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.graph import player_edges
from gamestream.session import RoundTables

MIN_OPENINGS = 5
MIN_SIMILARITY = 0.5
#: Sets in a block; each two blocks are compared in one group.
BLOCK_SETS = 16_384
#: Rows and openings of a matrix that counts shared openings.
ROWS = 512
COLUMNS = 1024


def player_triangles(flat: DataFrame) -> DataFrame:
    """Per player: ``opponents``, ``triangles`` (pairs of opponents who met each other) and ``closeness``, their share of all pairs.

    Each link points to the better connected player.  No player then has more outgoing links than the square root of
    twice their number, hubs included, and each triangle is found once, at the link between its two least connected players.
    """
    tables = RoundTables(flat.sparkSession, "triangles")
    edges = tables.write(player_edges(flat))
    degrees = tables.write(edges.groupBy(F.col("src").alias("player")).agg(F.count("*").alias("opponents")))
    end = lambda name: degrees.select(F.col("player").alias(name), F.struct("opponents", "player").alias(f"{name}_rank"))
    links = edges.join(end("src"), "src").join(end("dst"), "dst").where("src_rank < dst_rank").select("src", "dst")
    links = tables.write(links)
    ahead = links.groupBy("src").agg(F.collect_list("dst").alias("ahead"))
    corners = (links.join(ahead, "src").join(ahead.select(F.col("src").alias("dst"), F.col("ahead").alias("further")), "dst")
               .select("src", "dst", F.explode(F.array_intersect("ahead", "further")).alias("third")))
    found = corners.select(F.explode(F.array("src", "dst", "third")).alias("player")).groupBy("player").agg(F.count("*").alias("triangles"))
    pairs = F.col("opponents") * (F.col("opponents") - 1) / 2
    return (degrees.join(found, "player", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)).cast("long"))
            .withColumn("closeness", F.when(F.col("opponents") > 1, F.col("triangles") / pairs)))


def overlaps(one: pa.Table, two: pa.Table, min_similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``one`` and of ``two`` whose ``openings`` may be as similar as asked, and how many they share.

    Shared openings are counted as products of 0/1 matrices, a slice of rows and of openings at a time.  ``two`` is
    ordered by ``size``, so that sets too small or too large for a slice are left out.
    """
    sizes, others = one["size"].to_numpy(), two["size"].to_numpy()
    openings, other_openings = (pc.list_flatten(t["openings"]).to_numpy() for t in (one, two))
    ends, other_ends = np.r_[0, np.cumsum(sizes)], np.r_[0, np.cumsum(others)]
    needed = min_similarity / (1 + min_similarity)
    for top in range(0, len(sizes), ROWS):
        size = sizes[top:top + ROWS]
        low = np.searchsorted(others, min_similarity * size.min() - 0.5)
        high = np.searchsorted(others, size.max() / min_similarity + 0.5)
        if low == high:
            continue
        mine, theirs = openings[ends[top]:ends[top + len(size)]], other_openings[other_ends[low]:other_ends[high]]
        row, column = np.repeat(np.arange(len(size)), size), np.repeat(np.arange(high - low), others[low:high])
        known = np.unique(mine)
        at, other_at = np.searchsorted(known, mine), np.minimum(np.searchsorted(known, theirs), len(known) - 1)
        other_at = np.where(known[other_at] == theirs, other_at, -1)
        shared = np.zeros((len(size), high - low), np.float32)
        for first in range(0, len(known), COLUMNS):
            width = min(COLUMNS, len(known) - first)
            left, right = np.zeros((len(size), width), np.float32), np.zeros((high - low, width), np.float32)
            for matrix, rows, places in ((left, row, at), (right, column, other_at)):
                inside = (places >= first) & (places < first + width)
                matrix[rows[inside], places[inside] - first] = 1
            shared += left @ right.T
        least = (needed * size - 0.1).astype(np.float32)[:, None] + (needed * others[low:high]).astype(np.float32)
        i, j = np.nonzero(shared >= least)
        yield i + top, j + low, shared[i, j].astype(np.int64)


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """(``a``, ``b``, ``shared``, ``similarity``) of all pairs among different ``sets`` (name, size, openings as numbers).

    Every block of sets meets every other one in a group of its own, so memory doesn't grow with the number of sets.
    """
    blocks = max(1, math.ceil(sets.count() / BLOCK_SETS))
    own, other = F.pmod(F.xxhash64("name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meetings = (sets.withColumn("block", own).withColumn("other", other)
                .select(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "name", "size", "openings"))

    def compare(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        first, second = (found.filter(pc.equal(found["block"], k)).sort_by("size").combine_chunks() for k in key)
        parts = []
        for i, j, shared in overlaps(first, second, min_similarity):
            kept = i < j if key[0] == key[1] else slice(None)
            parts.append(pa.table({"a": first["name"].take(pa.array(i[kept])), "b": second["name"].take(pa.array(j[kept])), "shared": shared[kept],
                                   "sizes": first["size"].to_numpy()[i[kept]] + second["size"].to_numpy()[j[kept]]}))
        return pa.concat_tables(parts) if parts else pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string()),
                                                               "shared": pa.array([], pa.int64()), "sizes": pa.array([], pa.int64())})

    pairs = (meetings.repartition(blocks * (blocks + 1) // 2, "first", "second").groupBy("first", "second")
             .applyInArrow(compare, "a string, b string, shared long, sizes long"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return pairs.select("a", "b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def similar_repertoires(repertoires: DataFrame, min_openings: int = MIN_OPENINGS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of players whose sets of openings overlap: ``player_a`` < ``player_b``, ``shared`` openings and exact ``similarity``.

    ``repertoires`` has ``player`` and ``opening_name``, repeats allowed.  Nearly everyone plays the common openings, so
    most players meet somewhere; all sets are therefore compared with each other, in blocks.  Equal sets are compared as one.
    """
    tables = RoundTables(repertoires.sparkSession, "repertoires")
    played = tables.write(repertoires.select("player", "opening_name").distinct())
    numbers = tables.write(played.select("opening_name").distinct().withColumn("opening", F.monotonically_increasing_id()))
    members = tables.write(played.join(numbers, "opening_name").groupBy("player").agg(F.array_sort(F.collect_list("opening")).alias("openings"))
                           .where(F.size("openings") >= min_openings))
    classes = tables.write(members.groupBy("openings").agg(F.min("player").alias("name")).withColumn("size", F.size("openings").cast("long")))
    same = classes.select(F.col("name").alias("a"), F.col("name").alias("b"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    named = tables.write(members.join(classes, "openings").select("player", "name"))
    side = lambda name: named.select(F.col("name").alias(name), F.col("player").alias(f"player_{name}"))
    pairs = tables.write(similar_sets(classes, min_similarity))
    out = pairs.unionByName(same).join(side("a"), "a").join(side("b"), "b").where("a <> b OR player_a < player_b")
    return out.select(F.least("player_a", "player_b").alias("player_a"), F.greatest("player_a", "player_b").alias("player_b"), "shared", "similarity")
