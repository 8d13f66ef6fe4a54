"""A Merkle manifest of a dataset, and an audit of received copies against it.

Every row is a leaf.  The leaves of a group form a tree in id order, and the groups' roots form a tree of their own, so
one root commits to all rows, and a row is proved by the siblings on its way up.

The tree is built level by level as tables.  For the proofs, leaves are dealt to parts.  Each part works out the fewest
nodes that it can't derive from its own leaves, fetches these at once in a single join, derives the shared nodes between
them and expands a proof for each of its leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamestream.operators.ranking import ordered_positions
from gamestream.session import RoundTables

FAN = 3
PART_LEAVES = 20_000
RUN_LEAVES = 2_000
#: The tree whose leaves are the roots of all others, which are numbered from 0.
TOP = -1


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of all values in order, each with its length in bytes before it; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def join_hash(hashes: Iterable[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def raise_trees(tables: RoundTables, leaves: DataFrame) -> list[DataFrame]:
    """All levels of several trees, from the leaves (``tree``, ``pos``, ``hash``, ``size``: nodes on the tree's level) up."""
    levels = [leaves.select("tree", F.lit(0).alias("level"), "pos", "hash", "size")]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        run = F.array_sort(F.collect_list(F.struct("pos", "hash")))
        joined = F.sha2(F.array_join(F.transform(run, lambda node: node["hash"]), "").cast("binary"), 256)
        raised = levels[-1].where("size > 1").groupBy("tree", F.expr(f"pos DIV {FAN}").alias("pos")).agg(
            joined.alias("hash"), F.expr(f"(max(size) + {FAN - 1}) DIV {FAN}").alias("size"))
        levels.append(tables.write(raised.select("tree", F.lit(len(levels)).alias("level"), "pos", "hash", "size")))
        size = math.ceil(size / FAN)
    return levels


def level_sizes(size: int) -> Iterator[int]:
    """The number of nodes on each level that has more than one."""
    while size > 1:
        yield size
        size = math.ceil(size / FAN)


def siblings(pos: int, size: int) -> range:
    """The run that a node is joined with, itself included."""
    first = pos - pos % FAN
    return range(first, min(first + FAN, size))


def missing_nodes(known: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, position) of the fewest nodes needed, besides the ``known`` leaves, to derive a tree's root."""
    have = set(known)
    for level, count in enumerate(level_sizes(size)):
        for first in sorted({pos - pos % FAN for pos in have}):
            yield from ((level, pos) for pos in siblings(first, count) if pos not in have)
        have = {pos // FAN for pos in have}


class PartialTree:
    """The nodes of one tree that follow from some leaves and the nodes fetched for them."""

    def __init__(self, size: int, leaves: Mapping[int, str], fetched: Mapping[tuple[int, int], str]):
        self.sizes = list(level_sizes(size))
        level = dict(leaves)
        self.levels = []
        for at, count in enumerate(self.sizes):
            level |= {pos: value for (where, pos), value in fetched.items() if where == at}
            self.levels.append(level)
            level = {first // FAN: join_hash(level[p] for p in siblings(first, count)) for first in {pos - pos % FAN for pos in level}
                     if all(p in level for p in siblings(first, count))}
        self.root = next(iter(level.values()))

    def proof(self, pos: int) -> Iterator[tuple[list[str], list[str]]]:
        """The siblings before and after the path, from the leaf up."""
        for level, count in zip(self.levels, self.sizes):
            run = siblings(pos, count)
            yield [level[p] for p in run if p < pos], [level[p] for p in run if p > pos]
            pos //= FAN


def prove_part(leaves: pa.Table, fetched: pa.Table, groups: int) -> Iterator[tuple]:
    """(subroot, root, proof, root derived from the claimed leaf) for each row of ``leaves``."""
    nodes: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, pos, value in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "pos", "hash"))):
        nodes.setdefault(tree, {})[level, pos] = value
    rows = list(zip(*(leaves[c].to_pylist() for c in ("tree", "pos", "leaf", "claimed"))))
    own: dict[int, dict[int, str]] = {}
    for tree, pos, leaf, _ in rows:
        own.setdefault(tree, {})[pos] = leaf
    sizes = dict(zip(leaves["tree"].to_pylist(), leaves["size"].to_pylist()))
    trees = {tree: PartialTree(sizes[tree], known, nodes.get(tree, {})) for tree, known in own.items()}
    top = PartialTree(groups, {number: tree.root for number, tree in trees.items()}, nodes.get(TOP, {}))
    above = {number: list(top.proof(number)) for number in trees}
    for tree, pos, _, claimed in rows:
        path = [*trees[tree].proof(pos), *above[tree]]
        for before, after in path:
            claimed = join_hash([*before, claimed, *after])
        yield trees[tree].root, top.root, [value for before, after in path for value in (*before, *after)], claimed


def audit_rows(docs: DataFrame, fields: Sequence[str], received: Mapping[str, str], group: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Prove every row of ``docs`` and check the copy of it that was received.

    The leaf covers ``fields``; ``received`` names, for some of them, the column that holds the received value.
    Returns id, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof`` (siblings, leaf to root), ``folded_root``
    (what the received copy and the proof lead to) and ``verified`` (whether that is the root).

    Null groups come first and form a group; rows with equal ids are ordered by their leaf.  Other columns are ignored.
    An empty table gives an empty result.
    """
    tables = RoundTables(docs.sparkSession, "manifest")
    hashed = tables.write(docs.select(
        F.col(id_column).alias("id"), F.col(group).alias("group"), row_hash([F.col(c) for c in fields]).alias("leaf"),
        row_hash([F.col(received.get(c, c)) for c in fields]).alias("claimed")))
    placed = ordered_positions(hashed, ["group"], ["id", "leaf", "claimed"], position_col="pos")
    trees = tables.write(ordered_positions(hashed.groupBy("group").agg(F.count("*").alias("size")), [], ["group"], position_col="tree"))
    trees = trees.withColumnRenamed("group", "own_group")
    groups = trees.count()
    parts = max(1, math.ceil(hashed.count() / PART_LEAVES))
    part = F.pmod(F.xxhash64("tree", F.expr(f"pos DIV {RUN_LEAVES}")), F.lit(parts)).cast("int")
    leaves = tables.write(placed.join(trees, placed["group"].eqNullSafe(trees["own_group"])).select(
        "id", "leaf", "claimed", "tree", "pos", "size", part.alias("part")))
    levels = raise_trees(tables, leaves.select("tree", "pos", F.col("leaf").alias("hash"), "size"))
    roots = [level.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), "hash", F.lit(groups).cast("long").alias("size"))
             for level in levels]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.union(more)
    nodes = levels[0]
    for level in [*levels[1:], *raise_trees(tables, tables.write(subroots))]:
        nodes = nodes.union(level)

    def coordinates(leaves: pa.Table) -> pa.Table:
        own: dict[tuple[int, int], list[int]] = {}
        for tree, size, pos in zip(*(leaves[c].to_pylist() for c in ("tree", "size", "pos"))):
            own.setdefault((tree, size), []).append(pos)
        own[TOP, groups] = [tree for tree, _ in own]
        needed = [(tree, level, pos) for (tree, size), known in own.items() for level, pos in missing_nodes(known, size)]
        tree, level, pos = zip(*needed) if needed else ([],) * 3
        return pa.table({"part": pa.array([leaves["part"][0].as_py()] * len(needed), pa.int32()), "tree": pa.array(tree, pa.int64()),
                         "level": pa.array(level, pa.int32()), "pos": pa.array(pos, pa.int64())})

    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        subroot, root, proof, folded = zip(*prove_part(leaves, fetched, groups))
        return pa.table([leaves["id"], leaves["leaf"], pa.array(subroot), pa.array(root), pa.array(proof, pa.list_(pa.string())), pa.array(folded)],
                        names=["id", "leaf", "subroot", "root", "proof", "folded_root"])

    needed = leaves.select("part", "tree", "size", "pos").groupBy("part").applyInArrow(coordinates, "part int, tree long, level int, pos long")
    fetched = needed.join(nodes.drop("size"), ["tree", "level", "pos"])
    id_type = docs.schema[id_column].dataType.simpleString()
    proved = leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        prove, f"id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proved.withColumnRenamed("id", id_column).withColumn("verified", F.col("folded_root") == F.col("root"))
