"""Link embeddings of one label whose cosine reaches a threshold, found through small-world graphs.

Equal vectors are searched once.  The rest are dealt to shards of bounded size, each with its own graph, and
blocks of queries visit every shard of their label.  A query's beam widens while it is full of links, and
each block is audited against a scan of the whole shard for a sample of its queries: both their links and
their nearest vectors must be found, so blocks without links are audited too.  Beams widen until the audit passes.  Links are verified in double precision.  A block hands on one edge per vector and shard
(its local component), so no group's pairs are written out.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.llm.components import connected_components
from gamestream.llm.vector_graph import BATCH, VectorGraph
from gamestream.session import RoundTables

MIN_COSINE = 0.98
SHARD_VECTORS = 20_000
AUDITED = 64
MIN_RECALL = 0.99
NEAREST = 10
MIN_NEAREST_RECALL = 0.9
FIRST_BEAM = 48


def unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of Euclidean length 1, in double precision."""
    rows = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def scan(queries: np.ndarray, stored: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The rows of ``stored`` that link with each query, by comparing all."""
    return [np.flatnonzero(row >= threshold) for at in range(0, len(queries), BATCH) for row in queries[at:at + BATCH] @ stored.T]


class Audit:
    """What a sample of queries should meet in a shard, by comparing all; a query's own vector does not count."""

    def __init__(self, stored: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float):
        """``own`` has each query's row in ``stored``, or -1 where it is not there."""
        self.sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        sims = queries[self.sample] @ stored.T
        present = np.flatnonzero(own[self.sample] >= 0)
        sims[present, own[self.sample][present]] = -np.inf
        self.links = [np.flatnonzero(row >= threshold) for row in sims]
        self.nearest = [row[s[row] > -np.inf] for s, row in zip(sims, np.argsort(-sims, axis=1, kind="stable")[:, :NEAREST])]

    def passes(self, met: dict[int, np.ndarray], min_recall: float = MIN_RECALL) -> bool:
        """Whether the rows ``met`` by each sampled query hold enough of its links and of its nearest vectors."""
        def recall(wanted: list[np.ndarray]) -> float:
            shares = [np.isin(rows, met[i]).mean() for i, rows in zip(self.sample.tolist(), wanted) if len(rows)]
            return float(np.mean(shares)) if shares else 1.0
        return recall(self.links) >= min_recall and recall(self.nearest) >= MIN_NEAREST_RECALL


def linked_rows(graph: VectorGraph, stored: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float = MIN_COSINE,
                min_recall: float = MIN_RECALL) -> list[np.ndarray]:
    """For each query the nodes of ``graph`` with at least the cosine ``threshold``.

    ``stored`` has the graph's vectors in double precision, in node order, and ``own`` each query's row
    there or -1.  A beam that would hold a quarter of the shard gives way to a scan, which is cheaper
    there and exact.
    """
    found: list = [None] * len(queries)
    met: dict[int, np.ndarray] = {}
    audit = None
    beam, due = FIRST_BEAM, np.arange(len(queries))
    while len(due):
        if 4 * beam >= len(stored):
            for i, rows in zip(due, scan(queries[due], stored, threshold)):
                found[i] = rows
            break
        audit = audit or Audit(stored, queries, own, threshold)
        sampled, full = set(audit.sample.tolist()), []
        for at in range(0, len(due), BATCH):
            part = due[at:at + BATCH]
            sims, nodes = graph.search(queries[part].astype(np.float32), beam)
            for i, near, ids in zip(part.tolist(), sims >= threshold - 1e-4, nodes):
                if i in sampled:
                    met[i] = ids
                ids = ids[near]
                found[i] = np.sort(ids[stored[ids] @ queries[i] >= threshold])
                if near.all():
                    full.append(i)
        due, beam = np.array(full, dtype=int), 4 * beam
        if not len(due) and not audit.passes(met, min_recall):
            due = np.arange(len(queries))
    return found


def build_graph(table: pa.Table) -> pa.Table:
    """One row with the shard's graph, the vectors and the numbers of the vectors."""
    rows = unit_rows(table["embedding"])
    graph = VectorGraph(rows.astype(np.float32))
    blob = pickle.dumps((graph, rows[graph.order], table["node"].to_numpy()[graph.order], table["copies"].to_numpy()[graph.order]))
    return pa.table({"label": table["label"][:1], "size": table["size"][:1], "shard": table["shard"][:1], "graph": pa.array([blob], pa.binary())})


def local_links(queries: pa.Table, graphs: pa.Table) -> pa.Table:
    """Per query: ``node``, ``n_links`` to vectors of the shard, and ``root``, its smallest partner's local component."""
    if not len(queries):
        return pa.table({"node": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    graph, stored, nodes, copies = pickle.loads(graphs["graph"][0].as_py())
    own = queries["node"].to_numpy()
    order = np.argsort(nodes)
    place = order[np.minimum(np.searchsorted(nodes, own, sorter=order), len(nodes) - 1)]
    found = linked_rows(graph, stored, unit_rows(queries["embedding"]), np.where(nodes[place] == own, place, -1))
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    counts = []
    for node, rows in zip(own.tolist(), found):
        others = rows[nodes[rows] != node]
        counts.append(int(copies[others].sum()))
        for other in nodes[others].tolist():
            one, two = sorted((root(node), root(other)))
            parent[two] = one
    touched = [n for n in parent if n not in set(own.tolist())]
    return pa.table({"node": pa.array([*own.tolist(), *touched], pa.int64()), "n_links": pa.array(counts + [0] * len(touched), pa.int64()),
                     "root": pa.array([root(n) for n in [*own.tolist(), *touched]], pa.int64())})


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept`` (it is that id).

    Vectors without a label, null, empty or zero ones and ones with null or non-finite components link with nothing,
    and vectors of different lengths do not link.  A repeated row is a vector of its own.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    tables = RoundTables(vectors.sparkSession, "vectors")
    number = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists(number, lambda x: x != 0)
              & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(embedding).alias("embedding"), F.col(label).alias("label")).withColumn(
        "usable", F.coalesce(usable, F.lit(False)))
    distinct = tables.write(rows.where("usable").groupBy("label", "embedding").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                            .withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("embedding")))
    shards = (distinct.groupBy("label", "size").count()
              .select("label", "size", F.ceil(F.col("count") / shard_vectors).cast("int").alias("shards")))
    dealt = distinct.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    graphs = tables.write(dealt.groupBy("label", "size", "shard").applyInArrow(
        build_graph, f"label {kinds['label']}, size int, shard int, graph binary"))
    # Each shard's graph meets every block of its label's queries; blocks are dealt like shards.
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    queries = dealt.select("node", "embedding", "label", "size", F.col("shard").alias("block"), every.alias("shard"))
    visits = graphs.join(shards, ["label", "size"]).select("label", "size", "shard", "graph", every.alias("block"))
    place = ["label", "size", "shard", "block"]
    links = tables.write(queries.groupBy(*place).cogroup(visits.groupBy(*place)).applyInArrow(
        local_links, "node long, n_links long, root long"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    found = classes.join(lowest, "root").select(
        "label", "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    return rows.join(found, ["label", "embedding", "usable"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
