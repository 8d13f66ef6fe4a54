"""Assign records to weighted shards by rendezvous hashing and number them within each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, whose score for ``key`` is highest; a shard's share of keys follows its weight.

    Each (key, shard) pair has a hash u in (0, 1) and the score -weight / ln(u).  Scores of different
    shards are independent, so a new or heavier shard only takes keys to itself and never moves one
    between two others.  Equal scores go to the smaller shard.  All null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    hashed = F.xxhash64(key)
    scores = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(hashed, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.lit(float(weight)) / F.log(unit)).alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["shard"]


def number_within_shards(rows: DataFrame, shard: str, order: Sequence[str], cells_per_shard: int = 256) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each shard.

    A shard is dealt into hashed cells, so that many tasks number it; a small table with the size of
    every cell (at most shards times ``cells_per_shard`` rows) gives each cell its first number.
    Rows that are equal in ``order`` get different slots.
    """
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order, F.lit(7)), F.lit(cells_per_shard)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = celled.groupBy(shard, "_cell").agg(F.count("*").alias("_size"))
    starts = sizes.select(shard, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_cell").orderBy(*order)
    return (celled.join(F.broadcast(starts), [shard, "_cell"])
            .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_cell", "_start"))


def shard_documents(docs: DataFrame, weights: Sequence[float], grown_weights: Sequence[float],
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 8 for the id; ``grown_shard`` is the shard under
    ``grown_weights``.  A null text has no bytes.  Null ids share one shard, repeated rows get slots
    of their own, other columns are ignored, and an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), rendezvous_shard(F.col(id_column), weights).alias("shard"),
        rendezvous_shard(F.col(id_column), grown_weights).alias("grown_shard"))
    return number_within_shards(rows, "shard", [id_column, "text_crc32"])
