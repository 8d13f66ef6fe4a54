"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into segments, and each segment's popcount is one coordinate of a vector.  The
Manhattan distance of two vectors never exceeds the number of differing bits.  If it is at most d,
then in one of more than d / 2 groups of coordinates it is at most 1, so a grid join over the groups,
with steps of one along each coordinate, meets every close pair.  The differing bits of each pair that
meets are then counted exactly.

The width of the segments trades steps for pairs.  Short segments make the bound tighter: with one bit
each, a cell of the grid for three differing bits holds one in 2^32 fingerprints, so few other pairs
meet even among billions of fingerprints.  Wider segments need fewer steps but let more pairs meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamestream.llm.components import connected_components
from gamestream.session import RoundTables

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
SEGMENT_BITS = 1


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if more than half of the
    shingles' hashes have it.  A text with fewer words than a shingle is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    # Long texts are counted in slices, so memory stays small.
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column form of ``fingerprint``, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype="<u8").view("<i8"))
    return fingerprints(text)


def popcount_cells(value: Column, group: int, groups: int, width: int = SEGMENT_BITS) -> tuple[Column, Column]:
    """The grid cell of one group of ``width``-bit segments, and the steps to the cells one up along each coordinate."""
    masks = [_signed(((1 << width) - 1) << at & (1 << BITS) - 1) for at in range(group * width, BITS, groups * width)]
    counts = [F.bit_count(value.bitwiseAND(F.lit(mask))).cast("long") for mask in masks]
    own = sum((c * (width + 1) ** i for i, c in enumerate(counts)), F.lit(0).cast("long"))
    steps = [F.when(c < width, F.lit((width + 1) ** i).cast("long")) for i, c in enumerate(counts)]
    return own, F.array_compact(F.array(*steps))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, width: int = SEGMENT_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    ``width`` is the number of bits of a segment.  A cell number must fit 63 bits, so segments of one bit
    need a ``max_bits`` of 2 or more.
    """
    groups = max_bits // 2 + 1
    if (width + 1) ** -(-BITS // (groups * width)) > 1 << 63:
        raise ValueError("cells of this width do not fit 63 bits; take wider segments")
    cells = [F.struct(F.lit(g).alias("part"), own.alias("cell"), up.alias("steps"))
             for g in range(groups) for own, up in [popcount_cells(F.col("fingerprint"), g, groups, width)]]
    placed = fingerprints.select("fingerprint", F.explode(F.array(*cells)).alias("at")).select("fingerprint", "at.*")
    here = placed.select(F.col("fingerprint").alias("b"), "part", "cell")
    steps = F.explode(F.concat(F.array(F.lit(0).cast("long")), F.col("steps")))
    near = placed.select(F.col("fingerprint").alias("a"), "part", "cell", steps.alias("step")).select(
        "a", "part", (F.col("cell") + F.col("step")).alias("cell"), "step")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (near.join(here, ["part", "cell"])
            .where(((F.col("step") > 0) | (F.col("a") < F.col("b"))) & (apart <= max_bits)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, ``fingerprint`` (signed) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, null only where all those ids are null.
    Null, empty and blank texts share fingerprint 0.  Equal fingerprints are compared once, however
    many documents have them.  Other columns are ignored; an empty table gives an empty result.
    """
    tables = RoundTables(docs.sparkSession, "simhash")
    marked = tables.write(docs.select(F.col(id_column).alias("id"), simhash(F.col(text), words).alias("fingerprint")))
    distinct = tables.write(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(close_pairs(distinct, max_bits))
    classed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    classes = classed.select("fingerprint", "root").join(
        classed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest id stays.

    All columns are kept.  Rows that repeat an id and a fingerprint are one document.  In a group
    where all ids are null, one row with the smallest fingerprint stays.
    """
    classes = near_duplicates(docs, id_column, text, words, max_bits)
    first = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), "fingerprint"))
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    winners = classes.groupBy(group.alias("group")).agg(first.alias("first")).select(
        F.col("first.id").alias("_id"), F.col("first.fingerprint").alias("_winner"))
    marked = docs.withColumn("_fingerprint", simhash(F.col(text), words))
    kept = marked.join(winners, marked[id_column].eqNullSafe(winners["_id"]) & (marked["_fingerprint"] == winners["_winner"]), "left_semi")
    return kept.dropDuplicates([id_column, "_fingerprint"]).drop("_fingerprint")
