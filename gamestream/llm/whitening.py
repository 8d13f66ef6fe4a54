"""Whiten embeddings: decorrelate their leading directions and scale each to unit variance.

Entries are read on a fixed integer grid, so all sums are exact.  The variance of every dimension and of the sum of every
pair of dimensions is aggregated; by polarisation, half of what a pair's variance exceeds its two single ones by is
their covariance.  The matrix that the driver assembles depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: A direction counts as empty below this share of the largest variance.
EMPTY_SHARE = 1e-12


def grid(embedding: Column, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """Entries as whole numbers: steps of 1 / ``steps``, shifted by ``offset``."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))


def usable(embedding: Column) -> Column:
    """Whether a vector has entries and all of them are finite and fit the grid."""
    return F.coalesce((F.size(embedding) > 0) & F.forall(
        embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 2.0 ** 53)), F.lit(False))


def grid_rows(column: pa.Array) -> np.ndarray:
    """Grid vectors as rows; numbers too large for exact 64-bit squares become Python integers."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows if not rows.size or np.abs(rows - OFFSET).max() < 1 << 22 else rows.astype(object)


@dataclass
class Whitening:
    """The fit: number of vectors, sums per dimension, and the leading directions with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean of each dimension as a whole number and the rest, in parts of ``n``."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return np.array(whole, np.int64), np.array(rest, object)

    def project(self, rows: np.ndarray) -> np.ndarray:
        whole, rest = self.centre()
        centred = (rows - whole).astype(np.float64) - (rest / self.n).astype(np.float64)
        return centred @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """The squared distance of each row from the mean, times ``n`` squared, exactly."""
        whole, rest = self.centre()
        apart = rows - whole
        squares, mixed = (apart * apart).sum(axis=1).tolist(), apart.astype(object) @ rest
        return [self.n * (self.n * int(s) - 2 * int(m)) + int((rest * rest).sum()) for s, m in zip(squares, mixed)]


def pair_squares(fit_list: DataFrame, means: list[int]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each dimension (i, i) and pair (i, j): the sums of the centred values and of their squares.

    A pair's value is the sum of both entries, centred at the sum of ``means``, which are whole numbers.
    """
    centre = np.array(means)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = grid_rows(batch.column(0)) - centre
            for i in range(apart.shape[1] if len(apart) else 0):
                values = apart[:, i:] + apart[:, i:i + 1]
                values[:, 0] = apart[:, i]
                columns = [[i] * values.shape[1], range(i, apart.shape[1]), map(str, values.sum(axis=0)), map(str, (values * values).sum(axis=0))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.string(), pa.string()])], names=["i", "j", "total", "squares"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    parts = fit_list.select("x").mapInArrow(add_up, "i int, j int, total string, squares string")
    return {(r.i, r.j): (int(r.total), int(r.squares)) for r in parts.groupBy("i", "j").agg(exact("total"), exact("squares")).collect()}


def fit_whitening(fit_list: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The fit over the vectors ``x``, all of one length; None for an empty table.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    n, size = fit_list.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return None
    entries = fit_list.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("sum"))
    sums = [int(r["sum"]) for r in entries.orderBy("at").collect()]
    squares = pair_squares(fit_list, [s // n for s in sums])
    variance = {pair: Fraction(square, n) - Fraction(total, n) ** 2 for pair, (total, square) in squares.items()}
    covariance = np.empty((size, size))
    for (i, j), both in variance.items():
        covariance[i, j] = covariance[j, i] = float(both if i == j else (both - variance[i, i] - variance[j, j]) / 2)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances) if variances[k] > EMPTY_SHARE * variances.max()][:components]
    return Whitening(n, sums, directions[:, order], variances[order], float(np.trace(covariance)))


def identity_error(fit_list: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, as the largest absolute entry."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size + 1, size)), 0
        for batch in batches:
            white = model.project(grid_rows(batch.column(0)))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
            count += len(white)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = fit_list.select("x").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    *square, mean = np.array([r.value for r in sums]).reshape(size + 1, size) / model.n
    return float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(size)).max()) if size else 0.0


def whiten(vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    The fit counts each distinct grid vector once.  ``deviation`` is exact.  Null and empty vectors and ones with null,
    non-finite or (beyond 2 to the 53rd) huge entries are left out, and so are vectors whose length isn't the most
    frequent one (the shortest of those).  Repeated rows give repeated results, other columns are ignored, and a table
    without two different vectors gives an empty result.
    """
    tables = RoundTables(vectors.sparkSession, "whitening")
    id_type = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(embedding).alias("embedding")).where(usable(F.col("embedding"))).select(
        "id", grid(F.col("embedding")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (usual.size if usual else 0))
    fit_list = tables.write(rows.select("x").distinct())
    model = fit_whitening(fit_list, components)
    schema = f"`{id_column}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = identity_error(fit_list, model), len(model.variances)
    explained = model.variances / model.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid_rows(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(x)), size))
            deviation = pa.array(map(str, model.deviations(x)), pa.string()).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * size, model.n)),
                 deviation.take(each), pa.array(model.project(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * size, error))],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)
