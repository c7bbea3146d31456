"""Whitening of embeddings through the covariance of their distinct vectors.

Equal vectors are grouped first, and the number of copies becomes a weight. Sums,
covariance and whitened values are then worked out once for each distinct vector,
and each row looks its own up. Entries are whole numbers, so sums are exact and
every vector is centred without loss before anything is multiplied, however far
the data lie from the origin. What reaches the driver is a matrix as wide as a vector.

Defined results: rows without a vector, or with a missing entry, are left out, and
so are vectors of another length than most have. Rows that repeat an id each give
their values. A direction without variance has whitened value 0 and does not count
in the identity error. An empty table gives an empty result. Columns other than id
and vector are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.tables import written_table
from perkflow.llm.vectors import of_one_length

_WHITENED = "key string, deviation long, whitened array<double>"


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: vector x becomes ``(n * x - sums) / n @ directions``."""

    n: int
    sums: np.ndarray          # exact sum of each dimension over the fit list
    directions: np.ndarray    # one column for each component, scaled to unit variance
    explained: np.ndarray     # each component's share of the total variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each vector from the mean, in whole numbers."""
        return vectors * self.n - self.sums


def vector_key(vector: Column) -> Column:
    """A digest that only equal vectors share."""
    return F.sha2(F.concat_ws(",", vector.cast("array<string>")), 256)


def distinct_vectors(rows: DataFrame, weighted: bool = True) -> DataFrame:
    """``key, vector, weight`` of each distinct vector; the weight is its number of rows, or one."""
    weight = F.count(F.lit(1)) if weighted else F.lit(1).cast("long")
    return rows.groupBy("key").agg(F.first("vector").alias("vector"), weight.alias("weight"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all distinct vectors of the array that ``part(vectors, weights)`` gives for some of them."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column("vector")), batch.column("weight").to_numpy())
        values = np.ravel(total) if np.ndim(total) else np.empty(0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "value": pa.array(values)})

    sums = (distinct.select("vector", "weight").mapInArrow(totals, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([row["value"] for row in sums])


def covariance(distinct: DataFrame, transform: Whitening) -> np.ndarray:
    """Covariance of the transformed vectors over the fit list."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = transform.centred(vectors) / transform.n @ transform.directions
        return (values * weights[:, None]).T @ values

    width = transform.directions.shape[1]
    return _summed(distinct, products, "double").reshape(width, width) / transform.n


def fit(distinct: DataFrame, components: int = 32) -> Whitening | None:
    """The transform onto the main components of the weighted vectors; none without vectors."""
    n = distinct.agg(F.sum("weight")).first()[0]
    if not n:
        return None
    sums = _summed(distinct, lambda vectors, weights: weights @ vectors, "long")
    spread = covariance(distinct, Whitening(n, sums, np.eye(len(sums)), np.empty(0)))
    variances, axes = np.linalg.eigh(spread)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    total = np.trace(spread)
    varied = variances > total * len(sums) * np.finfo(float).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), 0)
    return Whitening(n, sums, axes * scale, np.where(varied, variances / (total or 1), 0))


def identity_error(distinct: DataFrame, transform: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""
    varied = np.diag((transform.explained > 0).astype(float))
    return float(np.abs(covariance(distinct, transform) - varied).max())


def whitened_vectors(distinct: DataFrame, transform: Whitening) -> DataFrame:
    """``key, deviation, whitened`` of each distinct vector.

    ``deviation`` is the squared length of ``n * x - sums``, exact, or null where it exceeds a long.
    """

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            moved = transform.centred(_matrix(batch.column("vector")))
            # Products of longs wrap around, which leaves every sum that fits into a long right.
            squares, size = (moved * moved).sum(1), (moved.astype(float) ** 2).sum(1)
            values = moved / transform.n @ transform.directions
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "deviation": pa.array(squares, mask=size >= 2.0**63),
                "whitened": pa.ListArray.from_arrays(offsets, values.ravel())})

    return distinct.select("key", "vector").mapInArrow(whiten, _WHITENED)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 32,
           weighted: bool = True) -> DataFrame:
    """Per row and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    ``vector_col`` is an array of longs. With ``weighted`` each row counts in the fit, else each distinct vector once.
    """
    vectors = of_one_length(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    vectors = vectors.withColumn("key", vector_key(F.col("vector")))
    distinct = written_table(distinct_vectors(vectors, weighted), "distinct-vectors")
    transform = fit(distinct, components)
    if transform is None:
        transform, error = Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0)), 0.0
    else:
        error = identity_error(distinct, transform)
    explained = F.array(*map(F.lit, transform.explained.tolist())).cast("array<double>")
    return (vectors.select("id", "key").join(whitened_vectors(distinct, transform), "key")
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(transform.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
