"""Whitening of embeddings by shifted CholeskyQR.

1. The centred vectors are the rows of a tall matrix. One pass over them gives its Gram
   matrix, whose Cholesky factor ``R`` makes the rows nearly orthonormal: each is solved
   against the triangular ``R``.
2. Two more passes do the same to the solved rows, which repairs what the first factor
   lost to rounding and to the shift that keeps it positive definite.
3. The product of the factors has the singular values and right singular vectors of the
   whole matrix. They are the standard deviations and directions of the components.

Vectors stay where they are. Every pass sends back a matrix of the dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.tables import read

COMPONENTS = 8
PASSES = 3
#: Entries become whole numbers, so that sums over any number of vectors are exact.
SCALE, OFFSET = 1024, 100_000
#: Share of the whole variance below which a component's variance is only rounding.
ROUNDING = 1e-13
LARGEST_LONG = float(1 << 63)


def complete_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has finite entries only, as many as the longest vector has."""
    finite = rows.filter(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = finite.agg(F.max(F.size(vector))).first()[0]
    return finite.filter(F.size(vector) == F.lit(length or 0)).filter(F.size(vector) > 0)


def _whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """One row of whole numbers for each vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum over all vectors of the arrays that ``rows_of`` makes of each batch."""

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(rows_of(_whole_numbers(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            cells = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    kind = "long" if dtype is np.int64 else "double"
    cells = vectors.mapInArrow(one_task, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(cells.collect())], dtype)


class Whitener:
    """Directions and deviations of the components of some vectors."""

    def __init__(self, vectors: DataFrame) -> None:
        """Fits all rows of ``vectors``, whose one column has complete vectors."""
        sums = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
        self.sums, self.n = sums[:-1], int(sums[-1]) if len(sums) else 0
        width = len(self.sums)
        factor = np.eye(width)
        for number in range(PASSES if self.n else 0):
            gram = _summed(vectors, lambda x: self._gram(self.solved(x, factor)), np.float64).reshape(width, width)
            factor = self._cholesky(gram, shift=number == 0) @ factor
        _, singular, self.directions = np.linalg.svd(factor)
        self.variances = singular**2 / max(self.n, 1)
        self.whole = float(self.variances.sum())
        self.used = int((self.variances > ROUNDING * self.whole).sum())

    @staticmethod
    def _gram(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    @staticmethod
    def _cholesky(gram: np.ndarray, shift: bool) -> np.ndarray:
        """The upper factor. A matrix without full rank is always shifted."""
        width = len(gram)
        least = 11 * width * (width + 1) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
        if not shift:
            try:
                return np.linalg.cholesky(gram).T
            except np.linalg.LinAlgError:
                pass
        return np.linalg.cholesky(gram + least * np.eye(width)).T

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each entry's distance from its mean, still whole numbers."""
        return self.n * x - self.sums

    def solved(self, x: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """The centred rows times the inverse of the triangular ``factor``."""
        return np.linalg.solve(factor.T, self.from_mean(x).T / self.n).T

    def whitened(self, x: np.ndarray, components: int) -> np.ndarray:
        """The first components of each row, of unit variance and uncorrelated."""
        return self.from_mean(x) / self.n @ self.directions[:components].T / np.sqrt(self.variances[:components])


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each complete vector of ``rows`` along the components of greatest variance.

    One row per vector and component: ``key``, ``component`` from 1, ``n`` (complete
    vectors), ``deviation`` (squared distance from the mean times ``n`` squared, exact;
    null where it exceeds 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of all whitened values
    is from the identity at most).

    Vectors that are null, empty, shorter than the longest or hold a null or a value that
    isn't finite take no part. Equal rows count each, and null keys are kept. Components
    without variance, as with a single vector, can't be whitened and give no rows. Where
    variances tie, any directions that span the same space may come.
    """
    named = complete_vectors(rows.select(F.col(vector).alias("vector"), F.col(key).alias("key")), "vector")
    vectors = named.select("vector")
    fit = Whitener(vectors)
    shown = min(components, fit.used)
    covariance = _summed(vectors, lambda x: fit._gram(fit.whitened(x, shown)), np.float64).reshape(shown, shown)
    error = float(np.abs(covariance / max(fit.n, 1) - np.eye(shown)).max(initial=0))
    explained = fit.variances[:shown] / (fit.whole or 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not shown:
                continue
            x = _whole_numbers(batch.column(0))
            distance = fit.from_mean(x)
            fits = (distance.astype(float) ** 2).sum(axis=1) < LARGEST_LONG
            deviation = pa.array((distance**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), shown))
            count = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(each),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(count, fit.n)),
                    deviation.take(each),
                    pa.array(fit.whitened(x, shown).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(count, error)),
                ],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = named.schema["key"].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return named.mapInArrow(project, f"key {kind}, {columns}").withColumnRenamed("key", key)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first eight components."""
    return whiten(read(spark, data_dir, "embeddings"))
