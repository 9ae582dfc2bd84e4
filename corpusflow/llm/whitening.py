"""Whitening of embeddings: their leading principal components, scaled to unit variance.

1. Tasks sum up the centred vectors' products; Spark adds these sums, so only
   one covariance matrix (dimensions squared) reaches Spark's driver.
2. Householder reflections turn the matrix into a tridiagonal one. Counting sign
   changes (Sturm) and halving intervals gives its largest eigenvalues, inverse
   iteration their vectors; vectors of close eigenvalues are kept orthogonal.
3. The components, a few short vectors, are sent to the tasks that project the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored
from corpusflow.session import table_path

#: Whole numbers per unit of an embedding's entries, and the largest one kept apart from others.
STEPS, LARGEST = 256, 1 << 31
#: An eigenvalue below this share of the total variance is rounding error, not a direction of the data.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What ``n`` vectors with entry sums ``sums`` have in common; components by falling variance."""
    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray


def matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of a column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def entry_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of ``x`` vectors and the exact sums of their entries."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            n, sums = n + len(batch), sums + matrix(batch.column(0)).sum(0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(sums))), pa.array([n, *sums], pa.int64())],
                                             names=["i", "part"])

    rows = vectors.select("x").mapInArrow(run, "i long, part long").groupBy("i").agg(F.sum("part").alias("s")).collect()
    sums = [r.s for r in sorted(rows)]
    return sums[0], np.array(sums[1:])


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the ``n`` vectors ``x``, centred before they are multiplied."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            products = products + centred.T @ centred
        if np.ndim(products):
            yield pa.RecordBatch.from_arrays([pa.array(range(products.size)), pa.array(products.ravel())],
                                             names=["i", "part"])

    rows = vectors.select("x").mapInArrow(run, "i long, part double").groupBy("i").agg(F.sum("part").alias("s")).collect()
    return np.array([r.s for r in sorted(rows)]).reshape(len(mean), -1) / n


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, q`` of the tridiagonal matrix T with a = q T q', by Householder reflections."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``at``: its negative pivots there."""
    least = 1e-32 * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or 1e-300
    count, pivot = np.zeros(len(at), int), np.ones(len(at))
    for entry, square in zip(diagonal, np.append(0, beside**2)):
        pivot = entry - at - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    for _ in range(90):  # far beyond the precision of a double
        middle = (low + high) / 2
        reached = len(diagonal) - count_below(diagonal, beside, middle) > np.arange(k)
        low, high = np.where(reached, middle, low), np.where(reached, high, middle)
    return (low + high) / 2


def leading_eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) of a tridiagonal matrix for its eigenvalues ``values``, by inverse iteration."""
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(values).max() or 1.0
    found = np.zeros((len(values), len(t)))
    random = np.random.default_rng(5)
    for i, value in enumerate(values):
        close = found[:i][values[:i] - value < 1e-3 * scale]
        shifted = t - (value + (i + 1) * 4e-16 * scale) * np.eye(len(t))  # never exactly singular
        v = random.normal(size=len(t))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= close.T @ (close @ v)
        found[i] = v / np.linalg.norm(v)
    return found


def fit(vectors: DataFrame, k: int) -> Whitening | None:
    """The leading ``k`` components of the vectors ``x``, all of one length; None without any.

    Directions in which the vectors don't vary are left out.
    """
    if vectors.isEmpty():
        return None
    n, sums = entry_sums(vectors)
    if not len(sums):
        return None
    v = covariance(vectors, n, sums / n)
    diagonal, beside, q = tridiagonal(v)
    values = leading_eigenvalues(diagonal, beside, min(k, len(v)))
    values = values[values > LEAST_SHARE * np.trace(v)]
    return Whitening(n, sums, float(np.trace(v)), values, leading_eigenvectors(diagonal, beside, values) @ q.T
                     if len(values) else np.zeros((0, len(v))))


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Rows of ``x`` on the model's components, each of unit variance."""
    return (x - model.sums / model.n) @ model.components.T / np.sqrt(model.variances)


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, component, deviation, whitened, explained`` of each ``id, x`` row and component, counted from 1.

    ``deviation`` is the exact squared distance of n * x from the entry sums.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            x, sums = matrix(batch.column(1)), model.sums
            if max(x.max(initial=0), -x.min(initial=0)) > 1 << 18 or np.abs(sums).max() > 1 << 36:
                x, sums = x.astype(object), sums.astype(object)  # Python's unbounded numbers
            n, fixed = model.n, sum(int(s)**2 for s in sums)
            far = [Decimal(n * n * int(a) - 2 * n * int(b) + fixed) for a, b in zip((x * x).sum(1), x @ sums)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(far, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(whitened(x.astype(float), model).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x)))],
                names=["id", "component", "deviation", "whitened", "explained"])

    return vectors.select(F.col("id").cast("long"), "x").mapInArrow(
        run, "id long, component int, deviation decimal(38,0), whitened double, explained double")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors ``x`` is from the identity, at most."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whitened(matrix(batch.column(0)).astype(float), model)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64()))], names=["x"])

    k = len(model.variances)
    spread = covariance(vectors.select("x").mapInArrow(run, "x array<double>"), model.n, np.zeros(k))
    return float(np.abs(spread - np.eye(k)).max(initial=0))


def whole_steps(vector: Column) -> Column:
    """A vector's entries as whole numbers of 1/256, rounded down; null if any entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.greatest(F.least(
        F.floor(c.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return F.when(finite, steps)


def whiten(embeddings: DataFrame, k: int = 4) -> DataFrame:
    """Each ``id, vector`` row on the ``k`` leading components of all distinct vectors.

    Returns ``id, component, n, deviation, whitened, explained, identity_error``.
    Rows whose vector is null, or holds null or non-finite entries, are left out;
    so are vectors of another length than most distinct ones have. Rows that
    repeat are all answered, but each distinct vector counts once in the fit. An
    empty table, or vectors that are all equal, give no rows. Entries beyond
    2**23 in size count as 2**23.
    """
    rows = embeddings.select("id", whole_steps(F.col("vector")).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    same_length = F.size("x") == (length.length if length else 0)
    model = fit(distinct.where(same_length), k)
    if model is None or not len(model.variances):
        model = Whitening(1, np.zeros(1, np.int64), 1.0, np.ones(0), np.zeros((0, 1)))
        error, same_length = 0.0, F.lit(False)
    else:
        error = identity_error(distinct.where(same_length), model)
    return project(rows.where(same_length), model).select(
        "id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of embeddings on its four leading components; ``deviation`` is null beyond the range of a long."""
    rows = spark.read.parquet(table_path(base_dir, "embeddings")).selectExpr("vec_id as id", "embedding as vector")
    return whiten(rows).withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
