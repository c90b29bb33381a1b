"""Whitening of embeddings: coordinates along the main directions of variation, each with variance one.

Entries are taken as whole numbers, so that sums over any number of vectors are exact.  Three passes over
the vectors: their sums, the sums of products of the centred entries, and the projection.  Every task
returns one vector or matrix of partial sums.  What is left for the driver is one square matrix as
large as a vector is long.  Its leading eigenvectors come from a Householder reduction to tridiagonal
form, bisection of the eigenvalues by Sturm counts, and inverse iteration, in which vectors of close
eigenvalues are kept at right angles.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.session import materialize, table_path

#: Scaled entries beyond this size count as this size.
LARGEST = 1 << 40
#: Eigenvalues below this share of the largest one are rounding errors of directions without variance.
FLAT = 1e-13
#: Eigenvalues nearer to each other than this share of the largest one form a cluster.
CLUSTER = 1e-3
_EXACT = decimal.Context(prec=38)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, second diagonal, and reflection vectors as columns."""
    rest, vectors = matrix.astype(np.float64), np.zeros(matrix.shape)
    for j in range(len(rest) - 2):
        column = rest[j + 1 :, j].copy()
        length = np.copysign(np.linalg.norm(column), column[0])
        if length == 0:
            continue
        column[0] += length
        column /= np.linalg.norm(column)
        block = rest[j + 1 :, j + 1 :]
        image = block @ column
        image -= column * (column @ image)
        block -= 2 * (np.outer(column, image) + np.outer(image, column))
        rest[j + 1, j] = -length
        vectors[j + 1 :, j] = column
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), vectors


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    The pivots of the matrix minus x that are negative count the eigenvalues below x (Sturm), which
    halves an interval around each eigenvalue until neighbouring numbers are reached.
    """
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    squares, tiny = np.concatenate([[0], beside**2]), np.finfo(float).tiny ** 0.5
    most_below = len(diagonal) - 1 - np.arange(count)
    for _ in range(100):
        middle = (low + high) / 2
        below, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            below += pivot < 0
        higher = below <= most_below
        low, high = np.where(higher, middle, low), np.where(higher, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance are left out.
    """
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > FLAT * max(np.trace(matrix), 0)]
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    random, vectors = np.random.default_rng(1), np.empty((len(diagonal), len(values)))
    for j, value in enumerate(values):
        near = vectors[:, :j][:, values[:j] - value < CLUSTER * values[0]]
        shifted = band - np.eye(len(band)) * (value + values[0] * 1e-15 * (8 + j))
        vector = random.standard_normal(len(band))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, j] = vector / np.linalg.norm(vector)
    for reflection in reflections.T[::-1]:
        vectors -= 2 * np.outer(reflection, reflection @ vectors)
    return values, vectors / np.linalg.norm(vectors, axis=0)


class Whitening(NamedTuple):
    """What the fit learns; its size depends on the length of a vector alone."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def _matrices(batches: Iterator[pa.RecordBatch], scale: float, shift: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of vectors of one length with their entries as whole numbers."""
    for batch in batches:
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        yield batch, np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64) + shift


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    value = F.col(vector_column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(value.isNotNull() & finite & (F.size(value) > 0))
    return rows.select(F.col(id_column).alias("id"), value.alias("vector"))


def _sums(rows: DataFrame, scale: float, shift: int) -> tuple[int, list[int]]:
    """Number of vectors of the most frequent length (the longest of equally frequent ones), and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths()
            for size in sizes.unique():
                own = batch.filter(pa.compute.equal(sizes, size))
                for _, numbers in _matrices([own], scale, shift):
                    n, sums = found.get(size.as_py(), (0, 0))
                    found[size.as_py()] = n + len(numbers), sums + numbers.sum(axis=0).astype(object)
        for size, (n, sums) in found.items():
            exact = pa.array([[decimal.Decimal(s) for s in sums]], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([n]), exact], ["length", "n", "sums"])

    partial = materialize(rows.select("vector").mapInArrow(run, "length int, n long, sums array<decimal(38,0)>"))
    most = partial.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, []
    entries = partial.where(F.col("length") == most.length).select(F.posexplode("sums").alias("place", "sum"))
    return most.n, [int(r.sum) for r in entries.groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").collect()]


def _centred(numbers: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    whole, rest = zip(*(divmod(s, n) for s in sums))
    return (numbers - np.array(whole)).astype(np.float64) - np.array(rest) / n


def _covariance(rows: DataFrame, n: int, sums: list[int], scale: float, shift: int) -> np.ndarray:
    """Sums of products of centred entries over all vectors, divided by their number."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for _, numbers in _matrices(batches, scale, shift):
            centred = _centred(numbers, n, sums)
            total += centred.T @ centred
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(list(total))], ["place", "row"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(b.column("row").flatten().to_numpy().reshape(-1, len(sums)).sum(axis=0) for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total])], ["place", "row"])

    schema = "place long, row array<double>"
    summed = rows.select("vector").mapInArrow(products, schema).groupBy("place").applyInArrow(add, schema)
    matrix = np.zeros((len(sums), len(sums)))
    for r in summed.collect():
        matrix[r.place] = r.row
    return (matrix + matrix.T) / (2 * n)


def fit(vectors: DataFrame, components: int = 8, scale: float = 1024.0, shift: int = 0, vector_column: str = "embedding") -> Whitening:
    """Learn the main components of all vectors, whose entries count as floor(scale * entry) + shift."""
    rows = _usable(vectors, vector_column, vector_column)
    n, sums = _sums(rows, scale, shift)
    if not n:
        return Whitening(0, [], np.empty(0), np.empty((0, 0)), 0.0)
    covariance = _covariance(rows.where(F.size("vector") == len(sums)), n, sums, scale, shift)
    return Whitening(n, sums, *leading_components(covariance, components), float(np.trace(covariance)))


def _deviations(numbers: np.ndarray, n: int, sums: list[int]) -> list[decimal.Decimal]:
    """Sum over the entries x of (n * x - sum)^2 for each vector, exactly."""
    whole, rest = (np.array(part) for part in zip(*(divmod(s, n) for s in sums)))
    numbers = numbers - whole
    if numbers.size and len(sums) * (n * (float(np.abs(numbers).max()) + 1)) ** 2 > 2**62:
        numbers = numbers.astype(object)
    return [_EXACT.create_decimal(int(d)) for d in ((n * numbers - rest) ** 2).sum(axis=1)]


def transform(
    vectors: DataFrame, model: Whitening, scale: float = 1024.0, shift: int = 0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector's id, ``deviation`` and ``whitened``, its coordinates along the components."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, variances, components, _ = shared.value
        for batch, numbers in _matrices(batches, scale, shift):
            whitened = _centred(numbers, n, sums) @ components / np.sqrt(variances)
            exact = pa.array(_deviations(numbers, n, sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), exact, pa.array(list(whitened), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    rows = _usable(vectors, id_column, vector_column).where(F.size("vector") == len(model.sums))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("id", id_column)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, in size, of the covariance of the column ``whitened`` minus the identity matrix."""
    places = range(components)
    means = whitened.agg(*[F.avg(F.col("whitened")[i]) for i in places]).first()
    centred = [F.col("whitened")[i] - F.lit(means[i]) for i in places]
    pairs = [(i, j) for i in places for j in places if i <= j]
    found = whitened.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found))


def whiten(
    vectors: DataFrame, components: int = 8, scale: float = 1024.0, shift: int = 0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Fit on all vectors and return each one's coordinate along each component, a row per vector and component.

    Output: the id, ``component`` from 1 by falling variance, ``n`` (vectors in the fit), ``deviation`` (exact sum
    over the entries of (n * entry - sum)^2), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``, a measure of the whole result.

    Null and empty vectors and those with a null or non-finite entry take no part, nor do vectors of another
    length than most have.  Repeated rows count each time; ids may be null.  There are fewer
    components where vectors are short or vary in fewer directions, and no rows if all are equal.
    """
    model = fit(vectors, components, scale, shift, vector_column)
    found, count = transform(vectors, model, scale, shift, id_column, vector_column), len(model.variances)
    if not count:
        found, error = found.limit(0), 0.0
    else:
        found = materialize(found)
        error = identity_error(found, count)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return found.select(
        id_column, F.lit(model.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        id_column, (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight main components."""
    found = whiten(spark.read.parquet(table_path(folder, "embeddings")), components=8, scale=1024.0, shift=100_000)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
