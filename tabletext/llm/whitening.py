"""Whiten embeddings along the main components of their covariance.

The covariance is gathered in two passes over all vectors: exact sums first, then
products of the centred vectors. Its eigenvectors come from spectral
divide-and-conquer: the polar factor of the shifted covariance, computed by the
QDWH iteration, tells the directions above the shift from those below; both
subspaces are split again until each holds one component. Mean and components,
whose size depends on the vectors' length alone, are then sent to every task,
which projects its vectors and divides them by the standard deviations.

Vectors are in fixed point, as whole numbers, so that sums are exact in any order.

Defined results: null vectors, and those with a null, infinite or huge entry, are
left out, as are vectors of another length than most (the longer length at a
tie); components with no variance, or hardly any against the first, are left
out; equal vectors all count; a table without vectors gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.frames import stored

#: Entries of this size or more, in fixed point, are taken for faults.
HUGE = 2.0**46
#: Variance against that of the first component from which a component counts.
LEAST_VARIANCE = 1e-10
#: Part of a matrix's norm that may be left between two subspaces.
ROUNDING = 1e-13


def fixed_point(df: DataFrame, column: str, scale: int) -> DataFrame:
    """`df` with `column` as whole numbers, `scale` to the unit, rounded down; rows with unusable vectors are left out."""
    scaled = F.transform(column, lambda c: c.cast("double") * scale)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < HUGE, F.lit(False)))
    whole = F.when(usable, F.transform(scaled, lambda c: F.floor(c)))
    return df.withColumn(column, whole).filter(F.col(column).isNotNull())


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    x, least = a / np.linalg.norm(a), 1e-17
    while True:
        root = np.cbrt(4 * (1 - least**2) / least**4)
        wide = np.sqrt(1 + root)
        p = wide + np.sqrt(np.maximum(8 - 4 * root + 8 * (2 - least**2) / (least**2 * wide), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(len(a))]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[: len(a)] @ basis[len(a) :].T
        new = (new + new.T) / 2
        least = min(least * (p + q * least**2) / (1 + r * least**2), 1.0)
        if np.linalg.norm(new - x) < 1e-15 * len(a):
            return new
        x = new


def _shifts(a: np.ndarray) -> Iterator[float]:
    """Places at which to part the eigenvalues, the likeliest to halve them first."""
    middle = np.trace(a) / len(a)
    reach = np.linalg.norm(a - middle * np.eye(len(a)))
    yield float(np.median(np.diag(a)))
    yield middle
    for parts in (2, 5, 17, 101):
        yield from middle + reach * np.linspace(-1, 1, parts + 1)[1:-1]


def components(a: np.ndarray, norm: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (in columns) of a symmetric matrix, in no order."""
    norm = norm or np.linalg.norm(a)
    size = len(a)
    flat = np.linalg.norm(a - np.diag(np.diag(a))) <= ROUNDING * norm
    if flat:
        return np.diag(a).copy(), np.eye(size)
    random = np.random.default_rng(size).standard_normal((size, size))
    for shift in _shifts(a):
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < size:
            continue
        start, _ = np.linalg.qr(upper @ random)
        basis, _ = np.linalg.qr(upper @ start[:, :rank], mode="complete")
        turned = basis.T @ a @ basis
        if np.linalg.norm(turned[:rank, rank:]) <= ROUNDING * norm * size:
            break
    else:
        raise ArithmeticError("no shift parts the eigenvalues")
    high, low = turned[:rank, :rank], turned[rank:, rank:]
    (e1, v1), (e2, v2) = (components((m + m.T) / 2, norm) for m in (high, low))
    return np.concatenate([e1, e2]), np.hstack([basis[:, :rank] @ v1, basis[:, rank:] @ v2])


@dataclass
class Whitening:
    """What whitening needs to know of all vectors."""

    n: int
    sums: list[int]
    axes: np.ndarray  # unit vectors in columns, by falling variance
    variances: np.ndarray
    total_variance: float


def _matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and entries of the vectors that have `size` entries."""
    fits = np.flatnonzero(pc.equal(pc.list_value_length(vectors), size).to_numpy(zero_copy_only=False))
    return fits, pc.list_flatten(vectors.take(pa.array(fits))).to_numpy().reshape(len(fits), size)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact sums of the vectors of the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(pc.list_value_length(batch.column(0))).to_pylist():
                _, x = _matrix(batch.column(0), size)
                # A place before the first one counts the vectors.
                rows = {"size": [size] * (size + 1), "place": range(-1, size), "total": [len(x), *x.sum(axis=0).tolist()]}
                yield pa.RecordBatch.from_pydict(rows, pa.schema([("size", pa.int32()), ("place", pa.int32()), ("total", pa.int64())]))

    parts = stored(vectors.mapInArrow(add, "size int, place int, total bigint"), "vector-sums")
    sums = parts.groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    most = sums.filter("place = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return 0, []
    rows = sums.filter((F.col("size") == most["size"]) & (F.col("place") >= 0)).orderBy("place").collect()
    return int(most["total"]), [int(r["total"]) for r in rows]


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of the vectors, by products of centred ones."""
    size, mean = len(sums), np.array([s / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size)[1] - mean
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size**2)), pa.array(products.ravel())], ["cell", "product"])

    parts = vectors.mapInArrow(multiply, "cell bigint, product double")
    cells = parts.groupBy("cell").agg(F.sum("product").alias("product")).orderBy("cell").toArrow()
    return cells["product"].to_numpy().reshape(size, size) / n


def fit_whitening(vectors: DataFrame, column: str, most: int) -> Whitening:
    """Mean and the `most` components of largest variance of fixed-point vectors."""
    vectors = vectors.select(column).filter(F.col(column).isNotNull())
    n, sums = _sums(vectors)
    if not sums:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, n, sums)
    values, axes = components(covariance) if covariance.any() else (np.zeros(len(sums)), np.eye(len(sums)))
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > LEAST_VARIANCE * values.max()]
    return Whitening(n, sums, axes[:, order], values[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, id_col: str, column: str) -> DataFrame:
    """(`id_col`, `deviation`, `whitened`) of every vector of the model's length.

    `whitened` has one entry for each component. `deviation` is the squared
    distance from the mean times the square of the number of vectors: exact, and
    null where that takes more than 64 bits.
    """
    n, sums, mean = model.n, np.array(model.sums), np.array([s / model.n for s in model.sums])
    shared = vectors.sparkSession.sparkContext.broadcast((mean, model.axes / np.sqrt(model.variances)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            fits, x = _matrix(batch.column(1), len(mean))
            fits_64_bits = (((x - mean) * n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            values = (x - mean) @ axes
            bounds = pa.array(np.arange(len(x) + 1) * axes.shape[1], pa.int32())
            columns = [
                batch.column(0).take(pa.array(fits)),
                pa.array(deviation, mask=~fits_64_bits),
                pa.ListArray.from_arrays(bounds, pa.array(values.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "deviation", "whitened"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(id_col, column).filter(F.size(column) == len(mean))
    return rows.mapInArrow(project, f"`{id_col}` {id_type}, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, size: int) -> float:
    """Largest difference between an entry of the covariance of `whitened` and that of the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    cells = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    return max(whitened.agg(*cells).first(), default=0.0)


def whitened_components(vectors: DataFrame, id_col: str, column: str, most: int = 8) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    Besides `whitened` and `deviation` there are `n` (vectors), `explained` (the
    component's part of all variance) and `identity_error`, which tells how far
    the whitened vectors are from being white.
    """
    model = fit_whitening(vectors, column, most)
    if not len(model.variances):
        id_type = vectors.schema[id_col].dataType.simpleString()
        schema = f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    rows = stored(whiten(vectors, model, id_col, column), "whitened-vectors")
    error = identity_error(rows, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
