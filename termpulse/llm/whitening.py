"""Whitening embeddings along their strongest directions.

The directions are eigenvectors of the covariance. A block of vectors is
iterated until it spans them: a Chebyshev polynomial of the covariance is
applied to the block, which damps the directions that are not wanted and lets
the others grow. The block is then made orthonormal (QR), and the small
covariance within it is solved (Rayleigh-Ritz). That ends when the residuals
show that the directions are exact, or no longer shrink as rounding is all that
is left of them.

Each product of the covariance and the block is one pass over the rows, summed
by Spark. The driver holds the block only: as many numbers as a vector has,
times the width of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.llm.tables import written

COMPONENTS = 32
#: Vectors in the block besides those wanted; the more there are, the faster the wanted ones stand out.
GUARDS = 16
#: Degree of the polynomial: passes over the rows in each round.
DEGREE = 10
#: Passes that estimate the smallest eigenvalue.
PROBES = 12
#: Residuals of this size, relative to the largest eigenvalue, are exact; those below the second number may be, too.
EXACT, NEARLY = 1e-14, 1e-11
#: Rounds after which a block that is not exact is made twice as wide.
ROUNDS = 12
#: Steps of the grid on which entries are rounded down, for 1, and what is added to all of them.
STEPS, OFFSET = 64, 1_000_000

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Axes:
    """Sums and directions of ``rows`` vectors: ``vectors`` has a unit column for each of the falling ``values``."""

    rows: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    residual: float
    identity_error: float


def whole_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, x``: vectors as whole numbers, without those that are null or hold a null, NaN or infinite entry.

    Of vectors with different lengths, only those of the most frequent length stay (of the longest if tied); so
    do none that are empty.
    """
    c = F.transform(vector, lambda c: c.cast("double"))
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = F.transform(c, lambda c: F.floor(STEPS * c) + OFFSET)
    good = F.coalesce(F.forall(c, entry_ok), F.lit(False)) & (F.size(vector) > 0)
    kept = written(rows.where(good).select(F.col(id_column).alias("vec_id"), whole.alias("x")), "whole-vectors")
    lengths = kept.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return kept.where(F.size("x") == F.lit(usual))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance_product(x: DataFrame, rows: int, sums: np.ndarray) -> Product:
    """A function that multiplies the covariance of the rows and a block of columns in one pass.

    Entries are centred as whole numbers before anything is multiplied, so no digits are lost to the mean.
    """
    context = x.sparkSession.sparkContext

    def product(block: np.ndarray) -> np.ndarray:
        shared = context.broadcast((block, sums))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, sums = shared.value
            total = np.zeros(block.shape)
            for batch in batches:
                if batch.num_rows:
                    centred = (rows * _matrix(batch.column(0)) - sums) / rows
                    total += centred.T @ (centred @ block)
            places = pa.array(np.arange(total.size), pa.int32())
            yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel())], ["place", "value"])

        parts = x.select("x").mapInArrow(multiply, "place int, value double")
        found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        shared.destroy()
        out = np.zeros(block.size)
        out[found["place"].to_numpy()] = found["value"].to_numpy()
        return out.reshape(block.shape) / rows

    return product


def smallest_eigenvalue(product: Product, size: int, rng: np.random.Generator) -> float:
    """A lower bound of the spectrum, nearly always: the least Ritz value of a Lanczos run, less its residual."""
    q = rng.standard_normal((size, 1))
    basis = [q / np.linalg.norm(q)]
    images: list[np.ndarray] = []
    for _ in range(min(PROBES, size)):
        images.append(product(basis[-1]))
        span = np.hstack(basis)
        left = images[-1] - span @ (span.T @ images[-1])
        left -= span @ (span.T @ left)
        if (norm := np.linalg.norm(left)) <= 1e-9 * np.linalg.norm(images[-1]):
            break
        basis.append(left / norm)
    span, image = np.hstack(basis[: len(images)]), np.hstack(images)
    values, turns = np.linalg.eigh(span.T @ image)
    residual = np.linalg.norm(image @ turns[:, 0] - values[0] * (span @ turns[:, 0]))
    return max(0.0, values[0] - residual)


def filtered(product: Product, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial that is small from ``low`` to ``high``, applied to the block and scaled to 1 at ``top``.

    ``image`` is the product of the covariance and the block.
    """
    half, centre = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - centre)
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - centre * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Eigenvalues from the largest, unit eigenvectors, their products with the covariance, and the largest residual.

    A block as wide as the vectors spans everything and is exact at once.
    Eigenvalues too close to tell apart at the edge of the block make it wider.
    """
    rng = np.random.default_rng(seed)
    width = min(size, wanted + GUARDS)
    low = smallest_eigenvalue(product, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    before, rounds = np.inf, 0
    while True:
        image = product(block)
        small = block.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        block, image = block @ turns, image @ turns
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        stalled = residual <= NEARLY * top and residual > before / 2
        if width == size or residual <= EXACT * top or stalled:
            return values[:wanted], block[:, :wanted], image[:, :wanted], residual
        before, rounds = residual, rounds + 1
        if rounds % ROUNDS == 0:
            width = min(size, 2 * width)
            block = np.linalg.qr(np.hstack([block, rng.standard_normal((size, width - block.shape[1]))]))[0]
            continue
        low = min(low, values[-1])
        if values[-1] - low > 1e-9 * top:
            image = filtered(product, block, image, low, values[-1], top)
        block = np.linalg.qr(image)[0]


def principal_axes(x: DataFrame, components: int = COMPONENTS) -> Axes | None:
    """The strongest directions of the rows of ``x``, without those along which all rows are equal; None without rows."""
    places = x.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    totals = sorted(places.agg(F.sum("value").alias("s"), F.count("value").alias("n")).collect())
    if not totals:
        return None
    rows, sums = totals[0]["n"], np.array([t["s"] for t in totals], "i8")
    centred = F.transform(F.arrays_zip("x", F.lit(sums.tolist()).alias("s")), lambda e: (rows * e["x"] - e["s"]) / F.lit(float(rows)))
    trace = x.select(F.aggregate(centred, F.lit(0.0), lambda t, c: t + c * c).alias("t")).agg(F.sum("t")).first()[0] / rows
    size = len(sums)
    values, vectors, images, residual = leading_eigenvectors(covariance_product(x, rows, sums), size, min(components, size))
    real = values > 1e-12 * max(trace, 1e-300)
    values, vectors, images = values[real], vectors[:, real], images[:, real]
    scale = np.sqrt(values)
    off = np.abs((vectors / scale).T @ (images / scale) - np.eye(len(values))).max(initial=0.0)
    return Axes(rows, sums, trace, values, vectors, float(residual), float(off))


def whitened(rows: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each usable row's place along each direction, in standard deviations: a row per vector and component.

    ``deviation`` is the exact squared distance to the mean, times the squared
    number of rows; null if it exceeds a long. ``explained`` is the component's
    share of the variance. ``identity_error`` is the largest entry by which the
    covariance of the result differs from the identity. Directions without
    variance are left out, so a table of equal vectors gives no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    x = whole_vectors(rows, id_column, vector)
    axes = principal_axes(x, components)
    if axes is None:
        return x.sparkSession.createDataFrame([], schema)
    names = [part.split()[0] for part in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned, count = axes.vectors / np.sqrt(axes.values), len(axes.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = axes.rows * _matrix(batch.column(1)) - axes.sums
            fits = (apart.astype("f8") ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits)
            every = np.repeat(np.arange(batch.num_rows), count)
            lines = batch.num_rows * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(every)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype="i4"), batch.num_rows)),
                    pa.array(np.full(lines, axes.rows)),
                    deviation.take(pa.array(every)),
                    pa.array((apart / axes.rows @ turned).ravel()),
                    pa.array(np.tile(axes.values / axes.trace, batch.num_rows)),
                    pa.array(np.full(lines, axes.identity_error)),
                ],
                names,
            )

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)
