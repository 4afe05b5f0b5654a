"""Whitening of embeddings along their leading principal components.

The covariance matrix is never formed. Its product with a few vectors is one pass over the data, and
a Chebyshev polynomial of such products damps all directions but the leading ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import acosh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldweave.llm.components import store

# Vectors iterated beside the wanted ones; more of them need fewer passes.
EXTRA = 28
# Largest norm of V q - e q that counts as solved, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
# A filter may raise the first direction over the last wanted one by this much, or rounding errors show.
LIFT = 1e3
DEGREES = 12


def _steps(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors as whole steps of 1/scale, packed; those with null or non-finite entries are dropped."""
    for batch in batches:
        column = batch["embedding"]
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False))
        values = pc.list_flatten(batch["embedding"]).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
        good = np.isfinite(values).all(axis=1)
        steps = np.floor(values[good] * scale).astype("<i8")
        yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), pa.array([x.tobytes() for x in steps], pa.binary())], ["vec_id", "x"])


def unpacked(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, dims)


def summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of the small matrices that ``part`` gives for blocks of vectors. Tasks add up their own
    blocks first, and only the sum reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(unpacked(batch["x"], dims))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "entry"])

    width = part(np.zeros((1, dims), np.int64)).shape[1]
    sums = vectors.select("x").mapInArrow(run, f"place long, entry {kind}").groupBy("place").agg(F.sum("entry")).collect()
    return np.array([entry for _, entry in sorted(sums)]).reshape(-1, width)


def filtered(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, product: np.ndarray, cut: float, degree: int) -> np.ndarray:
    """Chebyshev polynomial of the matrix, at most 1 in size on eigenvalues up to ``cut``, applied to
    ``start``; ``product`` is the matrix times ``start``."""
    half = cut / 2
    before, now = start, (product - half * start) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (multiply(now) - half * now) - before
    return now


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, and their vectors.

    The matrix is only used through ``multiply``. Iterates until every wanted pair solves the
    eigenvalue equation up to TOLERANCE. The block grows where the spectrum is so flat that a few
    turns don't suffice; a block of all dimensions is exact at once.
    """
    rng = np.random.default_rng(0)
    wanted = min(wanted, dims)
    block = rng.standard_normal((dims, min(dims, wanted + EXTRA)))
    turn = 0
    while True:
        basis = np.linalg.qr(block)[0]
        product = multiply(basis)
        small = basis.T @ product
        values, turned = np.linalg.eigh((small + small.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        vectors, product = basis @ turned, product @ turned
        errors = np.linalg.norm(product - vectors * values, axis=0)[:wanted]
        if len(values) == dims or values[0] <= 0 or errors.max() <= TOLERANCE * values[0]:
            return values[:wanted], vectors[:, :wanted]
        turn += 1
        cut = max(values[-1], values[0] * 1e-6)
        lift = acosh(max(1, 2 * values[0] / cut - 1)) - acosh(max(1, 2 * values[wanted - 1] / cut - 1))
        degree = int(min(DEGREES, max(2, np.log(LIFT) / max(lift, 1e-9))))
        block = filtered(multiply, vectors, product, cut, degree)
        if turn % 8 == 0:
            block = np.hstack([block / np.linalg.norm(block, axis=0), rng.standard_normal((dims, min(dims, 2 * block.shape[1]) - block.shape[1]))])


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray, explained: np.ndarray,
              identity_error: float) -> Iterator[pa.RecordBatch]:
    dims, count = axes.shape
    for batch in batches:
        x = unpacked(batch["x"], dims)
        off = n * x - sums
        whitened = (x - sums / n) @ axes
        fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        rows = np.repeat(np.arange(len(x)), count)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(rows), n)),
             pa.array((off * off).sum(axis=1)[rows], mask=~fits[rows]), pa.array(whitened.ravel()), pa.array(np.tile(explained, len(x))),
             pa.array(np.full(len(rows), identity_error))],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project vectors on their leading principal components, each scaled to variance 1.

    Takes (vec_id, embedding); other columns are ignored. Entries c become floor(scale * c). Rows
    whose vector is null or holds null or non-finite entries are dropped, and so are vectors of
    another length than most have. Mean and covariance are those of the distinct vectors, so copies
    weigh nothing. Returns per row and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance to the mean, times n squared;
    null where it exceeds a long), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (largest departure of the whitened vectors' covariance from the identity).
    Directions without variance give no component, so equal vectors or an empty table give no rows.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("dims")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    dims = common.dims
    vectors = store(embeddings.select("vec_id", "embedding").mapInArrow(partial(_steps, dims=dims, scale=scale), f"vec_id {kind}, x binary"), "vectors")
    distinct = store(vectors.select("x").distinct(), "distinct-vectors")
    totals = summed(distinct, dims, lambda x: np.stack([x.sum(axis=0), np.full(dims, len(x))], axis=1), "long")
    if not len(totals):
        return spark.createDataFrame([], schema)
    n, sums = int(totals[0, 1]), totals[:, 0]
    mean = sums / n
    trace = summed(distinct, dims, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None] / n).sum()

    def multiply(block: np.ndarray) -> np.ndarray:
        return summed(distinct, dims, lambda x: (x - mean).T @ ((x - mean) @ block) / n)

    values, axes = leading_eigenpairs(multiply, dims, components)
    real = values > 1e-12 * max(trace, 1e-300)
    if not real.any():
        return spark.createDataFrame([], schema)
    axes = axes[:, real] / np.sqrt(values[real])

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ axes
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)]) / n

    *second, first = summed(distinct, dims, moments)
    error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(axes.shape[1])).max())
    return vectors.mapInArrow(partial(_whitened, n=n, sums=sums, axes=axes, explained=values[real] / trace, identity_error=error), schema)
