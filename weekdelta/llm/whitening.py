"""Whitening of embeddings from exact integer cross-products.

Entries become whole numbers, ``floor(1024 c) + 100000``. Each task packs the bits
of its rows into words, one series of words for every dimension and bit; the
cross-product of two dimensions is the weighted count of the bits that two
series share. The sums are exact, whatever the order of rows and tasks, and are
centred as whole numbers, so nothing cancels before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
CHUNK = 1 << 14
LONG = (1 << 63) - 1


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """One row of whole numbers for each vector."""
    values = np.asarray(pc.list_flatten(vectors).cast(pa.float64())).reshape(len(vectors), size)
    return np.floor(values * SCALE).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding or overflow, as Python integers, by counting shared bits."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    depth = max(1, int(shifted.max()).bit_length())
    rows = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.uint64)
    rows[:len(x)] = shifted
    bits = np.ascontiguousarray(rows.T)
    planes = [np.packbits((bits >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view(np.uint64) for b in range(depth)]
    total = np.zeros((x.shape[1],) * 2, object)
    for a, first in enumerate(planes):
        for b, second in enumerate(planes[:a + 1]):
            shared = np.stack([np.bitwise_count(row & second).sum(axis=1, dtype=np.int64) for row in first]).astype(object)
            total += (shared if a == b else shared + shared.T) << (a + b)
    # Undo the shift: (x' + low)(y' + low').
    sums, low = shifted.sum(axis=0, dtype=np.uint64).astype(object), low.astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def usable(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite entries, and the vectors' length.

    Vectors of another length than the longest can't be compared and are left out.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite)
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    return rows.where(F.size("embedding") == size), size


def scatter(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum of each dimension, and exact cross-products, summed up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                x = whole_numbers(batch.column(0).slice(start, CHUNK), size)
                count, sums, products = count + len(x), sums + x.astype(object).sum(axis=0), products + cross_products(x)
        if count:
            # Row -1 holds the sums; its last entry, one past the dimensions, is the number of vectors.
            i, j = np.triu_indices(size)
            values = [*products[i, j], *sums, count]
            i, j = np.concatenate([i, np.full(size + 1, -1)]), np.concatenate([j, np.arange(size + 1)])
            yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                   "value": pa.array([str(v) for v in values])})

    totals = rows.select("embedding").mapInArrow(partial, "i int, j int, value string").groupBy("i", "j").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
    for i, j, value in totals:
        if i >= 0:
            products[i, j] = products[j, i] = int(value)
        elif j < size:
            sums[j] = int(value)
        else:
            n = int(value)
    return n, sums, products


def components(n: int, sums: np.ndarray, products: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Unit eigenvectors of the covariance by falling eigenvalue, their factors, shares of the variance, and the error.

    The factor is one over the root of the eigenvalue, or 0 for a direction in which the vectors don't vary.
    """
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    trace = np.trace(covariance)
    varies = values > max(trace, 0) * 1e-13
    factors = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
    scaled = vectors * factors
    error = np.abs(scaled.T @ covariance @ scaled - np.diag(varies)).max(initial=0)
    return vectors, factors, values / trace if trace > 0 else np.zeros(len(values)), float(error)


def whitened(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the ``count`` strongest components, scaled to variance 1.

    One row per usable vector and component: ``vec_id``, ``component`` (from 1), ``n`` (number of vectors), ``deviation``
    (the sum over the dimensions of ``(n x - sum)^2``, exact; NULL if no long can hold it), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the result's covariance is from the
    identity). Vectors that are NULL or hold NULL or non-finite entries have no rows, repeated ones have rows
    each; without usable vectors the result is empty.
    """
    schema = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows, size = usable(embeddings)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    if not size:
        return embeddings.sparkSession.createDataFrame([], f"vec_id {id_type}, {schema}")
    n, sums, products = scatter(rows, size)
    vectors, factors, explained, error = components(n, sums, products, min(count, size))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(factors)
        for batch in batches:
            x = whole_numbers(batch.column(1), size)
            centred = n * x.astype(object) - sums
            if len(x) and size * int(np.abs(centred).max()) ** 2 <= LONG:
                centred = centred.astype(np.int64)
            deviation = [d if d <= LONG else None for d in (centred * centred).sum(axis=1).tolist()]
            places = (centred.astype(float) / n) @ vectors * factors
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(x) * k, n)),
                pa.array([d for d in deviation for _ in range(k)], pa.int64()), pa.array(places.ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "embedding").mapInArrow(project, f"vec_id {id_type}, {schema}")
