"""Whitening of embeddings with an exact covariance matrix.

Entries are rounded down to whole steps, so that all sums are sums of integers.
Each dimension is shifted to start at zero and cut into its bits; bit k of one
dimension for 64 vectors fills one machine word. The product of two dimensions,
summed over all vectors, is then the number of ones that two such planes share,
times a power of two, added up over all pairs of planes. No order of the rows,
no number of tasks and no retry changes the result by a single unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors whose bits are packed and multiplied at once.
ROWS = 4096
#: Weights of bit products are summed in digits of so many bits, which never overflow 64.
DIGIT = 16
#: Entries of more steps than this do not fit the sums and count as not finite.
LARGEST = 2.0**62


class Scatter(NamedTuple):
    """Exact sums over ``n`` vectors of ``x - low``: per dimension, and products of two."""

    low: np.ndarray
    top: int
    n: int
    sums: np.ndarray
    products: np.ndarray

    def covariance(self) -> np.ndarray:
        """Centred as integers; the division by n squared is the only rounding."""
        centred = self.n * self.products - np.outer(self.sums, self.sums)
        return (centred / self.n**2).astype(float)


def whole_steps(vectors: pa.Array, dims: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and their entries in whole steps."""
    length = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    own = np.flatnonzero(length == dims)
    entries = vectors.take(pa.array(own)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    x = np.floor(float(steps) * entries.reshape(len(own), dims))
    usable = (np.abs(x) < LARGEST).all(axis=1)  # false where an entry is null, too
    return own[usable], x[usable].astype(np.int64)


def bit_planes(x: np.ndarray, dim: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Bit ``bit[i]`` of dimension ``dim[i]`` of all rows, 64 rows to a word."""
    ones = ((x[:, dim] >> bit) & 1).astype(np.uint8)
    packed = np.packbits(np.pad(ones, ((0, -len(x) % 64), (0, 0))), axis=0)
    return np.ascontiguousarray(packed.T).view(np.uint64)


def add_products(total: np.ndarray, planes: np.ndarray, dim: np.ndarray, bit: np.ndarray) -> None:
    """Add the products of all pairs of dimensions, digit by digit, to ``total[digit, i, j]``, i <= j."""
    for i in range(len(planes)):
        shared = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64)
        shared[1:][dim[i + 1 :] == dim[i]] *= 2  # x * x holds each pair of its own bits twice
        weight = bit[i] + bit[i:]
        np.add.at(total, (weight // DIGIT, dim[i], dim[i:]), shared << (weight % DIGIT))


def _scatter(vectors: DataFrame, dims: int, steps: int) -> Scatter | None:
    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = whole_steps(batch.column("vector"), dims, steps)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dims)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], ["dim", "low", "high"]
                )

    ends = vectors.mapInArrow(extent, "dim bigint, low bigint, high bigint")
    ends = ends.groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dim").toPandas()
    if ends.empty:
        return None
    low, top = ends["low"].to_numpy(), (ends["high"] - ends["low"]).to_numpy()
    # A last dimension of ones makes the number of vectors and the plain sums products like others.
    bits = [*(int(t).bit_length() for t in top), 1]
    dim = np.repeat(np.arange(dims + 1), bits)
    bit = np.concatenate([np.arange(b) for b in bits])
    shape = (2 * max(bits) // DIGIT + 1, dims + 1, dims + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            _, x = whole_steps(batch.column("vector"), dims, steps)
            x = np.column_stack([x - low, np.ones(len(x), np.int64)])
            for begin in range(0, len(x), ROWS):
                add_products(total, bit_planes(x[begin : begin + ROWS], dim, bit), dim, bit)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])

    cells = vectors.mapInArrow(multiply, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(shape, object)
    for cell, value in cells.collect():
        total.ravel()[cell] = value
    upper = sum(total[d] * (1 << DIGIT * d) for d in range(shape[0]))
    products = np.triu(upper) + np.triu(upper, 1).T
    return Scatter(low, int(top.max()), products[-1, -1], products[:-1, -1], products[:-1, :-1])


def whiten(
    vectors: DataFrame, components: int = 32, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector and principal component, for at most ``components`` of them.

    An entry c counts as floor(``steps`` * c) steps; a constant added to a dimension changes
    nothing. Components are unit eigenvectors of the covariance of all vectors, numbered from 1 by
    falling eigenvalue. Returns ``vec_id, component``, the number of vectors ``n``, ``deviation``
    (the squared distance from the mean times n squared, exact), ``whitened`` (the vector less the
    mean, along the component, over the square root of its eigenvalue), ``explained`` (the
    eigenvalue's share of the total variance) and ``identity_error`` (the largest entry by which
    the covariance of the whitened values differs from the identity).

    Null vectors and vectors with null, infinite or undefined entries are left out, as are entries
    beyond 2^62 steps and vectors of another length than most. Repeated vectors and null ids count
    like others. Along a component without variance ``whitened`` is null. Without usable vectors
    there are no rows. Other columns are ignored.

    The driver receives sums by pairs of dimensions, never vectors.
    """
    vectors = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = (
        "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dims")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    fit = _scatter(vectors, usual["dims"], steps) if usual else None
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)

    dims, n = usual["dims"], fit.n
    covariance = fit.covariance()
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    variance = float(np.trace(covariance))
    spread = values > variance * dims * np.finfo(float).eps
    basis = axes / np.sqrt(np.where(spread, values, np.nan))
    used = basis[:, spread]
    error = float(np.abs(used.T @ covariance @ used - np.eye(used.shape[1])).max()) if spread.any() else None
    explained = values.clip(0) / variance if variance else np.full(len(values), np.nan)
    mean = (fit.sums / n).astype(float)
    exact = np.int64 if dims * fit.top * max(fit.top, *fit.sums) < 2**63 else object
    square = int(fit.sums @ fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            own, x = whole_steps(batch.column("vector"), dims, steps)
            x = x - fit.low
            own_square = (x.astype(exact) ** 2).sum(axis=1).tolist()
            with_sums = (x.astype(exact) @ fit.sums.astype(exact)).tolist()
            deviation = [n * n * a - 2 * n * b + square for a, b in zip(own_square, with_sums)]
            deviation = pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(own)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(own)).take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(row), n)),
                    deviation.take(row),
                    pa.array(((x - mean) @ basis).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(own)), from_pandas=True),
                    pa.array([error] * len(row), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)
