"""Whitening of embeddings: uncorrelated components of variance one.

The covariance comes from exact whole numbers. Every entry is scaled and rounded
down to an integer. In each block of vectors the least value of a dimension is
taken off, and each bit of what is left is packed for 64 vectors into one machine
word. The number of common ones of two such bit planes, weighted by both bits'
values, is their part of the sum of products of two dimensions. A constant
dimension beside the others makes the same sums give the number of vectors and
the sum of each dimension.

Only these sums reach the driver, one number for each two dimensions. They are
centred as integers, so no digit is lost however far the entries lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources import workspace

SCALE = 64
COMPONENTS = 32
#: Entries of a block of vectors whose bits are packed at a time.
BLOCK_ENTRIES = 1 << 18


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def product_sums(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in exact integers of any size, from counts of common bits."""
    least = rows.min(axis=0)
    rest = (rows - least).astype(np.uint64).T
    planes, weights, dims = [], [], []
    for dim, values in enumerate(rest):
        for bit in range(int(values.max()).bit_length()):
            ones = np.packbits((values >> np.uint64(bit)).astype(np.uint8) & 1)
            planes.append(np.pad(ones, (0, -len(ones) % 8)).view(np.uint64))
            weights.append(1 << bit)
            dims.append(dim)
    n, least = len(rows), least.astype(object)
    sums, products = np.zeros(len(rest), object), np.zeros((len(rest), len(rest)), object)
    if planes:
        table, weights = np.stack(planes), np.array(weights, object)
        np.add.at(sums, dims, np.bitwise_count(table).sum(axis=1, dtype=np.int64).astype(object) * weights)
        begins = np.flatnonzero(np.diff(dims, prepend=-1))
        present = np.array(dims)[begins]
        # Counts times both weights stay below 2**63 unless the entries are huge.
        if n.bit_length() + 2 * int(weights.max()).bit_length() + 2 < 63:
            weights = weights.astype(np.int64)
        for plane, weight, dim in zip(table, weights, dims):
            common = np.bitwise_count(table & plane).sum(axis=1, dtype=np.int64)
            products[dim, present] += np.add.reduceat(common * weights, begins) * weight
    return products + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


def _sum_rows(scale: int):
    """size, i, j and total: per length of vectors, the sums of products, the constant dimension last."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column(0)
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                flat = vectors.filter(pa.array(sizes == size)).flatten().to_numpy(zero_copy_only=False)
                block = max(64, BLOCK_ENTRIES // (size + 1) // 64 * 64) * size
                for start in range(0, len(flat), block):
                    part = _integers(flat[start:start + block].reshape(-1, size), scale)
                    totals[size] = totals.get(size, 0) + product_sums(np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), size)), pa.array(i), pa.array(j),
                 pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], names=["size", "i", "j", "total"])

    return rows


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into components: sums and number of the fitted vectors, and the components.

    ``axes`` has one column per component, each already divided by the component's
    standard deviation; ``explained`` is its share of the whole variance.
    """

    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float | None


def fit_whitening(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE,
                  components: int = COMPONENTS) -> Whitening | None:
    """Components of the vectors of the most frequent length (of equally frequent ones, the longest).

    Entries c count as floor(scale * c). Components without variance are left out.
    ``identity_error`` says how far the covariance of the whitened vectors is from
    the identity. None if no vector is usable.
    """
    workspace.ensure_checkpoint_dir(vectors.sparkSession)
    good = vectors.where(usable(vectors[vector])).select(vectors[vector].cast("array<double>").alias("v"))
    totals = (good.mapInArrow(_sum_rows(scale), "size long, i long, j long, total decimal(38, 0)")
              .groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38, 0)").alias("total")).checkpoint())
    top = totals.where("i = size AND j = size").orderBy(F.desc("total"), F.desc("size")).first()
    if top is None:
        return None
    size, n = top["size"], int(top["total"])
    matrix = np.zeros((size + 1, size + 1), object)
    for row in totals.where(F.col("size") == size).collect():
        matrix[row["i"], row["j"]] = matrix[row["j"], row["i"]] = int(row["total"])
    sums = matrix[size, :size]
    centred = n * matrix[:size, :size] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(components, int((values > values[0] * size * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    values, axes = values[:count], axes[:, :count] / np.sqrt(values[:count])
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(count)).max()) if count else None
    return Whitening(scale, n, [int(s) for s in sums], axes, (values / np.trace(covariance)).tolist(), error)


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """vec_id, deviation and whitened (one value per component) for every usable vector of the fitted length.

    deviation is the squared distance from the mean in units of 1 / n, an exact
    integer. Vectors that are null or hold null or non-finite entries are left out.
    Repeated rows each have a result, ids may be null, and other columns are
    ignored. Without a model, as from an empty table, there are no rows.
    """
    size = len(model.sums) if model else 0

    @F.pandas_udf("deviation string, whitened array<double>")
    def project(values: pd.Series) -> pd.DataFrame:
        rows = _integers(np.stack(values.to_numpy()), model.scale)
        # Taken off both sides first, so that the difference keeps its digits.
        middle = np.array([s // model.n for s in model.sums])
        rest = np.array([s % model.n for s in model.sums])
        off = rows - middle
        whitened = (off - rest / model.n) @ model.axes
        if (int(np.abs(off).max()) + 1) ** 2 * model.n ** 2 * size >= 1 << 63:
            off = off.astype(object)
        deviation = ((model.n * off - rest) ** 2).sum(axis=1)
        return pd.DataFrame({"deviation": [str(d) for d in deviation], "whitened": list(whitened)})

    good = vectors.where(usable(vectors[vector]) & (F.size(vectors[vector]) == size))
    return (good.select(vectors[vec_id].alias("vec_id"), project(vectors[vector].cast("array<double>")).alias("p"))
            .select("vec_id", F.col("p.deviation").cast("decimal(38, 0)").alias("deviation"), "p.whitened"))
