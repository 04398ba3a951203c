"""Whitening of vectors along their leading principal components.

The covariance matrix is never built. A Jacobi-Davidson search meets it only in products
with blocks of vectors, and each product is one pass of Spark over all rows, centred
before they are multiplied. The search keeps a subspace, takes the best eigenvectors in it
(Rayleigh-Ritz) and widens it by the solutions of projected correction equations, found by
a few steps of MINRES. Pairs that reached double precision get no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.tables import stored

#: Products that each solution of the correction equations takes.
INNER = 4
#: Directions beyond the wanted ones that the search starts with, and how many times the wanted ones the subspace may hold.
SPARE, WIDEST = 8, 6

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What whitening needs to know: the size and sum of the fitted list, its leading variances and unit axes (columns)."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    #: The sum of the variances of all dimensions.
    trace: float = 0.0
    #: The largest absolute entry of the whitened list's covariance matrix minus the identity.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean; whole numbers lose nothing however large they are."""
        base = self.total // self.n
        return (x - base).astype(np.float64) - (self.total - self.n * base) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def rows_of(column: pa.Array) -> np.ndarray:
    """A list column whose lists are all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(blocks: DataFrame, width: int, kind: np.dtype, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` of every block of rows, added up. As many tasks as there are cores each return one small block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [measure(np.frombuffer(b, kind).reshape(-1, width)) for batch in batches for b in batch.column("block").to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["part"])

    shape = measure(np.zeros((1, width), kind))
    parts = blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "part binary").collect()
    return np.sum([np.frombuffer(r["part"], shape.dtype).reshape(shape.shape) for r in parts], axis=0)


def minres(product: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, by equally many steps side by side."""
    beta = size = np.linalg.norm(wanted, axis=0)
    before, now = np.zeros_like(wanted), wanted / beta
    x, d, d_before = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    cosine = cosine_before = np.ones_like(beta)
    sine = sine_before = np.zeros_like(beta)
    for _ in range(steps):
        image = product(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * before
        length = np.linalg.norm(image, axis=0)
        diagonal = cosine * alpha - cosine_before * sine * beta
        upper, far = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        pivot = np.maximum(np.hypot(diagonal, length), np.finfo(float).tiny)
        cosine_before, sine_before, cosine, sine = cosine, sine, diagonal / pivot, length / pivot
        d, d_before = (now - far * d_before - upper * d) / pivot, d
        x = x + cosine * size * d
        size = -sine * size
        before, now, beta = now, image / np.maximum(length, np.finfo(float).tiny), length
    return x


def leading_pairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, wanted + SPARE))))[0]
    image, best, stuck = product(basis), np.inf, 0
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        basis, image, values = basis @ turn[:, ::-1], image @ turn[:, ::-1], values[::-1]
        found, value = basis[:, :wanted], values[:wanted]
        residual = image[:, :wanted] - found * value
        error = np.linalg.norm(residual, axis=0)
        unfinished = error > 8 * size * np.finfo(float).eps * max(value[0], 0)
        # Once errors are tiny, rounding may keep them from falling further.
        stuck += error.max() > best / 2 and best < 1e-9 * value[0]
        best = min(best, error.max())
        if not unfinished.any() or basis.shape[1] == size or stuck > 4:
            return value, found
        if basis.shape[1] + unfinished.sum() > WIDEST * wanted:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]

        def projected(x: np.ndarray, found=found, shift=value[unfinished]) -> np.ndarray:
            y = product(x) - shift * x
            return y - found @ (found.T @ y)

        step = minres(projected, -residual[:, unfinished], INNER)
        for _ in range(2):
            step = step / np.maximum(np.linalg.norm(step, axis=0), np.finfo(float).tiny)
            step = np.linalg.qr(step - basis @ (basis.T @ step))[0]
        step = step[:, : size - basis.shape[1]]
        basis, image = np.c_[basis, step], np.c_[image, product(step)]


def fit(vectors: DataFrame, components: int = 16, vector: str = "vector") -> Whitening | None:
    """Learn the whitening of a list of vectors, each distinct vector counting once.

    ``vector`` is an array of longs or doubles without null or non-finite entries. Vectors
    of another length than the commonest are left out. Fewer components than asked for come
    back where the vectors have fewer dimensions or don't vary along more axes; without any
    vectors the result is None.
    """
    given = vectors.select(F.col(vector).alias("x"))
    sizes = given.where("size(x) > 0").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    width, kind = sizes["size"], np.dtype(np.int64 if "bigint" in given.schema["x"].dataType.simpleString() else np.float64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([rows_of(batch.column("x")).tobytes()], pa.binary())], ["block"])

    blocks = stored(given.where(F.size("x") == width).distinct().mapInArrow(pack, "block binary"), "vector-blocks")
    count = summed(blocks, width, kind, lambda x: np.r_[len(x), x.sum(axis=0)])
    model = Whitening(int(count[0]), count[1:], np.ones(0), np.zeros((width, 0)))

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = model.centred(x)
            return rows.T @ (rows @ block)

        return summed(blocks, width, kind, part) / model.n

    trace = float(summed(blocks, width, kind, lambda x: np.array([(model.centred(x) ** 2).sum()]))[0]) / model.n
    values, axes = leading_pairs(product, width, min(components, width))
    varied = values > 8 * width * np.finfo(float).eps * trace
    fitted = Whitening(model.n, model.total, values[varied], axes[:, varied], trace)

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.c_[fitted.whitened(x), np.ones(len(x))]
        return rows.T @ rows

    moment = summed(blocks, width, kind, moments) / model.n
    covariance = moment[:-1, :-1] - np.outer(moment[-1, :-1], moment[-1, :-1])
    fitted.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    return fitted


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "vector") -> DataFrame:
    """Add ``whitened``, each row's coordinates along the components; null where the vector is null or of another length.

    Without a model every row's is null. Other columns and repeated rows stay as they are.
    """
    if model is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>"))
    width = len(model.total)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        fits = np.array([x is not None and len(x) == width for x in column], dtype=bool)
        out = pd.Series([None] * len(column), dtype=object)
        if fits.any():
            out[fits] = pd.Series([*model.whitened(np.stack(column[fits].to_list()))], index=out.index[fits])
        return out

    return vectors.withColumn("whitened", project(F.col(vector)))
