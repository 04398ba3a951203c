"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Each vector is projected on many random directions. Vectors that lie far out on the same
direction meet there, in the dense window at the end of the sorted projections; how many
directions a vector attends follows from the wanted recall. Those that meet are compared
pair by pair: how often both fall within a window around the other's value on further
directions, and, if that happens often enough, by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.links import components
from docflat.llm.tables import stored

#: Vectors that meet on a direction on average, and at most in one block of a task.
MEETING, BLOCK = 600, 1500
#: Directions on which collisions are counted.
COUNTED = 24
#: Share of pairs at the wanted cosine that each of the two steps may miss.
MISS = 0.003
#: Projections, and pairs of vectors, that a task holds at a time, so that its memory depends neither on the number of directions nor on that of links.
PROJECTED, PAIRED = 2_000_000, 50_000


@lru_cache(maxsize=8)
def directions(n: int, dimension: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimension, n))


def sample_pairs(dimension: int, cosine: float, n: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors at exactly the given cosine, to calibrate recall with."""
    rng = np.random.default_rng(7)
    a, b = rng.standard_normal((2, n, dimension))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    return a, cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)


def attended(vectors: np.ndarray, n: int, places: int) -> np.ndarray:
    """The ends of directions on which each vector lies farthest out."""
    if places >= 2 * n:
        return np.tile(np.arange(2 * n, dtype=np.int32), (len(vectors), 1))
    found = np.empty((len(vectors), places), dtype=np.int32)
    step = max(1, PROJECTED // (2 * n))
    for i in range(0, len(vectors), step):
        out = vectors[i : i + step] @ directions(n, vectors.shape[1], 1)
        found[i : i + step] = np.argpartition(np.concatenate([-out, out], axis=1), places - 1, axis=1)[:, :places]
    return found


def met_before(ends: np.ndarray, i: np.ndarray, j: np.ndarray, here: int) -> np.ndarray:
    """Whether the vectors of each pair ``i, j`` share an end that comes before ``here``."""
    earlier = np.where(ends < here, ends, -1)
    a, b = earlier[i], earlier[j]
    shared = np.zeros(len(i), dtype=bool)
    for p in range(ends.shape[1]):
        shared |= ((a == b[:, p, None]) & (a >= 0)).any(axis=1)
    return shared


def calibrate(dimension: int, cosine: float, n: int, places: int = 1) -> tuple[int, float, int]:
    """Places to attend, at least those given, half width of the counting window, and collisions that a pair needs."""
    a, b = sample_pairs(dimension, cosine)

    def met(places: int) -> float:
        """The share of pairs that share one of their farthest directions; a thousand pairs at a time bound the memory."""
        found = 0
        for i in range(0, len(a), 1000):
            x, y = (np.zeros((len(a[i : i + 1000]), 2 * n), dtype=bool) for _ in range(2))
            np.put_along_axis(x, attended(a[i : i + 1000], n, places), True, axis=1)
            np.put_along_axis(y, attended(b[i : i + 1000], n, places), True, axis=1)
            found += int((x & y).any(axis=1).sum())
        return found / len(a)

    while places < 2 * n and met(places) < 1 - MISS:
        places += 1 + places // 4
    width = float(np.sqrt(2 - 2 * cosine))
    counts = (np.abs((a - b) @ directions(COUNTED, dimension, 2)) <= width).sum(axis=1)
    return min(places, 2 * n), width, int(np.quantile(counts, MISS, method="lower"))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row reaches."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def vector_links(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector: ``n_links``, others at the given cosine or above; ``component_id``, the smallest id reachable by links; ``kept``, whether that is its own.

    Vectors that are null, zero, of another length than most, or hold null or non-finite
    components link with nothing. Rows that repeat an id are one vector, the smallest of
    them. A null id links with nothing and is kept. Pairs at exactly the given cosine are
    found with a probability of over 0.99, closer ones almost surely.
    """
    rows = stored(vectors.groupBy(F.col(f"`{key}`").cast("long").alias("id")).agg(F.min(F.col(f"`{vector}`").cast("array<double>")).alias("v")), "vectors")
    good = rows.where("id IS NOT NULL AND exists(v, x -> x <> 0) AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))")
    common = good.groupBy(F.size("v").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    if common is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    dimension = common["dimension"]
    # More directions for more vectors, so that the number that meet on each stays the same.
    n = 16
    places, width, needed = calibrate(dimension, cosine, n)
    while common["count"] * places / (2 * n) > MEETING:
        n *= 2
        # Among more directions a pair needs no fewer places to meet.
        places, width, needed = calibrate(dimension, cosine, n, places)

    def matrix(column: pa.Array) -> np.ndarray:
        values = column.flatten().to_numpy().reshape(-1, dimension)
        return values / np.linalg.norm(values / np.abs(values).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(values).max(axis=1, keepdims=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = attended(matrix(batch.column("v")), n, places)
                cuts = pa.array(np.arange(0, at.size + 1, places, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.ListArray.from_arrays(cuts, pa.array(at.ravel()))], ["id", "v", "ends"])

    met = good.where(F.size("v") == dimension).mapInArrow(meet, "id long, v array<double>, ends array<int>").select("id", "v", "ends", F.explode("ends").alias("at"))
    met = stored(met, "meeting")
    # A direction with many vectors is cut into blocks, and each pair of blocks is a task of its own.
    blocks = met.groupBy("at").count().select("at", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = met.join(blocks, "at").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    tiles = placed.select("id", "v", "ends", "at", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")).select("id", "v", "ends", "at", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        here = table.column("at")[0].as_py()
        ids, block, unit = table.column("id").to_numpy(), table.column("block").to_numpy(), matrix(table.column("v").combine_chunks())
        values = (unit @ directions(COUNTED, dimension, 2)).astype(np.float32)
        ends = table.column("ends").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        linked = np.zeros((len(ids), len(ids)), dtype=bool)
        links = np.zeros(len(ids), dtype=np.int64)
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        for a in range(0, len(ids), 256):
            rows_ = slice(a, a + 256)
            count = np.zeros((len(ids[rows_]), len(ids)), dtype=np.int8)
            for p in range(COUNTED):
                count += np.abs(values[rows_, p, None] - values[None, :, p]) <= width
            possible = count >= needed
            possible &= block[rows_, None] != block[None, :] if across else ids[rows_, None] != ids[None, :]
            every = np.nonzero(possible)
            for b in range(0, len(every[0]), PAIRED):
                i, j = a + every[0][b : b + PAIRED], every[1][b : b + PAIRED]
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[near], j[near]
                linked[i, j] = True
                # Each pair counts where it meets first.
                links += np.bincount(i[~met_before(ends, i, j, here)], minlength=len(ids))
        found = np.flatnonzero(linked.any(axis=1))
        roots = ids[found][local_roots(linked[np.ix_(found, found)])] if len(found) else ids[:0]
        return pa.table({"id": ids[found], "root": roots, "links": links[found]})

    found = stored(tiles.groupBy("at", "low", "high").applyInArrow(compare, "id long, root long, links long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    out = rows.select("id").join(counts, "id", "left").join(reached, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
