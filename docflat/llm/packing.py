"""Packing documents into training sequences of fixed length with little padding.

Packing is a cutting-stock problem. Documents are cut into pieces no longer than a
sequence; the pieces' length histogram, whose size does not depend on the data, is
solved on the Spark driver: a linear program chooses how often to use each pattern of
lengths, and new patterns come from a knapsack over the program's prices. Pieces of a
length are ranked, and the ranks are dealt out to the patterns.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflat.llm.bpe import vocabulary
from docflat.llm.tables import slices, stored

#: Lengths are rounded up to this many tokens in the length histogram.
STEP = 8
#: The linear program stops within this share of the number of sequences that all tokens would fill.
GAP = 0.003
#: Bytes of text encoded at a time: about 100 MB of memory in each Python process.
ENCODED_CHARS = 1_000_000


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: how often it holds each size. ``sizes`` ascend."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fits[room]:
            gain = value[room - sizes[:n]] + prices[:n]
            if gain[best := gain.argmax()] > value[room] + 1e-12:
                value[room], choice[room] = gain[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if (best := choice[room]) < 0:
            room -= 1
        else:
            pattern[best] += 1
            room -= sizes[best]
    return value[capacity], pattern


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, fractions allowed, for about the fewest sequences."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    # Slightly uneven demands keep the simplex method from going round in circles.
    demand = counts * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    uses = inverse @ demand
    for _ in range(20 * len(sizes)):
        if uses.sum() <= (1 + GAP) * (sizes @ demand) / capacity:
            break
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-6:
            break
        change = inverse @ pattern
        ratio = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaves = ratio.argmin()
        uses -= ratio[leaves] * change
        uses[leaves] = ratio[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    return patterns, np.maximum(uses, 0)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of sizes and how many sequences follow each; together they hold exactly the given pieces."""
    left = Counter({s: n for s, n in histogram.items() if n})
    sizes = np.array(sorted(left), dtype=np.int64)
    if not len(sizes):
        return []
    plan: list[tuple[list[int], int]] = []
    patterns, uses = fractional_patterns(sizes, np.array([left[s] for s in sizes.tolist()], dtype=float), capacity)
    for column in np.argsort(-uses):
        holds = {s: int(n) for s, n in zip(sizes.tolist(), patterns[:, column], strict=True) if n}
        times = min([int(uses[column] + 1e-6), *(left[s] // n for s, n in holds.items())])
        if times:
            plan.append(([s for s, n in holds.items() for _ in range(n)], times))
            left -= Counter({s: n * times for s, n in holds.items()})
    # What rounding left over: the largest piece first, then the largest that still fits.
    while left:
        room, sequence = capacity, []
        for s in sorted(left, reverse=True):
            n = min(left[s], room // s)
            sequence += [s] * n
            room -= n * s
        plan.append((sequence, 1))
        left -= Counter(sequence)
    return plan


def rank_ranges(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: size, first and end rank of the pieces that go there, first sequence, place."""
    ranked: Counter[int] = Counter()
    ranges, sequence = [], 0
    for pattern, times in plan:
        for place, s in enumerate(sorted(pattern, reverse=True)):
            ranges.append((s, ranked[s], ranked[s] + times, sequence, place))
            ranked[s] += times
        sequence += times
    return ranges


def cut_documents(texts: DataFrame, vocabulary_file: str, end_id: int, length: int, key: str, text: str) -> DataFrame:
    """Pieces of at most ``length`` tokens, numbered within their task and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, seen = vocabulary(vocabulary_file), TaskContext.get().partitionId(), np.zeros(length // STEP + 2, dtype=np.int64)
        for batch, some in slices(batches, text, ENCODED_CHARS):
            ids, ends = words.encode(some)
            raw = memoryview(np.insert(ids, ends[1:], end_id).astype("<u4")).cast("B")
            ends = ends + np.arange(len(ends))
            tokens = np.diff(ends)
            pieces = -(-tokens // length)
            document = np.repeat(np.arange(len(some)), pieces)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(tokens[document] - start, length)
            at = ends[document] + start
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)]
            steps = -(-size // STEP)
            order = np.argsort(steps, kind="stable")
            number = np.empty(len(order), dtype=np.int64)
            number[order] = np.arange(len(order)) - np.searchsorted(steps[order], steps[order])
            number += seen[steps]
            seen += np.bincount(steps, minlength=len(seen))
            columns = [start, size, sums, tokens[document], steps, np.full(len(document), shard), number]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(document)), *(pa.array(c, pa.int64()) for c in columns)], names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "size", "shard", "number"]
    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def pack(texts: DataFrame, vocabulary_file: str, end_id: int = 1, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document into pieces and place each in a sequence of ``length`` tokens.

    Returns one row per piece: key, ``start`` and ``length`` in its document's ids,
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A document is the ids
    of its whole text and ``end_id``; a null text is empty. Only documents longer than a
    sequence are cut. Repeated rows are packed as often as they occur. ``length`` must be
    a multiple of ``STEP``.
    """
    spark = texts.sparkSession
    pieces = stored(cut_documents(texts, vocabulary_file, end_id, length, key, text), "pieces")
    counts = pieces.groupBy("size", "shard").count()
    before = counts.select("size", "shard", (F.sum("count").over(Window.partitionBy("size").orderBy("shard")) - F.col("count")).alias("before"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    ranges = spark.createDataFrame(rank_ranges(plan_sequences(histogram, length // STEP)), "size long, first long, end long, sequence long, place long")
    rank = F.col("before") + F.col("number")
    # The ranges follow from the length histogram: a few thousand rows at any input size.
    placed = pieces.join(before, ["size", "shard"]).withColumn("rank", rank).join(F.broadcast(ranges), "size").where("rank >= first AND rank < end")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    inside = Window.partitionBy("sequence_id").orderBy("place")
    return placed.select(key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))
