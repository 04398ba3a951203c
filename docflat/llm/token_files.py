"""Token-id files: documents as ids in a compact binary form, in ascending order of their key.

A table of files is a Parquet folder; each of its rows is one block of documents. A
block's ``coded`` bytes hold, little-endian:

* unsigned 32-bit: number of ids, number of distinct ids;
* the distinct ids, most frequent first, as unsigned 32-bit integers;
* one control byte for each four ids, two bits each: bytes of the id's rank, less one;
* the ranks, lowest byte first, in as few bytes as each needs.

Parquet carries the blocks, so that they are committed and read wherever Spark can.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflat.llm.bpe import vocabulary
from docflat.llm.tables import slices

#: Bytes of each of the four ranks that a control byte stands for.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    ranked = distinct[np.argsort(-counts[distinct], kind="stable")]
    rank_of = np.zeros(len(counts), dtype=np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    ranks = rank_of[ids]
    width = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[: len(ids)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    return b"".join(x.tobytes() for x in (np.array([len(ids), len(ranked)], dtype="<u4"), ranked.astype("<u4"), control, data))


def decode_block(coded: bytes) -> np.ndarray:
    n, distinct = np.frombuffer(coded, dtype="<u4", count=2).tolist()
    ranked = np.frombuffer(coded, dtype="<u4", count=distinct, offset=8)
    control = np.frombuffer(coded, dtype=np.uint8, count=-(-n // 4), offset=8 + 4 * distinct)
    data = np.frombuffer(coded, dtype=np.uint8, offset=8 + 4 * distinct + len(control))
    width = WIDTHS[control].reshape(-1)[:n]
    at = np.cumsum(width) - width
    ranks = data[at].astype(np.uint32)
    for more in range(1, int(width.max(initial=1))):
        wide = np.flatnonzero(width > more)
        ranks[wide] |= data[at[wide] + more].astype(np.uint32) << np.uint32(8 * more)
    return ranked[ranks]


def write_tokens(texts: DataFrame, vocabulary_file: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write all documents in ascending order of their key.

    A null text is empty: its document is the end id alone. A null key comes first; rows
    of one key are ordered by a hash of their text, and repeated rows are all written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, block, before = vocabulary(vocabulary_file), TaskContext.get().partitionId(), 0, 0
        for batch, some in slices(batches, text):
            ids, ends = words.encode(some)
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            keys, bounds = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), batch.column(key)), pa.array([ends.tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([block]), pa.array([before]), pa.array([len(ids)]), keys, bounds, pa.array([encode_block(ids)], pa.binary())], ["shard", "block", "before", "n_ids", "keys", "bounds", "coded"])
            block, before = block + 1, before + len(ids)

    kind = texts.schema[key].dataType.simpleString()
    ordered = texts.select(key, text, F.xxhash64(text).alias("tie")).repartitionByRange(key, "tie").sortWithinPartitions(key, "tie")
    ordered.mapInArrow(run, f"shard long, block long, before long, n_ids long, keys array<{kind}>, bounds array<long>, coded binary").write.parquet(path)


def _read(spark: SparkSession, path: str, key: str, column: str, kind: str, of: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row for each file, so the running total needs no more than one task.
    first = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    key_kind = blocks.schema["keys"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("keys", "bounds", "coded", "start")}
                ends = row["bounds"].values.to_numpy()
                ids = decode_block(row["coded"].as_buffer())
                for a in range(0, len(ends) - 1, 1000):
                    part = ends[a : a + 1001]
                    yield pa.RecordBatch.from_arrays([row["keys"].values.slice(a, len(part) - 1), pa.array(part[:-1] + row["start"].as_py()), pa.array(np.diff(part)), of(ids, part)], [key, "start", "n_tokens", column])

    placed = blocks.join(first, "shard").select("keys", "bounds", "coded", (F.col("first") + F.col("before")).alias("start"))
    return placed.mapInArrow(run, f"`{key}` {key_kind.simpleString()}, start long, n_tokens long, {column} {kind}")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Each written document: its key, how many ids lie before it in all files, its number of ids, and the ids."""
    return _read(spark, path, key, "ids", "array<int>", lambda ids, ends: pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(ids[ends[0] : ends[-1]].astype(np.int32))))


def read_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of the ids (little-endian unsigned 32-bit) in place of them."""

    def sums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        raw = memoryview(ids.astype("<u4").tobytes() if ids.dtype != np.dtype("<u4") else ids).cast("B")
        return pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())

    return _read(spark, path, key, "ids_crc32", "long", sums)
