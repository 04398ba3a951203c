"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document's shingles are its runs of five words, weighted by how often they occur. Each
shingle arrives in a random component of the document's signature again and again, as a
Poisson process whose rate is its weight; a component keeps its first arrival, and a
shingle is done once its next arrival is later than all of them. Two signatures agree in
a component with the probability Jaccard similarity of the documents. Documents that
agree in a whole band of components are compared by their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.links import components
from docflat.llm.tables import slices, stored

WORDS = 5
#: A pair at a similarity of 0.8 agrees in at least one band with a probability of 0.998.
BANDS, ROWS = 21, 6
#: Passes that link most copies by few comparisons, before all that is left in the buckets is compared.
PASSES = 2
#: Rows of a bucket that are compared with each other in one go.
BLOCK = 500
#: Texts that are cut into shingles together.
STEP = 2000


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of lower-case words, their document and how often they occur there, by document.

    The last array holds the shingles shortened to 32 bits, rising within each document.

    A text of fewer than five words is one shingle; a text without words has none. Takes
    fewer than 2**20 texts at a time.
    """
    lists = pc.utf8_split_whitespace(pa.array([t.lower() for t in texts], pa.large_string()))
    words = lists.flatten().dictionary_encode()
    filled = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(filled.astype(object), categorize=False)
    hashes[filled == ""] = 0
    ends = lists.offsets.to_numpy()
    word = hashes[words.indices.to_numpy()]
    document = np.repeat(np.arange(len(texts)), np.diff(ends))[word != 0]
    word = word[word != 0]
    total = word.copy()
    for k in range(1, WORDS):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total[:-k] += np.where(document[k:] == document[:-k], word[k:], np.uint64(0))
    n = np.bincount(document, minlength=len(texts))
    start = np.cumsum(n) - n
    place = np.arange(len(word)) - start[document]
    whole = place < np.maximum(n - WORDS + 1, 1)[document]
    # One sorted number holds the document and 44 bits of the shingle's hash.
    number, n = np.unique((document[whole].astype(np.uint64) << np.uint64(44)) | (mix(total[whole]) >> np.uint64(20)), return_counts=True)
    return mix(number & np.uint64((1 << 44) - 1)), (number >> np.uint64(44)).astype(np.int64), n, (number >> np.uint64(12)).astype(np.uint32)


def signatures(shingle: np.ndarray, document: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """For each of n documents, the shingle that arrives first in each component."""
    first, winner = np.full(n * size, np.inf), np.zeros(n * size, dtype=np.uint64)
    time, state, which = np.zeros(len(shingle)), shingle.copy(), np.arange(len(shingle))
    while len(which):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weight[which]
        at = document[which] * size + (mix(drawn) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = shingle[which[won]]
        last = first.reshape(n, size).max(axis=1)
        open_ = time < last[document[which]]
        time, state, which = time[open_], state[open_], which[open_]
    return winner.reshape(n, size)


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's ``id``, a ``digest`` of its text, its ``bands``, a byte of each signature component (``sign``) and its ``shingles``.

    Texts without words have no bands. All that later steps need of a text is here, so texts are read once and never moved.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text):
            for a in range(0, len(texts), STEP):
                some = texts[a : a + STEP]
                shingle, document, weight, short = shingles(some)
                size = np.bincount(document, minlength=len(some))
                has, document = np.unique(document, return_inverse=True)
                signed = signatures(shingle, document, weight, len(has), BANDS * ROWS)
                parts = signed.reshape(len(has), BANDS, ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(has), 1))
                for k in range(ROWS):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
                ends = np.zeros(len(some) + 1, dtype=np.int32)
                ends[has + 1] = BANDS
                bands = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(band.ravel().view(np.int64)))
                signs = np.zeros((len(some), BANDS * ROWS), dtype=np.uint8)
                signs[has] = signed & np.uint64(255)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.array(short.view(np.int32)))
                digests = pa.array([hashlib.md5(t.encode()).digest() for t in some], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, len(some)), digests, bands, pa.array([s.tobytes() for s in signs], pa.binary()), lists], ["id", "digest", "bands", "sign", "shingles"])

    return docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias(text)).mapInArrow(run, "id long, digest binary, bands array<long>, sign binary, shingles array<int>")


def links_between(group: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """Links that join different components of a group of rows. One link between two components is enough."""
    ids, side = group["id"].to_numpy(), group["side"].to_numpy()
    _, root = np.unique(group["component_id"].to_numpy(), return_inverse=True)
    signs = np.frombuffer(b"".join(group["sign"].to_pylist()), np.uint8).reshape(len(ids), -1)
    lists = group["shingles"].combine_chunks()
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint32)
    size = np.diff(ends)
    # Components that agree between two signatures are as many as in all but one in a million draws at that similarity.
    least = signs.shape[1] * similarity - 5 * np.sqrt(signs.shape[1] * similarity * (1 - similarity))
    found = []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        fits = (root[rest] != root[i]) & (np.minimum(size[rest], size[i]) >= similarity * np.maximum(size[rest], size[i]))
        # Rows of one block are compared in the block's own group.
        fits &= (side[rest] != side[i]) | (side.max() == 0)
        rest = rest[fits]
        for j in rest[(signs[rest] == signs[i]).sum(axis=1) >= least].tolist():
            if root[i] != root[j]:
                shared = len(np.intersect1d(flat[ends[i] : ends[i + 1]], flat[ends[j] : ends[j + 1]], assume_unique=True))
                if shared >= similarity * (size[i] + size[j] - shared):
                    found.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
    return found


def block_links(members: DataFrame, similarity: float) -> DataFrame:
    """Links between rows that share a ``band`` but not yet a component. A large bucket is dealt into blocks, each pair of which is compared on its own."""
    blocks = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int"))
    # In the group of two different blocks, the rows of the higher one are the other side.
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "component_id", "sign", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        found = links_between(group, similarity)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return spread.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that are copies or near copies, directly or through others.

    Returns ``key``, ``component_id`` (the smallest key of the group) and ``kept`` (whether
    that is the row's own), one row per input row. Equal texts always share a group.
    Different texts are linked if the Jaccard similarity of their five-word shingles
    reaches ``similarity``. Null and empty texts, and rows without a key, are on their
    own and kept. Rows that repeat a key with another text join the groups of both.
    """
    sketches = stored(sketch(docs, key, text), "sketches")
    comparable = sketches.where("id IS NOT NULL AND size(bands) > 0")
    texts = stored(comparable.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")), "texts")
    alone = comparable.join(texts.where("n > 1"), "digest", "left").where("first IS NULL OR first = id").select("id", "bands")
    buckets = stored(alone.select("id", F.explode("bands").alias("band")).distinct().join(alone.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 1").select("band"), "band"), "buckets")
    sets = comparable.select("id", "shingles")
    copies = comparable.join(texts.where("n > 1"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b").distinct()

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        shared = F.size(F.array_intersect("x", "y"))
        return stored(both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b").distinct(), "pairs")

    links = None
    labels = buckets.select("id").distinct().select("id", F.col("id").alias("component_id"))
    for turn in range(PASSES):
        # Of each group that has documents in a bucket one is compared with one of the first group there.
        order = F.struct((F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("order"), "id")
        one = stored(buckets.join(labels, "id").groupBy("band", "component_id").agg(F.min(order).getField("id").alias("id")), "bucket-groups")
        lead = one.groupBy("band").agg(F.min(F.struct("component_id", "id")).alias("lead"), F.count("*").alias("n")).where("n > 1").select("band", "lead.*").withColumnsRenamed({"component_id": "lead_component", "id": "lead"})
        found = alike(one.join(lead, "band").where("component_id <> lead_component").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct())
        links = found if links is None else links.union(found)
        reached = components(links)
        labels = stored(buckets.select("id").distinct().join(reached, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id")), "groups")
    # What still meets in a bucket from different groups is compared pair by pair.
    grouped = buckets.join(labels, "id")
    mixed = grouped.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high").select("band")
    members = grouped.join(mixed, "band").join(comparable.select("id", "sign", "shingles"), "id")
    rest = stored(block_links(members, similarity), "block-links")
    reached = components(links.union(rest).union(copies))
    out = sketches.select("id").join(reached, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_copies(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``near_copies`` keeps, one of each group, with all their columns; of rows that repeat both key and text one stays."""
    found = stored(near_copies(docs, similarity, key, text), "decisions")
    rest = docs.join(found.where("NOT kept").select(key).distinct(), key, "left_anti").select(docs.columns)
    repeated = stored(found.where(f"kept AND {key} IS NOT NULL").groupBy(key).count().where("count > 1").select(key), "repeated")
    if repeated.isEmpty():
        return rest
    return rest.join(repeated, key, "left_anti").select(docs.columns).union(rest.join(repeated, key, "left_semi").dropDuplicates([key, text]).select(docs.columns))
