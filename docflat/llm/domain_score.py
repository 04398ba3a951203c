"""How close documents are to a target collection: cross-entropy difference.

Two word-pair models with one vocabulary and the same smoothing are counted, one over the
target documents and one over all documents. A document's score is the mean difference of
the losses of its words under the two: the lower, the more it reads like the target. Every
word and pair counts, however rare.

Words and pairs go by hashes of 63 bits. Texts are taken in slices, and each slice tells
its distinct hashes, in order and compressed, to the tasks that count them or look them up;
every such task has a range of all hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.near_copies import mix
from docflat.llm.tables import slices, stored

#: How much of a word's probability comes from the pair with the word before it.
PAIR_WEIGHT = 0.6
#: Target keys that are sent to every task; more are joined by a shuffle.
SENT_KEYS = 2_000_000
#: Bytes of text whose words and pairs are counted together.
COUNTED_CHARS = 10_000_000
#: Bytes of text for each range of hashes.
RANGE_CHARS = 16_000_000
#: In how many turns hashes are looked up, each for a share of the ranges.
TURNS = 2

COUNTS = "part int, n long, keys binary, target binary, general binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers of 8 bytes, compressed by the place of their bytes."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """The same for rising numbers, by their differences, which are smaller."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n), dtype=np.uint64)


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted hashes of the distinct words, the place there of every word, and how many words each text has."""
    lists = pc.utf8_split_whitespace(pa.array([t.lower().strip() for t in texts], pa.large_string()))
    words = lists.flatten().dictionary_encode()
    values = words.dictionary.to_numpy(zero_copy_only=False).astype(object)
    number, real = words.indices.to_numpy(), values != ""
    filled = real[number]
    hashes, place = np.unique(pd.util.hash_array(values[real], categorize=False), return_inverse=True)
    document = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[filled]
    return hashes, place[(np.cumsum(real) - 1)[number[filled]]], np.bincount(document, minlength=len(texts))


@dataclass
class Entries:
    """The distinct words and pairs of some texts."""

    #: Sorted hashes: odd for words, even for pairs.
    keys: np.ndarray
    #: For every word: where its own hash stands, and that of its pair with the word before.
    word: np.ndarray
    pair: np.ndarray
    #: Whether a word is its text's first, which forms no pair.
    first: np.ndarray


def entries(hashes: np.ndarray, number: np.ndarray, lengths: np.ndarray) -> Entries:
    first = np.zeros(len(number), dtype=bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    single, half = mix(hashes) | np.uint64(1), mix(hashes) * np.uint64(0x9E3779B97F4A7C15)
    pairs, place = np.unique(np.roll(number, 1)[~first] * len(hashes) + number[~first], return_inverse=True)
    both = mix(half[pairs // max(len(hashes), 1)] + hashes[pairs % max(len(hashes), 1)]) & ~np.uint64(1)
    keys, at = np.unique(np.concatenate([single, both]), return_inverse=True)
    pair = np.zeros_like(number)
    pair[~first] = at[len(single) :][place]
    return Entries(keys, at[number], pair, first)


def ranges(parts: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut sorted hashes, and columns beside them, at the bounds of ``parts`` equal ranges of all hashes."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if a < b:
            yield part, b - a, pack_sorted(keys[a:b]), *(pack(c[a:b]) for c in columns)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * len(schema), schema, strict=True)], schema=schema)


def counts_schema(*more: pa.Field) -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("n", pa.int64()), ("keys", pa.binary()), ("target", pa.binary()), ("general", pa.binary()), *more])


def range_count(docs: DataFrame, text: str) -> int:
    """How many ranges of hashes keep the work on one of them small."""
    return (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // RANGE_CHARS + 1


@dataclass
class Model:
    #: How often each word and pair occurs in the target and in all documents: a row for each range of hashes.
    counts: DataFrame
    #: What word counts are divided by in both models.
    room: tuple[int, int]
    #: The number of ranges.
    parts: int


def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes of some rows of counts, and their sums."""
    rows = table.select(["n", "keys", "target", "general"]).to_pylist()
    if not rows:
        return (np.zeros(0, np.uint64),) * 3
    keys = np.concatenate([unpack_sorted(r["keys"], r["n"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], *(np.add.reduceat(np.concatenate([unpack(r[c], r["n"]) for r in rows])[order], starts) for c in ("target", "general"))


def train(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Count both models; ``target`` holds the keys of the target documents, each once or more."""
    keys = target.select(key).where(F.col(key).isNotNull()).distinct().withColumn("is_target", F.lit(True))
    keys = F.broadcast(keys) if keys.count() <= SENT_KEYS else keys
    marked = docs.select(key, text).join(keys, key, "left").select(text, F.coalesce("is_target", F.lit(False)).alias("is_target"))
    parts = range_count(docs, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text, COUNTED_CHARS):
            hashes, number, lengths = split_words(texts)
            found = entries(hashes, number, lengths)
            mine = np.repeat(batch.column("is_target").to_numpy(zero_copy_only=False), lengths)
            sums = (np.bincount(np.r_[found.word[some], found.pair[some & ~found.first]], minlength=len(found.keys)) for some in (mine, np.ones_like(mine)))
            yield batch_of([*ranges(parts, found.keys, *sums)], counts_schema())

    def add(table: pa.Table) -> pa.Table:
        keys, target, general = merge(table)
        word = keys % 2 == 1
        row = (table["part"][0].as_py(), len(keys), pack_sorted(keys), pack(target), pack(general), int(word.sum()), int(target[word].sum()), int(general[word].sum()))
        return pa.Table.from_batches([batch_of([row], counts_schema(*((c, pa.int64()) for c in ("size", "target_words", "general_words"))))])

    counts = stored(marked.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(add, f"{COUNTS}, size long, target_words long, general_words long"), "word-counts", tidy=True)
    size, *words = (x or 0 for x in counts.agg(F.sum("size"), F.sum("target_words"), F.sum("general_words")).first())
    return Model(counts.select("part", "n", "keys", "target", "general"), tuple(n + size + 1 for n in words), parts)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_words``, mean ``target_loss`` and ``general_loss`` per word, and their difference ``score``; 0 for texts without words."""
    kind = docs.schema[key].dataType.simpleString()
    parts, room = max(model.parts, range_count(docs, text)), model.room

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text, COUNTED_CHARS):
            hashes, number, lengths = split_words(texts)
            names = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column(key))
            rest = ([uuid.uuid4().hex], [lengths.tolist()], [len(hashes)], [pack_sorted(hashes)], [pack(number)])
            yield pa.RecordBatch.from_arrays([names, *map(pa.array, rest)], ["names", "slice", "lengths", "n", "hashes", "words"])

    def read(row: dict) -> tuple[Entries, np.ndarray]:
        lengths = np.array(row["lengths"], dtype=np.int64)
        return entries(unpack_sorted(row["hashes"], row["n"]), unpack(row["words"], int(lengths.sum())).astype(np.int64), lengths), lengths

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("keys", pa.binary()), ("slice", pa.string())])
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield batch_of([(*r, row["slice"]) for r in ranges(parts, read(row)[0].keys)], schema)

    # More texts than the models were counted on need more ranges than the models are stored in.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch_of([*ranges(parts, *merge(pa.Table.from_batches([batch.slice(i, 1)])))], counts_schema())

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys, *counts = merge(known)
        schema = pa.schema([("slice", pa.string()), ("part", pa.int32()), ("n", pa.int64()), ("target", pa.binary()), ("general", pa.binary())])
        rows = []
        for r in asked.to_pylist():
            wanted = unpack_sorted(r["keys"], r["n"])
            at = np.searchsorted(keys, wanted)
            hit = np.append(keys, np.uint64(0))[at] == wanted
            rows.append((r["slice"], r["part"], r["n"], *(pack(np.where(hit, np.append(c, np.uint64(0))[at], np.uint64(0))) for c in counts)))
        return pa.Table.from_batches([batch_of(rows, schema)])

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row, found = texts.select(["lengths", "n", "hashes", "words"]).to_pylist()[0], answers.sort_by("part").to_pylist()
        (e, lengths), document = read(row), np.repeat(np.arange(len(row["lengths"])), row["lengths"])
        means = []
        for c, all_words in zip(("target", "general"), room, strict=True):
            n = np.concatenate([np.zeros(0), *(unpack(r[c], r["n"]) for r in found)])
            word = n[e.word]
            pair = np.where(e.first, 0, n[e.pair] / np.maximum(np.roll(word, 1), 1))
            loss = -np.log(PAIR_WEIGHT * pair + (1 - PAIR_WEIGHT) * (word + 1) / all_words)
            means.append(np.bincount(document, loss, minlength=len(lengths)) / np.maximum(lengths, 1))
        names = texts["names"].combine_chunks().flatten()
        return pa.table([names, *map(pa.array, (lengths, *means, means[0] - means[1]))], [key, "n_words", "target_loss", "general_loss", "score"])

    cuts = stored(docs.select(key, text).mapInArrow(cut, f"names array<{kind}>, slice string, lengths array<long>, n long, hashes binary, words binary"), "word-slices")
    asked = cuts.mapInArrow(ask, "part int, n long, keys binary, slice string")
    known = model.counts.mapInArrow(spread, COUNTS)

    def look_up(turn: int) -> DataFrame:
        sides = (side.where(F.col("part") % TURNS == turn).groupBy("part") for side in (known, asked))
        return stored(next(sides).cogroup(next(sides)).applyInArrow(answer, "slice string, part int, n long, target binary, general binary"), "word-answers", tidy=True)

    # The shuffle files of one turn are gone before the next begins.
    answers = reduce(DataFrame.union, [look_up(turn) for turn in range(TURNS)])
    return cuts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(finish, f"`{key}` {kind}, n_words long, target_loss double, general_loss double, score double")
