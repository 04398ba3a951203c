"""Which language a text is in, by how few phrases of known text it can be put together from.

For every language a sample of labelled text is turned into a suffix automaton, which
knows every phrase of the sample. A text is parsed against each of them: the longest
phrase that the sample holds, then the longest from there on, and so forth. The language
whose sample needs the fewest phrases, each charged with the bits that name its place in
the sample, wins. Only letters and word edges count, without case.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.tables import slices, spans

UNDETERMINED = "und"
#: About so many characters of labelled text make a language's sample; it is dealt in passages of the second length.
SAMPLE, PASSAGE = 40_000, 200
#: Codes of an alphabet: an edge between words, the commonest letters, and one for all other letters.
CODES, EDGE, OTHER = 64, 1, 63
#: Characters that are parsed without a break; every language starts a new phrase after them.
STRETCH = 256
#: Characters that a task parses at a time.
SLICE = 3_000_000


#: Which code points are letters; there are none beyond.
LETTER = np.array([chr(c).isalpha() for c in range(0x40000)])


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, runs of anything else as one 0, and where each text ends."""
    found = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
    ends = np.cumsum([len(x) for x in found], dtype=np.int64)
    flat = np.concatenate([*found, np.zeros(0, dtype="<u4")])
    flat = np.where(LETTER[np.minimum(flat, len(LETTER) - 1)], flat, 0)
    keep = flat != 0
    keep[1:] |= flat[:-1] != 0
    # An edge at a text's beginning says nothing.
    begin = ends[:-1][ends[:-1] < len(flat)]
    keep[:1] &= flat[:1] != 0
    keep[begin] = flat[begin] != 0
    return flat[keep], np.r_[0, np.cumsum(keep)][ends]


def automaton(codes: list[int]) -> np.ndarray:
    """The suffix automaton of a sequence, as one array: what follows state ``s`` by code ``c`` is at ``s + c``, 0 if nothing.

    States are multiples of ``CODES``; the first is 0.
    """
    follow: list[dict[int, int]] = [{}]
    shorter, length, last = [-1], [0], 0
    for c in codes:
        new, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        shorter.append(0)
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = shorter[at]
        if at >= 0:
            known = follow[at][c]
            if length[known] > length[at] + 1:
                # The phrases that reach this state differ from now on, so the short ones get one of their own.
                split = len(follow)
                follow.append(dict(follow[known]))
                length.append(length[at] + 1)
                shorter.append(shorter[known])
                while at >= 0 and follow[at].get(c) == known:
                    follow[at][c] = split
                    at = shorter[at]
                shorter[known] = known = split
            shorter[new] = known
        last = new
    table = np.zeros(len(follow) * CODES, dtype=np.int32)
    for state, edges in enumerate(follow):
        for c, to in edges.items():
            table[state * CODES + c] = to * CODES
    return table


@dataclass
class Language:
    name: str
    alphabet: np.ndarray
    """Code points of the letters that have a code of their own, in the order of their codes."""
    table: np.ndarray
    size: int

    def codes(self, flat: np.ndarray) -> np.ndarray:
        of = np.full(0x110000, OTHER, dtype=np.uint8)
        of[0], of[self.alphabet] = EDGE, np.arange(len(self.alphabet)) + EDGE + 1
        return of[flat]


def learn(name: str, passages: list[str]) -> Language | None:
    """A language's automaton from passages of its text, set apart by a code that no text has; None if they hold no letter."""
    flat, ends = letters(passages)
    common = Counter(flat[flat > 0].tolist())
    if not common:
        return None
    alphabet = np.array(sorted(common, key=lambda c: (-common[c], c))[: OTHER - EDGE - 1], dtype=np.int32)
    language = Language(name, alphabet, np.zeros(0), len(flat))
    language.table = automaton(np.insert(language.codes(flat), ends, 0).tolist())
    return language


def train(docs: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang") -> list[Language]:
    """Learn every language that labels a text. Rows without text or label are left out.

    Each language learns from about ``sample`` characters, or from all if it has fewer:
    passages from the whole of its texts, chosen by a hash of what they say. Passages that
    repeat count once.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", SLICE):
            chosen = []
            for name, t in zip(batch.column("lang").to_pylist(), texts, strict=True):
                limit = sample * 2**32 // max(totals[name], 1)
                passages = (t[a : a + PASSAGE] for a in range(0, len(t), PASSAGE))
                chosen += [(name, p) for p in passages if zlib.crc32(p.encode("utf-8", "replace")) < limit]
            yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in chosen], pa.string()) for i in range(2)], ["lang", "passage"])

    samples: dict[str, list[str]] = {}
    # The passages of all languages together are as large as the sample's documented size.
    for r in known.mapInArrow(choose, "lang string, passage string").distinct().collect():
        samples.setdefault(r["lang"], []).append(r["passage"])
    return [found for name in sorted(samples) if (found := learn(name, sorted(samples[name])))]


def phrases(language: Language, flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Into how many phrases of the language's sample each stretch falls. ``size`` must fall."""
    codes, table = language.codes(flat), language.table
    state, count = np.zeros(len(begin), dtype=np.int32), np.zeros(len(begin), dtype=np.int64)
    open_ = np.searchsorted(-size, -np.arange(STRETCH), side="left")
    for step, n in enumerate(open_.tolist()):
        if not n:
            break
        code = codes[begin[:n] + step]
        to = table[state[:n] + code]
        ended = to == 0
        count[:n] += ended | (state[:n] == 0)
        state[:n] = np.where(ended, table[code], to)
    return count


def identify(languages: list[Language], texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Each text's language and how clearly it wins: 0 if another does as well, near 1 if all others need many more phrases."""
    flat, ends = letters(texts)
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    length = ends - starts
    parts = -(-length // STRETCH)
    document = np.repeat(np.arange(len(texts)), parts)
    begin = starts[document] + (np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
    size = np.minimum(ends[document] - begin, STRETCH)
    order = np.argsort(-size, kind="stable")
    document, begin, size = document[order], begin[order], size[order]
    bits = np.array([np.bincount(document, phrases(x, flat, begin, size), len(texts)) * np.log2(x.size + 1) for x in languages]).reshape(-1, len(texts))
    if not len(languages):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    best, ranked = bits.argmin(axis=0), np.sort(bits, axis=0)
    lead = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(languages) > 1 else np.ones(len(texts))
    has = length > 0
    return [languages[b].name if h else UNDETERMINED for b, h in zip(best.tolist(), has.tolist(), strict=True)], np.where(has, lead, 0.0)


def identifier(spark: SparkSession, languages: list[Language]) -> Callable[[Column], Column]:
    """A column function that reads whole texts and returns a struct of ``lang`` and ``score``.

    Null texts and texts without a letter are ``und`` with a score of 0, as are all texts
    if no language was learned. Of languages that do equally well the first by name wins.
    """
    # The automata are as large as the samples' documented size makes them.
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        filled = [t or "" for t in texts]
        names, scores = [], [np.zeros(0)]
        for a, b in spans([*map(len, filled)], SLICE):
            some, score = identify(shared.value, filled[a:b])
            names += some
            scores.append(score)
        return pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": np.concatenate(scores)})

    return predict
