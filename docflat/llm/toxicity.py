"""Toxicity scores that see through disguised spelling.

Disguised words are read as the output of a noisy channel: signs in place of letters,
letters drawn out, or set apart. A Viterbi search finds the likeliest original under a
character language model of the documents themselves. The restored words are then looked
up in a lexicon learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.tables import slices, spans, stored

#: The language model's letters; all others share one code, and 0 is the edge of a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
CODES = 64
CODE = {c: i for i, c in enumerate(LETTERS, 1)}
#: Signs and the letters they may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: What the channel charges, as negative logarithms: a sign for a letter, a sign without meaning, a letter drawn out, a space left out.
SIGN, DROP, REPEAT, BREAK = 0.5, 9.0, 3.0, 3.0
#: Readings of a word that the search keeps at each character.
BEAM = 12
#: A letter twice in a row may be one that was drawn out; the language model decides.
DOUBLE = re.compile(r"([^\W\d_])\1")
#: Three or more single characters, each set apart by a space.
APART = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
#: Lengths of word beginnings that count as features of their own.
STEMS = (4, 5, 6)
#: Text whose distinct words and features a task holds at a time.
SLICE = 3_000_000
#: Labelled documents to learn from, at most.
SAMPLE = 20_000


def count_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three codes follow each other in all texts."""
    table = np.zeros(0x110000, dtype=np.int32)
    for i in range(0x110000):
        if chr(i).isalpha():
            table[i] = CODE.get(chr(i), CODES - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES**3, dtype=np.int64)
        for _, texts in slices(batches, text):
            for a in range(0, len(texts), 500):
                code = table[np.frombuffer("  ".join(["", *texts[a : a + 500], ""]).lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
                total += np.bincount((code[:-2] * CODES + code[1:-1]) * CODES + code[2:], minlength=CODES**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    counts = np.zeros(CODES**3)
    # No more rows than CODES ** 3 at any input size.
    for r in docs.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r["gram"]] = r["n"]
    return counts.reshape(CODES, CODES, CODES)


class Restorer:
    """Finds the likeliest words behind a disguised spelling."""

    def __init__(self, counts: np.ndarray) -> None:
        one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + CODES)
        two = (counts.sum(axis=0) + 5 * one) / (counts.sum(axis=(0, 2))[:, None] + 5)
        self.cost = -np.log((counts + 5 * two) / (counts.sum(axis=2)[:, :, None] + 5)).astype(np.float32)

    def words(self, token: str) -> list[str]:
        """The words of a lower-case token without white space; none if it has no letter."""
        core = token.strip(".,;:!?%*&#$|<>()[]{}\"'`~^=+-_/\\«»„“”‘’…¿¡")
        if core.isalpha() and not DOUBLE.search(core):
            # A sign in front of a word may be its first letter, as in "$tupid".
            begins = token[: token.index(core)][-1:]
            return [core] if begins not in SIGNS else self.decode(begins + core)
        return self.decode(core) if any(c.isalpha() for c in core) else []

    def decode(self, token: str) -> list[str]:
        """The cheapest path through the letters that each character may stand for."""
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        before = ""
        for c in token:
            if c.isalpha():
                options = [(c, 0.0)] + [("", REPEAT)] * (c == before)
            else:
                options = [(letter, SIGN) for letter in SIGNS.get(c, "")] + [("", DROP if c in SIGNS else SIGN), (" ", BREAK)]
            before, new = c, {}
            for (a, b), (cost, out) in paths.items():
                for letter, extra in options:
                    code = 0 if letter == " " else CODE.get(letter, CODES - 1)
                    state = (a, b) if not letter else (0, 0) if letter == " " else (b, code)
                    total = cost + extra + (float(self.cost[a, b, code]) if letter else 0.0)
                    if state not in new or total < new[state][0]:
                        new[state] = (total, out + letter)
            paths = dict(sorted(new.items(), key=lambda x: x[1][0])[:BEAM]) if len(new) > BEAM else new
        return min((cost + float(self.cost[a, b, 0]), out) for (a, b), (cost, out) in paths.items())[1].split()

    def tokens(self, texts: list[str]) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
        """The words behind each distinct token, and every token's number and text."""
        lower = [t.lower() for t in texts]
        lower = [" ".join([t, *(w for run in found for w in self.decode(run))]) if (found := APART.findall(t)) else t for t in lower]
        lists = pc.utf8_split_whitespace(pa.array(lower, pa.large_string()))
        distinct = lists.flatten().dictionary_encode()
        return [self.words(t) for t in distinct.dictionary.to_pylist()], distinct.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def strongest(restorer: Restorer, lexicon: dict[str, float], texts: list[str]) -> np.ndarray:
    """For each text the weights of its two most toxic distinct words, 0 if there are none."""
    words, token, document = restorer.tokens(texts)
    weight = np.array([max((lexicon.get(f, 0.0) for w in some for f in features(w)), default=0.0) for some in words])
    out = np.zeros((len(texts), 2))
    heavy = np.flatnonzero(weight[token] > 0) if len(token) else token
    for d, t in {*zip(document[heavy].tolist(), token[heavy].tolist(), strict=True)}:
        a, b = out[d]
        w = weight[t]
        out[d] = (w, a) if w > a else (a, max(b, w))
    return out


@dataclass
class Model:
    restorer: Restorer
    lexicon: dict[str, float]
    #: Intercept, and what each of the two strongest words adds.
    line: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.line[0] + strongest(self.restorer, self.lexicon, texts) @ self.line[1:])))


def lexicon_of(toxic: np.ndarray, clean: np.ndarray, names: list[str], rate: float) -> dict[str, float]:
    """Weights of features: how much each raises the log odds of the label, little evidence counting less."""
    share = (toxic + 5 * rate) / (toxic + clean + 5)
    weight = np.log(share / (1 - share)) - np.log(rate / (1 - rate))
    return {n: float(w) for n, w, t in zip(names, weight, toxic, strict=True) if t >= 3 and w > 1.5}


def fit_line(x: np.ndarray, y: np.ndarray, rate: float) -> np.ndarray:
    """Logistic regression by Newton's method, held near the plain rate where there is little to learn from."""
    start = np.array([np.log(rate / (1 - rate)) - 1, 0.8, 0.8])
    line, x = start.copy(), np.c_[np.ones(len(x)), x]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(3), x.T @ (p - y) + 0.3 * (line - start))
    return line


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn a model from documents and their labels (0 or 1).

    The language model covers all documents; the lexicon comes from at most ``sample``
    labelled ones, chosen by a hash of their key. Null labels are left out; a key with
    several labels counts as 1 if any of them is. Without any labels all scores are low.
    """
    restorer = Restorer(count_letters(docs, text))
    known = labels.where(f"{label} IS NOT NULL AND {key} IS NOT NULL").groupBy(key).agg(F.max(label).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(sample).withColumn("fold", F.expr(f"pmod(xxhash64({key}, 1), 4) = 0"))
    # The sample's keys are no more than its documented size.
    rows = stored(docs.select(key, text).join(F.broadcast(chosen), key).select(key, text, "toxic", "fold"), "labelled").repartition(key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text, SLICE):
            words, token, document = restorer.tokens(texts)
            kind = batch.column("toxic").to_numpy() + 2 * batch.column("fold").to_numpy(zero_copy_only=False).astype(int)
            names = pa.array([f for some in words for w in some for f in features(w)], pa.string()).dictionary_encode()
            size = np.array([sum(len(features(w)) for w in some) for some in words], dtype=np.int64)
            begin = np.cumsum(size) - size
            n = size[token] if len(token) else size[:0]
            place = np.repeat(begin[token] - (np.cumsum(n) - n), n) + np.arange(n.sum()) if len(token) else token
            number = names.indices.to_numpy()[place].astype(np.int64)
            pairs = np.unique(np.repeat(document, n) * (len(names.dictionary) + 1) + number)
            document, number = np.divmod(pairs, len(names.dictionary) + 1)
            counts = np.bincount(number * 4 + kind[document], minlength=4 * len(names.dictionary)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([names.dictionary, *(pa.array(counts[:, i]) for i in range(4))], ["feature", "c0", "t0", "c1", "t1"])

    totals = {(r["toxic"], r["fold"]): r["count"] for r in rows.groupBy("toxic", "fold").count().collect()}
    toxic, every = sum(n for (t, _), n in totals.items() if t), sum(totals.values())
    rate = (toxic + 0.5) / (every + 5)
    counted = rows.mapInArrow(count, "feature string, c0 long, t0 long, c1 long, t1 long").groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")))
    # Only features that are common among toxic documents of the sample.
    found = counted.where("t0 + t1 >= 3 AND t0 + t1 > 0.2 * (c0 + c1)").toPandas()
    names = found["feature"].tolist()
    first = lexicon_of(found["t0"].to_numpy(), found["c0"].to_numpy(), names, rate)

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text, SLICE):
            x = strongest(restorer, first, texts)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["a", "b", "toxic"])

    # A quarter of the sample, which the first lexicon has not seen, tells what its weights are worth.
    seen = rows.where("fold").mapInArrow(apart, "a double, b double, toxic int").toPandas()
    line = fit_line(seen[["a", "b"]].to_numpy(), seen["toxic"].to_numpy(), rate)
    return Model(restorer, lexicon_of((found["t0"] + found["t1"]).to_numpy(), (found["c0"] + found["c1"]).to_numpy(), names, rate), line)


def scorer(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; null and empty ones score as texts without a toxic word."""
    # The lexicon's size is bounded by the labelled sample's.
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        filled = [t or "" for t in texts]
        return pd.Series(np.concatenate([shared.value.score(filled[a:b]) for a, b in spans([*map(len, filled)], SLICE)] or [np.zeros(0)]))

    return score
