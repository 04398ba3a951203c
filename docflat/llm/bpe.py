"""Byte-pair encoding and decoding of whole texts, many words at a time.

The vocabulary comes from a ``tokenizers`` JSON file. Texts are cut into words that no
merge crosses, and each distinct word of a batch is encoded once: the symbols of all of
them lie in one flat numpy array, and each round finds every word's lowest-ranked pair
by binary search over the sorted pair keys and merges it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from docflat.llm.tables import slices

#: White space as Unicode defines it; Python's own also has U+001C to U+001F.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it; of a longer run of white space, all but its last character.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: How a vocabulary of each kind cuts chunks into words. Characters newer than the ``regex`` package's Unicode count as neither letter nor number.
BYTE_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LOWER_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words merged at once; small enough for the processor's cache.
WORDS = 20_000
NO_PAIR = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def take(flat: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array: row i is ``flat[ends[i]:ends[i + 1]]``."""
    lengths = (ends[1:] - ends[:-1])[rows]
    new = np.r_[0, np.cumsum(lengths)]
    return flat[np.repeat(ends[rows] - new[:-1], lengths) + np.arange(new[-1])], new


class Merges:
    """The merge rules of a vocabulary as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = "") -> None:
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        left, right, made = (np.array([vocab[s] for s in part], dtype=np.int64) for part in zip(*((a, b, a + b) for a, b in pairs), strict=True))
        self.size = max(vocab.values()) + 1
        first_use = np.full(self.size, NO_PAIR, dtype=np.int64)
        np.minimum.at(first_use, np.r_[left, right], np.r_[np.arange(len(left)), np.arange(len(left))])
        if (first_use[made] < np.arange(len(made))).any():
            raise ValueError("a merge uses a symbol that only a later merge makes; equal pairs could not be merged together")
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made.astype(np.int32)
        symbols = byte_symbols()
        inner = np.array([vocab[s] for s in symbols], dtype=np.int32)
        last = np.array([vocab[s + word_end] for s in symbols], dtype=np.int32)
        #: Symbols of a byte, inside a word and at its end; ranks of two bytes likewise.
        self.symbols = np.stack([inner, last])
        self.first = np.stack([self.rank(np.repeat(inner, 256), np.tile(x, 256)) for x in self.symbols])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def encode(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words whose bytes lie one after the other, and how many ids each word has."""
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        last = np.zeros(len(raw) + 1, dtype=np.int64)
        last[np.cumsum(lengths)[lengths > 0] - 1] = 1
        symbols = self.symbols[last[:-1], raw]
        # The rank of the pair that begins at each place; none at the end of a word.
        ranks = np.full(len(raw), NO_PAIR, dtype=np.int32)
        at = np.flatnonzero(last[:-1] == 0)
        ranks[at] = self.first[last[at + 1], raw[at].astype(np.int64) * 256 + raw[np.minimum(at + 1, len(raw) - 1)]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(symbols)]))
            over = best == NO_PAIR
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, ranks, best = (x[~over] for x in (symbols, word, ranks, best))
            at = self._apart(np.flatnonzero(ranks == best))
            symbols[at] = self.made[best[at]]
            ranks[at] = ranks[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            for pair in (at[at < len(word) - 1], at[at > 0] - 1):
                pair = pair[word[pair] == word[pair + 1]]
                ranks[pair] = self.rank(symbols[pair], symbols[pair + 1])
        word, symbols = (np.concatenate([x[i] for x in done] or [word]) for i in (0, 1))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    @staticmethod
    def _apart(at: np.ndarray) -> np.ndarray:
        """Of pairs that share a symbol every second one, from the left."""
        begins = np.r_[True, at[1:] != at[:-1] + 1][: len(at)]
        run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        return at[(np.arange(len(at)) - run) % 2 == 0]


class Vocabulary:
    """Encodes texts as the ``tokenizers`` library does with the same file and ``add_special_tokens=False``, and decodes them.

    Two kinds of file are known: byte-level ones, and lower-case ones that drop white space and mark word ends.
    """

    def __init__(self, path: str) -> None:
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        model = file["model"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.lower = bool(model["end_of_word_suffix"])
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.bytes = {i: bytes(byte_of[c] for c in s) for s, i in model["vocab"].items() if all(c in byte_of for c in s)}
        self.bytes |= {i: content.encode() for content, i in self.special.items()}
        #: Texts whose chunks are more than words with one space before each.
        self.uneven = "|".join([*map(re.escape, self.special), *([] if self.lower else [f"[{SPACE}]{{2}}"])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and end."""
        if not texts:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        unused = (c for c in map(chr, range(0xFFFFF, 0xFFFF, -1)) if not any(c in t for t in texts))
        cut, star = next(unused), next(unused)
        uneven = pc.match_substring_regex(pa.array(texts), self.uneven).to_pylist()
        marked = [self._marked(t, cut, star) if odd else self._plain(t, cut) for t, odd in zip(texts, uneven, strict=True)]
        lists = pc.split_pattern(pa.array(marked, pa.large_string()), cut)
        chunks = lists.flatten().dictionary_encode()
        whole = pc.match_substring_regex(chunks.dictionary, r"^\p{L}+$" if self.lower else r"^ ?\p{L}+$").to_numpy(zero_copy_only=False)
        others = chunks.dictionary.filter(pa.array(~whole)).to_pylist()
        found = [[c] if c[:1] == star else (LOWER_WORDS if self.lower else BYTE_WORDS).findall(c) for c in others]
        words = pa.concat_arrays([chunks.dictionary.filter(pa.array(whole)), pa.array([w for x in found for w in x], pa.large_string())]).dictionary_encode()
        ids, ends = take(*self._words(words.dictionary, star), words.indices.to_numpy())
        ends = ends[np.r_[0, np.cumsum([1] * int(whole.sum()) + [len(x) for x in found], dtype=np.int64)]]
        row = np.where(whole, np.cumsum(whole) - 1, whole.sum() + np.cumsum(~whole) - 1)
        ids, ends = take(ids, ends, row[chunks.indices.to_numpy()])
        return ids, ends[lists.offsets.to_numpy()]

    def _plain(self, text: str, cut: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace(" ", cut) if self.lower else text.replace(" ", cut + " ")

    def _marked(self, text: str, cut: str, star: str) -> str:
        """A text with a mark between chunks, and another before special tokens."""
        parts = self.at_special.split(text)
        return cut.join(star + p if p in self.special else self._plain(p, cut) if self.lower else cut.join(CHUNK.findall(p)) for p in parts)

    def _words(self, words: pa.LargeStringArray, star: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words."""
        special = [i for i, w in enumerate(words.to_pylist()) if w[0] == star] if pc.any(pc.starts_with(words, star)).as_py() else []
        parts = []
        for begin in range(0, len(words), WORDS):
            some = words.slice(begin, WORDS)
            ends = np.frombuffer(some.buffers()[1], dtype=np.int64)[some.offset : some.offset + len(some) + 1]
            parts.append(self.merges.encode(np.frombuffer(some.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]], np.diff(ends)))
        ids, lengths = (np.concatenate([x[i] for x in parts] or [np.zeros(0, dtype=np.int64)]) for i in (0, 1))
        for i in special:  # a few at most: a vocabulary has few special tokens
            at = lengths[:i].sum()
            ids = np.r_[ids[:at], self.special[words[i].as_py()[1:]], ids[at + lengths[i] :]]
            lengths[i] = 1
        return ids, np.r_[0, np.cumsum(lengths)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per process."""
    return Vocabulary(path)


def encode(texts: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and the ids of its whole text, ``ids array<int>``.

    A null text counts as empty and has no ids. Repeated rows and null keys stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch, some in slices(batches, text):
            ids, ends = words.encode(some)
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(key), ids], [key, "ids"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary_file: str, key: str = "doc_id") -> DataFrame:
    """Each row of ``encode`` with the text that its ids stand for, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                some = batch.slice(begin, 1000)
                texts = [words.decode(x or []) for x in some.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(key), some.column("ids"), pa.array(texts, pa.string())], [key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, text string")
