import collections
import os
import zlib

import numpy as np
import pytest
from docflat.llm import bpe, packing, token_files
from docflat.storage import fresh_dir
from tokenizers import Tokenizer

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"

#: Made-up texts: odd spacing, special tokens inside texts, many scripts, long runs.
TEXTS = ["", " ", "a  b", " lead", "trail ", "\n\n x\n", "it's we'll", "<|endoftext|>", "a  <|endoftext|>  b", "<|ENDOFTEXT|>", "ΟΔΟΣ İ é é", "漢字かな 😀 ½ Ⅷ ٣", "\x1c a\x85b\xa0c　　d", "aaaaaaa" * 300, "\U000fffff x", "The the THE", "x" * 3 + " y" * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, None), (3, TEXTS[11]), (None, "no key"), (3, TEXTS[11])]
    return spark.createDataFrame(rows, "doc_id long, text string")


def library_ids(file, texts):
    return [e.ids for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("file", [BYTES, WORDS])
def test_ids_are_those_of_the_tokenizers_library(file):
    ids, ends = bpe.Vocabulary(file).encode(TEXTS)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == library_ids(file, TEXTS)


def test_decoding_gives_the_texts_back(docs):
    rows = bpe.decode(bpe.encode(docs, BYTES), BYTES).collect()
    assert collections.Counter((r.doc_id, r.text) for r in rows) == collections.Counter((r.doc_id, r.text or "") for r in docs.collect())


@pytest.mark.parametrize("ids", [[], [7], [5] * 9, list(range(70000)), [0, 2**31 - 1][:1] * 3])
def test_a_coded_block_decodes_to_its_ids(ids):
    assert token_files.decode_block(token_files.encode_block(np.array(ids, dtype=np.int64))).tolist() == ids


def test_files_hold_all_documents_in_key_order(spark, docs):
    path = fresh_dir(spark, "test-tokens")
    token_files.write_tokens(docs, BYTES, path, end_id=2)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    given = docs.collect()
    expected = collections.Counter((r.doc_id, (*ids, 2)) for r, ids in zip(given, library_ids(BYTES, [r.text for r in given]), strict=True))
    assert collections.Counter((r.doc_id, tuple(r.ids)) for r in rows) == expected
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    sums = {r.start: r.ids_crc32 for r in token_files.read_checksums(spark, path).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_no_files_from_an_empty_table(spark, docs):
    path = fresh_dir(spark, "test-tokens")
    token_files.write_tokens(docs.limit(0), BYTES, path, end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs, WORDS, length=256).collect()
    given = docs.collect()
    ids = {(r.doc_id, len(x) + 1): [*x, 1] for r, x in zip(given, library_ids(WORDS, [r.text for r in given]), strict=True)}
    assert sum(p.length for p in pieces) == sum(len(x) + 1 for x in library_ids(WORDS, [r.text for r in given]))
    sequences = collections.defaultdict(list)
    for p in pieces:
        part = ids[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_an_empty_table(docs):
    assert packing.pack(docs.limit(0), WORDS).count() == 0


def test_patterns_use_all_pieces_with_little_waste():
    rng = np.random.default_rng(3)
    histogram = collections.Counter(rng.integers(1, 65, 5000).tolist())
    used = collections.Counter()
    plan = packing.plan_sequences(dict(histogram), 64)
    for pattern, times in plan:
        assert sum(pattern) <= 64
        used.update({s: n * times for s, n in collections.Counter(pattern).items()})
    assert used == histogram
    assert sum(times for _, times in plan) <= 1.02 * sum(s * n for s, n in histogram.items()) / 64
