import random

import numpy as np
import pytest
from docflat.llm import language, queries, whitening


def substrings(codes, most):
    return {tuple(codes[a:b]) for a in range(len(codes)) for b in range(a + 1, min(a + most, len(codes)) + 1)}


def test_automaton_knows_exactly_the_phrases_of_its_sample():
    rng = random.Random(1)
    codes = [rng.randrange(1, 5) for _ in range(300)]
    known, table = substrings(codes, 8), language.automaton(codes)
    for _ in range(3000):
        phrase, state = tuple(rng.randrange(1, 6) for _ in range(rng.randrange(1, 9))), 0
        for c in phrase:
            state = table[state + c]
            if not state:
                break
        assert bool(state) == (phrase in known)


def test_phrases_are_those_of_a_greedy_parse():
    rng = np.random.default_rng(3)
    sample = "".join(rng.choice([*"abc "], 400))
    known = language.learn("x", [sample])
    flat, _ = language.letters([sample])
    parts = substrings(flat.tolist(), len(flat))
    for text in ["".join(rng.choice([*"abcd "], n)) for n in (2, 7, 200)]:
        codes, _ = language.letters([text])
        count, at = 0, 0
        while at < len(codes):
            end = at + 1
            while end < len(codes) and tuple(codes[at : end + 1].tolist()) in parts:
                end += 1
            count, at = count + 1, end
        if len(codes):
            # The first phrase counts even if it begins with a letter that the sample lacks.
            unknown = codes[0] not in flat
            assert language.phrases(known, codes, np.array([0]), np.array([len(codes)])).tolist() == [count + unknown]


#: Made-up words of two invented languages and one in another script.
WORDS = {"aa": ["tarol", "minel", "sotan", "belir", "ostan"], "bb": ["krigt", "schwu", "pflox", "drumk", "zwirg"], "cc": ["дорам", "милок", "стаже", "вирон", "кулат"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(2)
    rows = [(i, lang := ["aa", "bb", "cc"][i % 3], " ".join(rng.choice(WORDS[lang], rng.integers(3, 60)))) for i in range(300)]
    rows += [(900, "aa", None), (901, None, "krigt"), (902, "dd", ""), (903, "dd", "12 !")]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_languages_of_held_out_texts(spark, labelled):
    known = language.train(labelled.where("doc_id % 5 > 0"))
    assert [x.name for x in known] == ["aa", "bb", "cc"]
    rows = labelled.where("doc_id % 5 = 0 AND doc_id < 900").select("lang", language.identifier(spark, known)("text").alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 < r.found.score <= 1 for r in rows)
    names, scores = language.identify(known, ["", "12 !?", "TAROL, MINEL!", "krigt " * 100_000, "漢字"])
    assert names[:4] == ["und", "und", "aa", "bb"]
    assert scores[:2].tolist() == [0, 0]
    assert spark.createDataFrame([(None,)], "text string").select(language.identifier(spark, known)("text")).first()[0] == ("und", 0.0)


def test_no_labelled_text(spark, labelled):
    assert language.train(labelled.limit(0)) == []
    assert language.identify([], ["text"])[0] == ["und"]


def direct(x):
    x = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return x.mean(axis=0), values[::-1], axes[:, ::-1]


def test_whitening_is_that_of_a_full_decomposition(spark):
    rng = np.random.default_rng(0)
    x = np.floor(50 * rng.standard_normal((900, 40)) * np.linspace(3, 1, 40)).astype(int) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 300, axis=0)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(-1, None), (-2, [1, 2]), (-3, [])], "id long, vector array<long>")
    model = whitening.fit(table, 6)
    mean, values, axes = direct(x)
    assert model.n == 900
    np.testing.assert_allclose(model.variances, values[:6], rtol=1e-11)
    assert model.trace == pytest.approx(values.sum())
    assert model.identity_error < 1e-12
    rows = {r.id: r.whitened for r in whitening.whiten(table, model).collect()}
    got = np.array([rows[i] for i in range(len(x))])
    want = (x - mean) @ axes[:, :6] / np.sqrt(values[:6])
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert [rows[i] for i in (-1, -2, -3)] == [None] * 3


def test_subspace_search_restarts_in_many_dimensions():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.standard_normal((500, 500)))[0]
    values = np.sort(rng.random(500) ** 3)[::-1]
    found, vectors = whitening.leading_pairs(lambda block: axes @ (values[:, None] * (axes.T @ block)), 500, 8)
    np.testing.assert_allclose(found, values[:8], rtol=1e-11)
    np.testing.assert_allclose(np.abs((vectors * axes[:, :8]).sum(axis=0)), 1, rtol=1e-11)


def test_vectors_without_spread(spark):
    assert whitening.fit(spark.createDataFrame([], "vector array<double>")) is None
    same = spark.createDataFrame([([1.5, 2.5],)] * 3, "vector array<double>")
    model = whitening.fit(same)
    assert (model.n, len(model.variances)) == (1, 0)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 3
    line = whitening.fit(spark.createDataFrame([([0.0, 0.0],), ([3.0, 4.0],)], "vector array<double>"))
    assert line.variances.tolist() == pytest.approx([6.25])


def test_whitened_vectors_have_exact_distances(spark, tmp_path):
    rows = [(1, [0.1, 0.2]), (2, [0.5, -0.4]), (3, [0.1, 0.2]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [-0.7, 0.9])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    whole = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) + 1_000_000 for i, v in rows if i in (1, 2, 3, 7)}
    total = whole[1] + whole[2] + whole[7]
    assert {(r.vec_id, r.component): r.deviation for r in found} == {(i, k): int(((3 * v - total) ** 2).sum()) for i, v in whole.items() for k in (1, 2)}
