import tracemalloc

import numpy as np
import pytest
from docflat.llm.near_copies import drop_copies, near_copies, shingles
from docflat.llm.vector_links import attended, local_roots, met_before, vector_links


def texts(rng, n, words=60):
    return [" ".join(f"w{x}" for x in rng.integers(0, 500, words)) for _ in range(n)]


def similarity(a, b):
    x, y = ({*shingles([t])[0].tolist()} for t in (a, b))
    return len(x & y) / len(x | y) if x | y else 0


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = texts(rng, 20)
    near = [t.replace(t.split()[k], "changed", 1) for k, t in enumerate(base[:8])] + [t + " more words here" for t in base[4:12]]
    return [*enumerate([*base, *near, *base[:5], "", "", "two words", "Two  words", None])] + [(None, base[0]), (2, base[2])]


def test_groups_are_those_of_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = near_copies(docs).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    known = sorted({i: t for i, t in rows if i is not None}.items())
    linked = np.array([[a == b or similarity(s or "", t or "") >= 0.8 for b, t in known] for a, s in known])
    assert [got[i] for i, _ in known] == local_roots(linked).tolist()
    stay = drop_copies(docs)
    assert stay.columns == ["doc_id", "text", "kept"]
    assert sorted(r.doc_id for r in stay.collect() if r.doc_id is not None) == sorted({*got.values()})
    assert stay.where("doc_id IS NULL").count() == 1


def test_edited_copies_of_one_text_group_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Variants made up for the test: most pairs lie just below the wanted similarity, some above.
    base = np.array([f"w{k}" for k in range(400)], dtype=object)
    variants = []
    for i in range(300):
        words = base.copy()
        at = rng.choice(400, rng.integers(4, 9), replace=False)
        words[at] = [f"v{i}x{k}" for k in at]
        variants.append(" ".join(words))
    sets = [{*shingles([t])[0].tolist()} for t in variants]
    linked = np.array([[len(x & y) >= 0.8 * len(x | y) for y in sets] for x in sets])
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame([*enumerate(variants)], "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(variants))] == local_roots(linked).tolist()


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    unit = rng.standard_normal((300, 16))
    close = np.repeat(unit[:20], 6, axis=0) + 0.08 * rng.standard_normal((120, 16))
    vectors = np.concatenate([unit, close, unit[:3] * 5])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [1.0] * 15 + [None]), (9004, [float("nan")] * 16), (9005, [1.0] * 3), (None, vectors[0].tolist()), (0, vectors[0].tolist())]
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    norm = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = norm @ norm.T >= 0.9
    np.fill_diagonal(linked, False)
    wanted, got = linked.sum(axis=1), np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= wanted).all()
    assert got.sum() >= 0.98 * wanted.sum()
    assert np.mean([found[i].component_id == c for i, c in enumerate(local_roots(linked))]) >= 0.98
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(9001, 9006))
    assert found[None].kept


def test_projections_take_no_more_memory_for_more_directions():
    vectors = np.random.default_rng(2).standard_normal((2000, 8))
    attended(vectors[:1], 8192, 3)
    tracemalloc.start()
    try:
        assert attended(vectors, 8192, 3).shape == (2000, 3)
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_pairs_count_where_they_meet_first():
    ends = np.array([[5, 1, 9], [9, 7, 5], [9, 2, 8]])
    assert met_before(ends, np.array([0, 0, 1]), np.array([1, 2, 2]), 9).tolist() == [True, False, False]


def test_no_vectors(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
