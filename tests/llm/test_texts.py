import collections
import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pytest
from docflat.llm import chat, domain_score, html_text, quality, toxicity
from docflat.storage import checkpoint_root

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One<p>two &amp; <b>bo</b>ld", "One\n\ntwo & bold"),
        ("<head><title>t</title></head>seen<script>if (a</b>c) {}</script> too", "seen too"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
        ("<table><tr><td>a<td>bbb<tr><th>cccc<td>d</table>", "a     bbb\ncccc  d"),
        ("a<div hidden>no</div><i style='display: none'>no</i>b<br>c", "ab\nc"),
        ("<pre> k\n  l</pre>", " k\n  l"),
        ("<pre><code>a\n  b\nc</code></pre>", "a\n  b\nc"),
        ("<p>x</p><pre>\na\n</pre>y", "x\n\na\n\ny"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>", "wide  z\na  b  c"),
        ("<table><tr><td colspan=2>much wider<td>z<tr><td>a<td>b<td>c</table>", "much wider  z\na  b        c"),
        ("<svg><title>no</title><text>drawn</text></svg>", "drawn"),
        ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>", "yes"),
        ("<a title=x\">seen</a>", "seen"),
        ("<a " * 300_000, ""),
        ("<a b='" * 200_001, ""),
        ("a <!-- no --> b <a title='x>y'>c</a>", "a b c"),
        ("<div>" * 5000 + "deep", "deep"),
        ("", ""),
        ("1 < 2", "1 < 2"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_no_pages(spark):
    assert html_text.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>x", "t"), (1, "<p>x", "t"), (2, None, "t"), (None, "y", "t")], "page_id long, html string, text string")
    assert sorted(((r.page_id or 0), r.text) for r in html_text.extract(pages).collect()) == [(0, "y"), (1, "x"), (1, "x"), (2, "")]


def test_windows_read_back_as_the_conversations(spark):
    # Made-up chat turns, some of which imitate control strings.
    turns = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "", None, "word " * 400, "é\n", "plain"]
    rows = [(c, t, ("system" if t == 0 and c % 2 else ["user", "assistant", "odd\nrole", None][(t + c) % 4]), turns[(t * c) % 7]) for c in range(9) for t in range(c * 3)]
    rows += [(None, 1, "user", "x"), (1, 1, "assistant", "again"), (1, None, "user", "first")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table, BYTES, budget=300)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    source = collections.defaultdict(list)
    for r in rows:
        source[r[0]].append(r)
    assert found.keys() == source.keys()
    for c, some in source.items():
        some.sort(key=lambda r: tuple((x is not None, x or 0 if i < 1 else x or "") for i, x in enumerate(r[1:])))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in some)
        targets = "".join(r[3] or "" for r in some if r[2] == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(some), hashlib.sha256(whole.encode()).hexdigest())
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(targets), hashlib.sha256(targets.encode()).hexdigest())
    assert windows.where("conv_id = 7 AND window > 0 AND repeated > 0 AND text LIKE '<|im_start|>system%'").count() > 0


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(again)


def test_quality_measures_and_policies(spark):
    rng = np.random.default_rng(2)
    texts = ["", None, " \n\t", "a b a b a b", "a a a a", "x\nx\n\ny", "é\x1cb \xa0c |", "#" * 9] + [" ".join(rng.choice(["a", "b", "c\n", "dd"], n)) for n in (5, 50, 2000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ledger = quality.judge(quality.measure(docs))
    rows = ledger.collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: measured(t) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in quality.apply_policy(ledger, "base").where("kept").collect()}
    assert kept == {r.doc_id for r in rows if not (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)}
    effect = {r.rule: r for r in quality.ablation(ledger, "base").collect()}
    assert effect["few_words"].failing == sum(r.n_words < 50 for r in rows)
    assert effect["few_words"].failing_only_this == sum(r.n_words < 50 and 100 * r.n_repeat_words <= 50 * r.n_words for r in rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents; every third holds one of two words that the labels call toxic."""
    rng = np.random.default_rng(4)
    common = ["river", "stone", "garden", "window", "paper", "music", "winter", "summer", "bridge", "letter"]
    rows = [(i, " ".join([*rng.choice(common, 30), *([["zornak", "plimfur"][i % 2]] * 2 if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_and_disguised_words(spark, corpus):
    model = toxicity.train(corpus.select("doc_id", "text"), corpus.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    score = toxicity.scorer(spark, model)
    rows = corpus.where("doc_id % 4 = 0").select("toxic", score("text").alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.toxic for r in rows]) > 0.98
    plain, twice, zero, signs, long, apart, empty = model.score(["river stone", "the zornaak and pliimfur", "river z0rn4k plimfur", "$tone z0rnak pl!mfur", "zornaaaak pliiimfur", "the z o r n a k and p l i m f u r", ""])
    assert max(plain, empty) < 0.3 <= min(twice, zero, signs, long, apart)
    assert spark.createDataFrame([(None,)], "text string").select(score("text")).first()[0] == pytest.approx(empty)


def test_restored_words_are_the_cheapest_reading(spark, corpus):
    restorer = toxicity.Restorer(toxicity.count_letters(corpus))

    def readings(token, before=""):
        """Every reading of a token with what the channel charges for it."""
        if not token:
            yield 0.0, ""
            return
        c = token[0]
        options = [(c, 0.0), *([("", toxicity.REPEAT)] if c == before else [])] if c.isalpha() else [
            *((x, toxicity.SIGN) for x in toxicity.SIGNS.get(c, "")), ("", toxicity.DROP if c in toxicity.SIGNS else toxicity.SIGN), (" ", toxicity.BREAK)]
        for cost, rest in readings(token[1:], c):
            for letter, extra in options:
                yield cost + extra, letter + rest

    def price(text):
        codes = [0, 0]
        total = 0.0
        for c in text + " ":
            code = 0 if c == " " else toxicity.CODE[c]
            total += restorer.cost[codes[-2], codes[-1], code]
            codes = [0, 0] if c == " " else [*codes, code]
        return total

    for token in ["riiver", "st0ne", "w1nd0w", "ri.ver", "bridgge", "$ummerr", "letter", "pa-per"]:
        best = min(cost + price(text) for cost, text in readings(token))
        found = " ".join(restorer.decode(token))
        assert min(cost for cost, text in readings(token) if " ".join(text.split()) == found) + price(found) == pytest.approx(best, abs=1e-3), token
    assert (restorer.words("riiver"), restorer.words("letter")) == (["river"], ["letter"])


def test_toxicity_without_labels(spark, corpus):
    model = toxicity.train(corpus.select("doc_id", "text"), corpus.limit(0))
    assert model.score(["river zornak"])[0] < 0.3


def test_rare_words_count_in_a_large_corpus(spark):
    rows = [(i, "a b c d " * 25_000) for i in range(5)] + [(5, "a rare phrase b"), (6, "a rare thing b"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in domain_score.score(docs, domain_score.train(docs, docs.where("doc_id = 5"))).collect()}
    split = {i: t.split() for i, t in rows}
    size = len({w for words in split.values() for w in words})
    for name, chosen in (("target_loss", [5]), ("general_loss", [*split])):
        words = collections.Counter(w for i in chosen for w in split[i])
        pairs = collections.Counter(p for i in chosen for p in zip(split[i], split[i][1:], strict=False))
        for i in (5, 6):
            before = [None, *split[i][:-1]]
            chance = [0.6 * pairs[b, w] / max(words[b], 1) + 0.4 * (words[w] + 1) / (words.total() + size + 1) for b, w in zip(before, split[i], strict=True)]
            assert got[i][name] == pytest.approx(-np.log(chance).mean())
    assert (got[7].n_words, got[7].score) == (0, 0)


def test_domain_score_prefers_the_target(spark, corpus):
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame([(9000, None), (None, "river")], "doc_id long, text string"))
    rows = domain_score.score(docs, domain_score.train(docs, corpus.where("toxic = 1 AND doc_id % 2 = 0").select("doc_id"))).join(corpus, "doc_id").collect()
    target, others = ([r.score for r in rows if (r.toxic and r.doc_id % 2 == 0) == wanted] for wanted in (True, False))
    assert np.mean(target) < min(np.mean(others), np.quantile(others, 0.1))
    model = domain_score.train(docs, docs.limit(0))
    found = domain_score.score(spark.createDataFrame([(1, "river stone unseen"), (2, "")], "doc_id long, text string"), model).collect()
    assert len(found) == 2
    assert np.isfinite([(r.target_loss, r.general_loss) for r in found]).all()
    assert domain_score.score(docs.limit(0), domain_score.train(docs.limit(0), docs)).count() == 0


def test_domain_score_stores_few_bytes_a_word(spark, monkeypatch):
    # Made-up texts of random words, so that nearly every pair is a new one.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{n}" for n in rng.integers(0, 50_000, 500))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))

    def run():
        before = set(folder.rglob("*.parquet"))
        found = sorted(domain_score.score(docs, domain_score.train(docs, docs.where("doc_id < 30"))).collect())
        return found, sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before)

    whole, size = run()
    assert 0 < size < 25 * 300 * 500
    monkeypatch.setattr(domain_score, "RANGE_CHARS", 100_000)
    np.testing.assert_allclose(run()[0], whole, rtol=1e-12, atol=1e-12)
