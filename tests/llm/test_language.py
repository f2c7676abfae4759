import itertools
from collections import Counter

import numpy as np
import pytest

from phonecredit.llm.language import fit, label_languages, marginals, predict_languages, training_texts


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    first, changes = np.array([0, 5, 5, 6, 9]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(9, 3))
    got = marginals(scores, first, changes)
    for a, b in zip(first, first[1:]):
        want = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            p = np.exp(sum(scores[a + i, s] for i, s in enumerate(path))
                       + sum(changes[s, t] for s, t in zip(path, path[1:])))
            want[range(b - a), path] += p
        if b > a:
            np.testing.assert_allclose(got[a:b], want / want.sum(1, keepdims=True), atol=1e-9)


def test_long_texts_give_the_same_as_step_by_step():
    rng = np.random.default_rng(2)
    scores, changes = rng.normal(size=(300, 2)), np.array([[1.0, -1], [-1, 1]])
    e, t = np.exp(scores), np.exp(changes)
    ahead, back = np.ones((300, 2)), np.ones((300, 2))
    ahead[0] = e[0]
    for i in range(1, 300):
        ahead[i] = ahead[i - 1] @ t * e[i]
        ahead[i] /= ahead[i].sum()
    for i in range(298, -1, -1):
        back[i] = t @ (back[i + 1] * e[i + 1])
        back[i] /= back[i].sum()
    want = ahead * back
    np.testing.assert_allclose(marginals(scores, np.array([0, 300]), changes), want / want.sum(1, keepdims=True),
                               atol=1e-9)


def test_held_out_accuracy(spark, small_base):
    docs = spark.read.parquet(f"{small_base}/documents.parquet")
    found = predict_languages(docs).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = sum(r.lang_pred == r.lang for r in found)
    assert len(found) > 40 and right >= 0.93 * len(found)


def test_code_switching_and_odd_rows(spark):
    # Made-up languages that share no letters but the last of each word.
    rng = np.random.default_rng(4)
    say = {"xa": lambda: "".join(rng.choice(list("abcd"), 4)) + "z", "xb": lambda: "".join(rng.choice(list("efgh"), 4)) + "z"}
    texts = [(" ".join(say[lang]() for _ in range(20)), lang) for lang in ("xa", "xb") * 60]
    model = fit(texts)
    mixed = " ".join([say["xa"]() for _ in range(60)] + [say["xb"]() for _ in range(40)])
    docs = spark.createDataFrame([(1, mixed, 0), (2, None, 0), (3, "12 !?", 0), (4, "", 0), (None, say["xb"]().upper(), 0)],
                                 "doc_id long, text string, _text int").drop("_text")
    got = {r.doc_id: (r.lang_pred, r.score) for r in label_languages(docs, model).collect()}
    assert got[1] == ("xa", pytest.approx(0.6, abs=0.02)) and got[None][0] == "xb"
    assert got[2] == got[3] == got[4] == ("und", 0)
    assert predict_languages(docs.limit(0).selectExpr("*", "'x' lang")).count() == 0


def test_training_texts_are_whole(spark):
    # A made-up text of many words, of which every one must reach the fit.
    long = " ".join(f"W{i}" for i in range(5000))
    docs = spark.createDataFrame([(long, "xa"), ("b", "xb")], "text string, lang string")
    assert set(training_texts(docs, 10)) == {(long.lower(), "xa"), ("b", "xb")}


def test_every_language_is_in_the_sample(spark):
    # Made-up texts: one is repeated often, and one language is rare.
    rows = [(f"common {i}", "xa") for i in range(300)] + [(f"copied {i % 3}", "xa") for i in range(900)]
    rows += [(f"rare {i}", "xb") for i in range(4)] + [("common 1", "xc"), (" ", "xd"), (None, "xa"), ("none", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    texts = training_texts(docs, 20)
    assert len(texts) == len(set(texts)) == 20 and set(texts) <= set(rows)
    assert Counter(lang for _, lang in texts) == {"xa": 15, "xb": 4, "xc": 1}
    assert texts == training_texts(docs.repartition(2), 20)
    assert len(training_texts(docs, 2000)) == 308
