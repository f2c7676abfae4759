from collections import Counter

from phonecredit.llm import passages
from phonecredit.llm.passages import SPREAD, repeated_passages
from tests.llm.test_window_dedup import WORD, made_up_texts


def repeated(rows, window):
    """(id, word) of all words covered by a repeated window."""
    tokens = {i: WORD.findall(text or "") for i, text in rows}
    seen = Counter(tuple(t[i:i + window]) for t in tokens.values() for i in range(len(t) - window + 1))
    return {(d, i + j) for d, t in tokens.items() for i in range(len(t) - window + 1)
            if seen[tuple(t[i:i + window])] > 1 for j in range(window)}


def test_covers_repeats_and_nothing_else(spark):
    rows = made_up_texts(8)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, at int").repartition(3)
    found = repeated_passages(docs, min_words=40).collect()
    covered = {(r.doc_id, w) for r in found for w in range(r.first_word, r.first_word + r.n_words)}
    assert repeated(rows, 40) and repeated(rows, 40) <= covered <= repeated(rows, 40 - SPREAD + 1)
    assert all(r.n_words >= 40 for r in found)


def test_first_occurrence_is_no_copy(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(3, f"a b {passage} c"), (5, f"{passage}\nd"), (9, f"e {passage}"), (7, None)],
                                 "doc_id long, text string")
    got = sorted(map(tuple, repeated_passages(docs).collect()))
    assert got == [(3, 2, 60, False), (5, 0, 60, True), (9, 1, 60, True)]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_repeats_side_by_side_are_no_passage(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(49)) for name in "pq")
    docs = spark.createDataFrame([(1, f"{one} a"), (2, f"b {two} c"), (3, f"d {one} {two} e"), (4, f"f {one} g")],
                                 "doc_id long, text string")
    assert repeated_passages(docs).count() == 0


def test_tables_as_large_as_the_texts_are_not_broadcast(spark, monkeypatch):
    plans, store = [], passages.stored

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(passages, "stored", lambda df, name: store(planned(df), name))
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"a{i} {passage}") for i in range(4)], "doc_id long, text string")
    assert planned(repeated_passages(docs)).count() == 4
    assert sum(plan.count("SortMergeJoin") for plan in plans) == 4
    assert not any("Broadcast" in plan for plan in plans)
