"""The conversation trie against a plain dictionary of prefixes."""

import random

import pytest

from phonecredit.llm import conversation_trie as m

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain(convs: dict[int, list[str]]):
    """Rows of the trie for conversations given as lists of texts."""
    nodes = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    below = lambda top: [p for p in nodes if p[:len(top)] == top]
    childless = {p for p in nodes if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes)}
    return sorted((min(members), len(p), min(nodes[p[:-1]]) if p else None, len(members),
                   sum(len(q) == len(p) + 1 for q in below(p)), sum(q in childless for q in below(p)),
                   sum((len(nodes[q]) - 1) * len(q[-1].split()) for q in below(p) if q),
                   min((c for c in members if len(convs[c]) == len(p)), default=None))
                  for p, members in nodes.items())


@pytest.mark.parametrize("batch, merged", [(10000, 64), (7, 2), (1, 3)])
def test_equals_plain_trie(spark, monkeypatch, batch, merged):
    monkeypatch.setattr(m, "_MERGED", merged)
    rng = random.Random(batch)
    # Made-up turns from a tiny vocabulary, so that conversations share beginnings.
    convs = {c: [rng.choice(["hi", "a b c", "", "x y"]) for _ in range(rng.choice([1, 2, 3, 3, 6]))] for c in range(120)}
    convs |= {c: ["same thing", "again"] for c in range(200, 240)} | {500: ["hi"] * 40, 501: ["hi"] * 41}
    rows = [(c, i, "user", t, "x") for c, turns in convs.items() for i, t in enumerate(turns)]
    convs |= {300: [], 301: []}
    data = spark.createDataFrame(rows, SCHEMA).repartition(3)
    everyone = spark.createDataFrame([(c,) for c in [*convs, None]], "id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = m.conversation_trie(m.conversation_paths(data, everyone)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(plain(convs), key=lambda r: r[:2])


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "a", ""), (2, -1, "", "", ""), (2, 5, "user", "a", ""),
            (3, 0, "use", "ra", ""), (None, 0, "user", "a", "")]
    trie = m.conversation_trie(m.conversation_paths(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, trie.collect()), key=lambda r: r[:2]) == [
        (1, 0, None, 3, 2, 2, 1, None), (1, 1, 1, 2, 1, 1, 1, None), (1, 2, 1, 2, 0, 1, 1, 1), (3, 1, 1, 1, 0, 1, 0, 3)]
    assert m.conversation_trie(m.conversation_paths(spark.createDataFrame(rows, SCHEMA).limit(0))).count() == 0
