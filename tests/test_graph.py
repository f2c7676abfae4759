"""Connected components on chains, stars and random graphs."""

import random

import pytest

from phonecredit.operators import graph


def plain(edges):
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return sorted(group.items())


def test_badly_numbered_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds = []
    real = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: rounds.append(name) or real(df, name))
    order = random.Random(1).sample(range(1000), 1000)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = graph.connected_components(edges).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert rounds.count("stepped-labels") < 15


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(99, n) for n in range(70, 90)]
    odd = [(None, 1), (5, None), edges[0], edges[0][::-1]]
    got = graph.connected_components(spark.createDataFrame(edges + odd, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == plain(edges)
