import numpy as np
import pytest

from phonecredit.llm import vector_copies as m


def brute_force(rows, least=0.98):
    ids = [i for i, *_ in rows]
    good = {i: np.array(v, float) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    links = {i: set() for i in ids}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and labels[i] == labels[j] and len(a) == len(b) \
                    and a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                links[i].add(j)
    group = {i: i for i in ids}
    for i in ids:
        for j in links[i]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(links[i]), group[i], group[i] == i) for i in ids)


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(m, "BLOCK", block)
    monkeypatch.setattr(m, "_LEAF", 4)
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        center = rng.normal(size=16)
        for _ in range(rng.integers(1, 9)):
            v = (center + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).astype(np.float32)
            rows.append((v * np.float32(rng.choice([1, 2]))).tolist())
    rows = [(i * 3 % 1001, v, [0, 1, None][min(2, i % 9)] if i % 9 < 3 else 0) for i, v in enumerate(rows)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 16, 0), (2003, [1.0, None] * 8, 0),
             (2004, [float("nan")] * 16, 0), (2005, [1.0, 2.0], 0), (2006, [2.0, 4.0], 0)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    assert sorted(map(tuple, m.vector_copies(data).collect())) == brute_force(rows)


def test_empty_table_and_null_id(spark):
    data = spark.createDataFrame([(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1)],
                                 "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, m.vector_copies(data).collect()), key=str) == [(4, 0, 4, True), (None, 0, None, True)]
    assert m.vector_copies(data.limit(0)).count() == 0
