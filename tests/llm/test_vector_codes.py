"""Vector codes against a plain version with Python integers."""

import math
from hashlib import sha256

import numpy as np
import pytest

from phonecredit.llm import vector_codes as m

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    good = sorted((i, v, label) for i, v, label in rows if v is not None and None not in v and all(map(math.isfinite, v)))
    ints = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in good]
    size = len(ints[0]) // parts
    cut = [[v[p * size:p * size + size] for p in range(parts)] for v in ints]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(near(c[p], book)[1], []).append(c[p])
            books[p] = [[sum(x) // len(x) for x in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(good, errors):
        by_label[label] = by_label.get(label, 0) + e
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest)
                  for (i, _, label), f, e in zip(good, found, errors))


@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_equals_plain_version(spark, monkeypatch, spread):
    monkeypatch.setattr(m, "_LEAVES", 16)
    rng = np.random.default_rng(5)
    # Few distinct values, so that parts share leading components and tie.
    rows = [(int(i), (rng.integers(-3, 4, 8) * spread / 4).tolist(), [None, 1, 2][i % 3]) for i in rng.permutation(150)]
    rows += [(900, rows[0][1], 1), (901, rows[0][1], None)]
    odd = [(902, None, 1), (903, [None] + [0.0] * 7, 1), (904, [math.nan] * 8, 1), (905, [math.inf] * 8, None)]
    data = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = m.compressed_vectors(data, entries=20, rounds=3)
    assert sorted(map(tuple, got.collect())) == plain(rows, entries=20, rounds=3)


def test_empty_short_and_uneven(spark):
    nothing = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert m.compressed_vectors(nothing).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 5, 1, "x"), (2, [0.25] * 5, 1, "x"), (3, [1.0] * 4, 1, "x")], SCHEMA)
    got = sorted(tuple(r)[:4] for r in m.compressed_vectors(few).collect())
    assert got == [(1, "00000000", 0, 0), (2, "01010100", 0, 0)]
