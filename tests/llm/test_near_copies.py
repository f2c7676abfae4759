import random
import re

import numpy as np
import pytest

from phonecredit.llm import near_copies as near_copies_module
from phonecredit.llm.near_copies import linked, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def made_up_texts(seed):
    """Invented texts with families of edited copies, some far from the first."""
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        text = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(3, 160))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3000)}"
            if rng.random() < 0.3:
                text = copy  # the next copy starts from this one, so chains grow
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    rows += [None, "", " \t", "one", "ONE", "one two three", "é", "É"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, near_copies(docs).collect())) == brute_force(rows)


def test_large_family_of_borderline_copies(spark):
    """Invented copies of one text, of which many pairs are too unlike to link."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(90):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([1, 3, 4])):
            copy[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, near_copies(docs).collect())) == brute_force(rows)


def family(size):
    """Invented copies of one text, many of them just below the threshold to each other."""
    rng = random.Random(size)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(size):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([3, 4, 5])):
            copy[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    return rows


def test_compared_pairs_grow_with_the_texts(spark, monkeypatch):
    compared = {}
    real = near_copies_module.stored

    def counted(df, name):
        out = real(df, name)
        if name in ("first-pairs", "other-pairs"):
            compared[name] = compared.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(near_copies_module, "stored", counted)
    found = []
    for size in (200, 800):
        compared.clear()
        near_copies(spark.createDataFrame(family(size), "doc_id long, text string").repartition(3)).count()
        found.append(sum(compared.values()))
    assert found[1] < 8 * found[0], found


def test_exact_threshold():
    a = np.arange(90, dtype=np.uint64)
    assert linked(a, np.arange(10, 100, dtype=np.uint64), 80)  # 80 of 100
    assert not linked(a, np.arange(11, 100, dtype=np.uint64), 80)  # 79 of 100
    assert linked(a[:1], a[:1], 80)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c d e f", 1), (4, "a b c d e f", 1), (2, "A b c d e f", None),
                                  (None, "a b c d e f", 2), (7, None, 3)], "doc_id long, text string, id long")
    got = sorted(map(tuple, near_copies(docs).collect()), key=str)
    assert got == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (7, 0, 7), (None, 2, None)]
    assert near_copies(docs.limit(0)).count() == 0
