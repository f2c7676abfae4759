import random
import re
from collections import Counter

import pytest

from phonecredit.llm.window_dedup import remove_ranges, remove_repeated_windows, repeated_ranges

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    tokens = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(t[i:i + window]) for t in tokens for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), t in zip(rows, tokens):
        gone = {i + j for i in range(len(t) - window + 1) if seen[tuple(t[i:i + window])] > 1
                for j in range(window)}
        out.append((doc_id, len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return sorted(out)


def made_up_texts(seed=3):
    """Invented texts that share passages, among them odd cases."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}é"
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(60):
        t = [word() for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(0, 3)):
            at, a = rng.randrange(len(t)), rng.randrange(40)
            t[at:at] = passage[a:a + rng.randrange(10, 60)]
        texts.append(rng.choice([" ", "  ", "\n", "\t"]).join(t))
    texts += [None, "", "   ", "same " * 300, "a b " * 60, texts[0], texts[1] + " more", "one word"]
    return list(enumerate(texts))


@pytest.mark.parametrize("bucket_runs", [20_000, 3])
def test_equals_brute_force(spark, bucket_runs):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for window in (12, 35):
        got = remove_ranges(docs, repeated_ranges(docs, window, bucket_runs=bucket_runs))
        assert sorted(map(tuple, got.collect())) == brute_force(rows, window)


def test_extra_columns_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "x", 1), (1, text, "x", 1), (2, "short", None, 2), (None, text, "y", 3)],
                                 "doc_id long, text string, id string, key long")
    got = sorted(map(tuple, remove_repeated_windows(docs).collect()), key=str)
    assert got == [(1, 40, 40, ""), (1, 40, 40, ""), (2, 1, 0, "short"), (None, 40, 0, text)]
    assert remove_repeated_windows(docs.limit(0)).count() == 0
