import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from phonecredit.llm.line_dedup import remove_line_runs, repeated_line_runs
from phonecredit.llm.mixing import mix_sources, source_targets
from phonecredit.llm.quality import PRIOR, SLOTS, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def filled(sizes, weights, most, share):
    """Water-filling by repetition."""
    total, held = share * sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in held)
        weight = sum(w for i, w in enumerate(weights) if i not in held)
        targets = [most * s if i in held else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(targets) if i not in held and t > most * sizes[i] * (1 + 1e-12)}
        if not above:
            return targets
        held |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_filling(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 10, 500, 4000]) for _ in range(9)]
    rows = [(f"s{i}" if i < 8 else None, s) for i, s in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long"), (5, 2, 1), 3).collect()
    want = filled(sizes, [(5, 2, 1)[i % 3] for i in range(9)], 3, 1)
    assert [r.target for r in sorted(got, key=lambda r: r.source or "z")] == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), i) for i in range(4000)]
    rows += [(5000, None, "a", 1), (5001, "", "d", 1), (5002, "é\x0b x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(found) == sorted(again) if None not in [r.source for r in found] else set(found) == set(again)
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    taken, targets = Counter(), {}
    for r in found:
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert len(found) == len(rows) and targets["d"] == 0
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert mix_sources(docs.limit(0)).count() == 0


def statistics(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def slots_of(words):
    """Hash slots of single words and of pairs, as Spark's xxhash64 gives them."""
    signed = lambda n: n - 2**64 if n >= 2**63 else n
    one = lambda word, seed: xxhash.xxh64_intdigest(word.encode(), seed)
    return ([signed(one(w, 42)) % SLOTS for w in words]
            + [signed(one(b, one(a, 42))) % SLOTS for a, b in zip(words, words[1:])])


def test_quality_score_equals_plain_version(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["be", "not", "to", "ß", "verylongword" * 3 + str(rng.randrange(9))])
                      for _ in range(rng.randrange(0, 90))) for _ in range(40)]
    slots = [slots_of(t.split()) for t in texts]
    good, every = Counter(s for found in slots[:15] for s in found), Counter(s for found in slots for s in found)
    share = lambda s: (every[s] + 1) / (every.total() + SLOTS)
    log_ratio = lambda s: math.log((good[s] + PRIOR * share(s)) / (good.total() + PRIOR) / share(s))
    want = [sum(map(log_ratio, found)) / max(1, len(found)) for found in slots]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    middle = sorted(want)[20]
    got = quality_rules(docs, spark.range(15).toDF("doc_id"), threshold=middle - 1e-9).collect()
    for r in got:
        assert r.score == pytest.approx(want[r.doc_id], abs=1e-9)
        assert r.kept == (not r.base_failed and want[r.doc_id] >= middle - 1e-9)


def test_quality_statistics_and_verdict(spark):
    rng = random.Random(6)
    syllables = ["ka", "to", "mi", "ré", "su"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    good = [" ".join(word() for _ in range(120)) for _ in range(80)]
    junk = [" ".join(word() + rng.choice(["***", "$$$", "%%%"]) for _ in range(120)) for _ in range(20)]
    odd = [None, "", " \n ", "one", "a b", "a b c", "a a a a a", "x y z\nx y z\n\nx y z", "a|b <c>\x0b&", "u v w " * 50,
           "\n".join([" ".join(good[0].split()[:9])] * 8)]
    rows = [(i, t, "w") for i, t in enumerate(good + junk + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)
    trusted = spark.range(0, 60).select(F.col("id").alias("doc_id"))
    found = {r.doc_id: r for r in quality_rules(docs, trusted).collect()}
    for i, text, _ in rows:
        assert tuple(found[i])[1:7] == statistics(text), text
    assert all(found[i].kept for i in range(80)) and not any(found[i].kept for i in range(80, len(rows)))
    assert quality_rules(docs.limit(0), trusted).count() == 0


def copied_runs(rows):
    """(id, first line, lines, characters) of all maximal runs that occurred
    earlier, by looking back from each line."""
    texts = {i: t.split("\n") for i, t in rows if t is not None and i is not None}
    seen, runs = set(), set()
    for i in sorted(texts):
        lines, reached = texts[i], 0
        for at in range(len(lines)):
            stop = at
            while stop < len(lines) and tuple(lines[at:stop + 1]) in seen:
                stop += 1
            if stop > max(at, reached):
                runs.add((i, at, stop - at, sum(map(len, lines[at:stop]))))
                reached = stop
            seen |= {tuple(lines[at:end]) for end in range(at + 1, len(lines) + 1)}
    return runs


@pytest.mark.parametrize("seed", [8, 9])
def test_line_runs_equal_looking_back(spark, seed):
    rng = random.Random(seed)
    short, long = [f"s{i}" for i in range(12)], [f"a line of more than thirty characters {i}" for i in range(40)]
    block = [rng.choice(short) for _ in range(9)]
    rows = []
    for i in range(40):
        lines = [rng.choice(short if rng.random() < 0.8 else long) for _ in range(rng.randrange(1, 20))]
        if i % 3 == 0:
            lines[2:2] = block[i % 4:]
        rows.append((i * 7 % 41, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, rows[0][1]), (103, "\n".join(["s1"] * 21)), (None, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string").repartition(3)
    want = copied_runs(rows)
    runs = repeated_line_runs(docs)
    found = [tuple(r) for r in runs.collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 50
    gone = {(i, at + j) for i, at, n, chars in want if n >= 4 or chars >= 30 for j in range(n)}
    left = {r.doc_id: r.text for r in remove_line_runs(docs, runs).collect()}
    for i, text in rows:
        kept = [x for at, x in enumerate((text or "").split("\n")) if (i, at) not in gone]
        assert (left[i] == (text if text is None else "\n".join(kept))) if kept else i not in left
    assert repeated_line_runs(docs.limit(0)).count() == 0


def test_short_lines_are_measured_together(spark):
    lines = ["x" * 29, "y" * 29, "z" * 29]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines, "end"])), (3, "other\n" + lines[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = repeated_line_runs(docs)
    assert sorted(map(tuple, runs.collect())) == [(2, 1, 3, 87), (3, 1, 1, 29)]
    left = {r.doc_id: r.text for r in remove_line_runs(docs, runs).collect()}
    assert left == {1: rows[0][1], 2: "new\nend", 3: rows[2][1]}


def test_repeated_rows_are_one_text(spark):
    docs = spark.createDataFrame([(1, "a line of more than thirty characters")] * 2, "doc_id long, text string")
    assert repeated_line_runs(docs).count() == 0
