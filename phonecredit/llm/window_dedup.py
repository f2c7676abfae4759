"""Exact removal of repeated word windows by super-k-mer partitioning.

A window is a fixed number of consecutive words of one text. Its minimiser is
the run of a few words inside it with the least hash. Neighbouring windows
mostly share their minimiser, so they travel together, as one packed string of
words, to the bucket of that minimiser, and equal windows always meet in the
same bucket. There their words are sorted, and equal neighbours are repeats.

A first pass sends only the minimisers. A minimiser that occurs once in the
corpus cannot belong to a repeated window, so its words never travel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from phonecredit.operators.storage import stored
from phonecredit.llm.words import batches_by_key, find_words, run_codes, slices, whole_runs

# A minimiser found more often than this has its windows counted one by one in
# a distributed aggregation instead of meeting in one bucket. A full bucket of
# 35-word windows takes about 150 MB.
BUCKET_RUNS = 20_000


def super_kmers(batch: pa.RecordBatch, window: int, minimiser: int) -> pa.Table:
    """Runs of consecutive windows that share a minimiser, for one batch of
    (id, text): key, id, first (word index of the first window), windows."""
    words = find_words(batch.column(1))
    n = len(words.codes) - window + 1
    if n <= 0:
        starts = at = np.empty(0, np.int64)
        keys = np.empty(0, np.uint64)
    else:
        hashes = run_codes(words.codes, minimiser)
        views = np.lib.stride_tricks.sliding_window_view(hashes, window - minimiser + 1)
        starts = np.flatnonzero(whole_runs(words, window)[:n])
        at = starts + views.argmin(axis=1)[starts]
        keys = hashes
    new = np.flatnonzero(np.diff(at, prepend=-1))
    first = starts[new]
    owner = np.searchsorted(words.first, first, "right") - 1
    return pa.table({
        "key": keys[at[new]].view(np.int64),
        "id": batch.column(0).take(pa.array(owner)),
        "first": first - words.first[owner],
        "windows": np.diff(new, append=len(at)),
    })


def _long(name: str) -> StructField:
    return StructField(name, LongType(), True)


def _packed(text: bytes, runs: Iterable[dict], window: int) -> Iterator[tuple[int, int, bytes]]:
    tokens = text.split()
    for run in runs:
        yield run["key"], run["first"], b" ".join(tokens[run["first"]:run["first"] + run["windows"] + window - 1])


def _windows_of(packed: bytes, window: int) -> list[bytes]:
    ends = [i for i, byte in enumerate(packed) if byte == 32] + [len(packed)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    return [packed[a:b] for a, b in zip(starts, ends[window - 1:])]


def repeated_in_bucket(packed: list[bytes], window: int) -> dict[bytes, list[tuple[int, int]]]:
    """For each distinct packed string of one bucket, the word ranges covered
    by windows that occur more than once in the bucket."""
    times = Counter(packed)
    if len(times) == 1:
        (only, n), = times.items()
        return {only: [(0, only.count(b" ") + 1)]} if n > 1 else {}
    covered: dict[bytes, list[tuple[int, int]]] = {}
    ordered = sorted((w, j, p) for p in times for j, w in enumerate(_windows_of(p, window)))
    last = len(ordered) - 1
    for i, (w, j, p) in enumerate(ordered):
        if times[p] > 1 or i and ordered[i - 1][0] == w or i < last and ordered[i + 1][0] == w:
            covered.setdefault(p, []).append((j, j + window))
    return {p: merged(ranges) for p, ranges in covered.items()}


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges as sorted ranges that do not touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def repeated_ranges(docs: DataFrame, window: int = 35, minimiser: int = 12,
                    bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """Word ranges covered by repeated windows.

    ``docs`` has two columns, an id and a text. The result has one row per id
    with repeats: id, ranges (array of (begin, stop) word indexes, which may
    overlap).
    """
    id_field = StructField("id", docs.schema[0].dataType, True)
    docs = docs.toDF("id", "text")

    def find_runs(batches):
        for batch in batches:
            for part in slices(batch):
                yield from super_kmers(part, window, minimiser).to_batches()

    runs = stored(docs.mapInArrow(find_runs, StructType([_long("key"), id_field, _long("first"), _long("windows")])),
                  "super-kmers")
    # Stored, so that the join deals both sides anew and Spark can split a hot key.
    often = stored(runs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-minimisers")
    wanted = (runs.join(often, "key").groupBy("id")
              .agg(F.collect_list(F.struct("key", "first", "windows", "n")).alias("runs")))
    found = docs.join(wanted, "id")

    def pack(batches):
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple] = []
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for i, text, asked in zip(part.column("id").to_pylist(), texts, part.column("runs").to_pylist()):
                    crowded = {r["key"] for r in asked if r["n"] > bucket_runs}
                    for key, first, packed in _packed(text, asked, window):
                        if key in crowded:
                            rows += [(None, i, first + j, blake2b(w, digest_size=16).digest())
                                     for j, w in enumerate(_windows_of(packed, window))]
                        else:
                            rows.append((key, i, first, packed))
                columns = list(zip(*rows)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], part.column("id").type),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                    ["key", "id", "first", "words"])

    packed = stored(found.mapInArrow(pack, StructType([_long("key"), id_field, _long("first")]).add("words", "binary")),
                    "packed-windows")

    def count_windows(batches):
        for table in batches_by_key(batches, "key"):
            keys, words = table.column("key").to_numpy(), table.column("words").to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            rows, begins, stops = [], [], []
            firsts = table.column("first").to_pylist()
            for lo, hi in zip(cuts, cuts[1:]):
                repeats = repeated_in_bucket(words[lo:hi], window)
                for row in range(lo, hi):
                    for begin, stop in repeats.get(words[row], ()):
                        rows.append(row)
                        begins.append(firsts[row] + begin)
                        stops.append(firsts[row] + stop)
            yield from pa.table({"id": table.column("id").take(pa.array(rows, pa.int64())),
                                 "begin": pa.array(begins, pa.int64()),
                                 "stop": pa.array(stops, pa.int64())}).to_batches()

    ranges = (packed.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key")
              .mapInArrow(count_windows, StructType([id_field, _long("begin"), _long("stop")])))
    single = packed.where("key IS NULL")
    repeated = single.groupBy("words").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("words")
    crowded = single.join(repeated, "words").select(
        "id", F.col("first").alias("begin"), (F.col("first") + window).alias("stop"))
    return ranges.union(crowded).groupBy("id").agg(F.collect_list(F.struct("begin", "stop")).alias("ranges"))


def remove_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Texts without the words in ``ranges`` (as ``repeated_ranges`` gives them).

    One row per row of ``docs`` (an id and a text): id, n_words, n_removed,
    kept (the remaining words joined by one space; empty for a null text).
    """
    id_field = StructField("id", docs.schema[0].dataType, True)
    joined = docs.toDF("id", "text").join(ranges.toDF("id", "ranges"), "id", "left")

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                n_words, n_removed, kept = [], [], []
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for text, found in zip(texts, part.column("ranges").to_pylist()):
                    tokens = (text or b"").split()
                    n_words.append(len(tokens))
                    for begin, stop in reversed(merged((r["begin"], r["stop"]) for r in found or ())):
                        del tokens[begin:stop]
                    n_removed.append(n_words[-1] - len(tokens))
                    kept.append(b" ".join(tokens))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, StructType([
        id_field, StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("kept", StringType())]))


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose words
    also start anywhere else, in the same text or another.

    Windows are judged on the input, so all copies go, the first included.
    Result: the id under its own name, n_words, n_removed, kept. A null, empty
    or short text has no windows and stays whole. Other columns are ignored.
    Rows that share an id must be copies; all their windows count as repeats.
    A row with a null id keeps its whole text, though its windows count.
    """
    pairs = docs.select(F.col(doc_id), F.col(text))
    return remove_ranges(pairs, repeated_ranges(pairs, window)).withColumnRenamed("id", doc_id)
