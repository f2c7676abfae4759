"""Repeated passages, by sparse suffix arrays.

Only suffixes at chosen words are kept: in every stretch of ``SPREAD`` starting
places, the one whose next few words have the least hash. Copies of a passage
are chosen alike wherever they stand, so a repeat of ``min_words`` words holds
a kept suffix near its start that goes on for at least ``min_words - SPREAD + 1``
equal words, the core.

Suffixes whose core occurs nowhere else are dropped. The others are sorted by
core and following words, and compared with their neighbours, which share the
most with them; the match is extended to the right. Sorting by core and the
words before, read backwards, extends it to the left.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from phonecredit.llm.window_dedup import merged
from phonecredit.llm.words import find_words, run_codes, slices, whole_runs
from phonecredit.operators.storage import stored

SPREAD = 26
_SAMPLE_WORDS = 6  # words whose hash decides which suffixes are kept


def kept_suffixes(batch: pa.RecordBatch, core: int) -> pa.Table:
    """Kept suffixes with a whole core: id, at (word), key (hash of the core)."""
    words = find_words(batch.column(1))
    n = len(words.codes)
    at = np.empty(0, np.int64)
    keys = run_codes(words.codes, core)
    if n >= SPREAD + _SAMPLE_WORDS - 1:
        views = np.lib.stride_tricks.sliding_window_view(run_codes(words.codes, _SAMPLE_WORDS), SPREAD)
        starts = np.flatnonzero(whole_runs(words, SPREAD + _SAMPLE_WORDS - 1)[:len(views)])
        at = np.unique(starts + views.argmin(axis=1)[starts])
        at = at[whole_runs(words, core)[at]]
    owner = np.searchsorted(words.first, at, "right") - 1
    return pa.table({"id": batch.column(0).take(pa.array(owner)), "at": at - words.first[owner],
                     "key": keys[at].view(np.int64)})


def shared_words(a: bytes, b: bytes) -> int:
    """Leading words that two packed runs of words share."""
    if a == b:
        return len(a.split())
    n = 0
    for x, y in zip(a.split(), b.split()):
        if x != y:
            break
        n += 1
    return n


def _extended(suffixes: DataFrame, side: str, name: str) -> DataFrame:
    """(id, at, name): the most words of ``side`` that a suffix shares with a
    neighbour of the same core. Rows are sorted over many tasks, so a common
    passage is spread out; the first and last row of each task are compared
    with those of the next in a second, small pass."""
    order = ["core", side, "id", "at"]
    rows = suffixes.select(*order).withColumn(name, F.lit(0).cast("long")).withColumn("edge", F.lit(False))

    def scan(mark):
        def run(batches):
            held, first = None, True
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    if held:
                        if held["core"] == row["core"]:
                            n = shared_words(held[side], row[side])
                            held[name], row[name] = max(held[name], n), max(row[name], n)
                        out.append(held | {"edge": mark and first, **({} if mark and first else {side: None})})
                        first = False
                    held = row
                yield pa.RecordBatch.from_pylist(out, batch.schema)
            if held:
                yield pa.RecordBatch.from_pylist([held | {"edge": mark}], batch.schema)
        return run

    scanned = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan(True), rows.schema),
                     "neighbours")
    edges = scanned.where("edge").coalesce(1).sortWithinPartitions(*order).mapInArrow(scan(False), rows.schema)
    return scanned.where("NOT edge").union(edges).select("id", "at", name)


def repeated_passages(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that occur more than once, in one text or several.

    Every word of a repeat of at least ``min_words`` words is covered. Each match
    must reach that length before it is joined with others, so short repeats side
    by side make no passage. Both ends of a match are measured apart: where a core
    goes on to the left as in one place and to the right as in another, together
    for ``min_words`` words, the passage is reported though no single place has
    all of it.
    Result, one row per passage of at least ``min_words`` words: the id,
    first_word (from 0), n_words and copy, which is false for the first
    occurrence (by id and place) and true for later ones, the ones to delete.
    Null, empty and short texts have none. Rows that share an id must be
    copies; their passages count as repeats. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    id_field = docs.schema[0]
    core = min_words - SPREAD + 1

    def keep(batches):
        for batch in batches:
            for part in slices(batch):
                yield from kept_suffixes(part, core).to_batches()

    suffixes = stored(docs.mapInArrow(keep, StructType([id_field, StructField("at", LongType()),
                                                        StructField("key", LongType())])), "suffixes")
    often = stored(suffixes.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "shared-cores")
    # These joins meet tables that grow with the texts. Their files can be far smaller than
    # their rows, so without the hints Spark would broadcast them through the driver.
    wanted = (suffixes.join(often.hint("merge"), "key")
              .groupBy("id").agg(F.collect_list(F.struct("at", (F.col("first") != F.struct("id", "at")).alias("copy")))
                                 .alias("places")))

    def pack(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for i, one, places in zip(part.column("id").to_pylist(), texts, part.column("places").to_pylist()):
                    words = one.split()
                    for place in places:
                        at = place["at"]
                        rows.append((i, at, place["copy"],
                                     blake2b(b" ".join(words[at:at + core]), digest_size=16).digest(),
                                     b" ".join(words[at + core:at + core + SPREAD]),
                                     b" ".join(words[max(0, at - SPREAD):at][::-1])))
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (part.column("id").type, pa.int64(), pa.bool_(),
                                                              pa.binary(), pa.binary(), pa.binary()))],
                    ["id", "at", "copy", "core", "after", "before"])

    packed = stored(docs.join(wanted.hint("merge"), "id").mapInArrow(pack, StructType([
        id_field, StructField("at", LongType()), StructField("copy", BooleanType()), StructField("core", BinaryType()),
        StructField("after", BinaryType()), StructField("before", BinaryType())])), "packed-suffixes")
    spans = (packed.select("id", "at", "copy").distinct()
             .join(_extended(packed, "after", "right").hint("merge"), ["id", "at"])
             .join(_extended(packed, "before", "left").hint("merge"), ["id", "at"])
             .where(F.col("left") + core + F.col("right") >= min_words)
             .groupBy("id", "copy").agg(F.collect_list(F.struct(
                 (F.col("at") - F.col("left")).alias("begin"), (F.col("at") + core + F.col("right")).alias("stop")))
                 .alias("spans")))

    def merge(batches):
        for batch in batches:
            rows = [(i, a, b - a, copy) for i, copy, found in zip(*(batch.column(c).to_pylist() for c in range(3)))
                    for a, b in merged((s["begin"], s["stop"]) for s in found)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.column(0).type, pa.int64(), pa.int64(), pa.bool_()))],
                ["id", "first_word", "n_words", "copy"])

    return spans.mapInArrow(merge, StructType([
        id_field, StructField("first_word", LongType()), StructField("n_words", LongType()),
        StructField("copy", BooleanType())])).withColumnRenamed("id", doc_id)
