"""Repeated runs of lines, found by prefix doubling over line sequences.

Texts are sequences of lines. Every line that occurs more than once is named by
the place of its first occurrence. In each round, runs of 1, 2, 4, ... lines
that occur more than once are named in the same way from the names of their two
halves. The places that share a name at one length are an interval of the
suffix array of all lines whose common prefix has at least that length. A place
whose run is unique has left the array for good, so the rounds get smaller and
end with the longest repeat.

A run whose name is not its own place occurred earlier. The longest such run at
a place is then found by adding ever smaller powers of two, from the names of
the lines that follow. Each place takes part with the length it has reached; a
group of equal runs is also represented by its first occurrence. That suffices:
a place that is ahead of another in its group equals, as far as the other can
still follow, the first occurrence of its own longer run, which stays behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonecredit.operators.fences import computed_once
from phonecredit.operators.storage import stored


def _named(runs: DataFrame, keys: list[str], name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Runs that share their keys with another: id, line, the columns in
    ``keep`` and the first place (id, line) with those keys."""
    first = stored(runs.groupBy(*keys).agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), name)
    return stored(runs.join(first, keys).select("id", "line", *keep, "first"), name)


def _copies(runs: DataFrame, length: Column) -> DataFrame:
    """Runs of ``length`` lines that occurred earlier: id, line, length, first."""
    return runs.where(F.col("first") != F.struct("id", "line")).select("id", "line", length.alias("length"), "first")


def _longest(copies: DataFrame) -> DataFrame:
    """The longest of the copies that begin at each place."""
    return stored(copies.groupBy("id", "line").agg(F.max(F.struct("length", "first")).alias("most"))
                  .select("id", "line", "most.*"), "copies")


def _longest_copies(levels: list[DataFrame]) -> DataFrame:
    """For every copied line, the longest run from there that occurred earlier.

    ``levels[k]`` has the named runs of ``2 ** k`` lines.
    """
    doubled = _longest(reduce(DataFrame.union, (_copies(runs, F.lit(2 ** k)) for k, runs in enumerate(levels))))
    longest = doubled.where(F.col("length") == 2 ** (len(levels) - 1))
    for k in reversed(range(len(levels) - 1)):
        firsts = longest.select("first.id", "first.line", "length", "first").distinct()
        ahead = (longest.union(firsts).withColumnRenamed("first", "half").withColumn("after", F.col("line") + F.col("length"))
                 .join(levels[k].select("id", F.col("line").alias("after"), F.col("first").alias("next")), ["id", "after"]))
        longer = _named(stored(ahead, "ahead"), ["half", "length", "next"], "longer-runs", ("length",))
        longest = (_longest(longest.union(_copies(longer, F.col("length") + 2 ** k)))
                   .union(doubled.where(F.col("length") == 2 ** k)))
    return longest


def repeated_line_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All maximal runs of lines that are copies of earlier ones.

    "Earlier" goes by id, then by line. A run occurred earlier as a whole, and
    would not have with one more line before or after it. Runs of one text may
    overlap, but none contains another. Result: the id, first_line (from 0),
    n_lines and n_chars (without line ends). Short lines that recur by chance
    are runs too. Null texts and rows with a null id have no runs. Rows that
    share an id must be copies and count as one.
    """
    lines = (docs.where(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
             .select("id", "line", F.length("words").alias("chars"), F.xxhash64("words").alias("a"),
                     F.xxhash64("words", F.lit(1)).alias("b")).distinct())
    runs = _named(stored(lines, "lines"), ["a", "b"], "repeated-lines", ("chars",))
    levels = [runs]
    while not runs.isEmpty():
        length = 2 ** (len(levels) - 1)
        after = Window.partitionBy("id").orderBy("line").rangeBetween(length, length)
        longer = runs.withColumn("next", F.first("first").over(after)).where("next IS NOT NULL")
        runs = _named(longer.withColumnRenamed("first", "half"), ["half", "next"], "repeated-runs")
        levels.append(runs)
    copied = _longest_copies(levels[:-1] or levels).select("id", "line", (F.col("line") + F.col("length")).alias("stop"))
    # All lines of a run are copied lines, so their running total measures it.
    order = Window.partitionBy("id").orderBy("line")
    placed = stored(copied.join(levels[0].select("id", "line", "chars"), ["id", "line"])
                    .withColumn("total", F.sum("chars").over(order))
                    .withColumn("reached", F.lag("stop", 1, 0).over(order)), "copied-lines")
    ends = placed.select("id", (F.col("line") + 1).alias("stop"), F.col("total").alias("end_total"))
    return (placed.where("stop > reached").join(ends, ["id", "stop"])
            .select(F.col("id").alias(doc_id), F.col("line").alias("first_line"), (F.col("stop") - F.col("line")).alias("n_lines"),
                    (F.col("end_total") - F.col("total") + F.col("chars")).alias("n_chars")))


def remove_line_runs(docs: DataFrame, runs: DataFrame, min_lines: int = 4, min_chars: int = 30,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines of the larger ``runs``, in the same columns.

    ``runs`` are those of ``repeated_line_runs``. A run is deleted if it has at
    least ``min_chars`` characters in total or at least ``min_lines`` lines;
    smaller ones may recur by chance and stay. A text that loses all its lines
    is dropped; every other row stays.
    """
    columns = docs.columns
    large = (F.col("n_chars") >= min_chars) | (F.col("n_lines") >= min_lines)
    cuts = runs.where(large).groupBy(F.col(doc_id).alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("_cuts"))
    packed = docs.select(F.struct(*columns).alias("_row"), F.split(text, "\n").alias("_lines"))
    cut = packed.join(cuts, F.col(f"_row.{doc_id}") == F.col("_id"), "left")
    untouched = cut.where("_cuts IS NULL").select("_row.*")
    # What stays is the lines between runs, before the first and after the last
    # one. Where runs overlap, there are none between them.
    ends = F.concat(F.col("_cuts"), F.array(F.struct(F.size("_lines").alias("first_line"), F.lit(0).alias("n_lines"))))
    held = computed_once(cut.where("_cuts IS NOT NULL").withColumn("_ends", ends))
    begin = lambda i: F.when(i == 0, 0).otherwise(
        F.get("_ends", i - 1)["first_line"] + F.get("_ends", i - 1)["n_lines"])
    kept = F.flatten(F.transform("_ends", lambda end, i: F.slice(
        "_lines", begin(i) + 1, F.greatest(end["first_line"] - begin(i), F.lit(0)))))
    touched = (held.withColumn("_kept", kept).where(F.size("_kept") > 0)
               .select(*(F.array_join("_kept", "\n").alias(c) if c == text else F.col("_row")[c].alias(c)
                         for c in columns)))
    return untouched.union(touched)
