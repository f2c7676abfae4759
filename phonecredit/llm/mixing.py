"""Mix text sources towards target weights.

Every source has a weight and a largest number of times it may be repeated.
Words are shared out by weight; a source whose share exceeds its limit is held
at the limit, and the excess goes to the others by weight until none is above
(water-filling). A source's target is then met by whole repetitions of all its
documents plus a seeded sample for the fraction that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonecredit.operators.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Parts into which each source's documents are hashed to find where the sample
# ends; only the part at the end is put in order.
_PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float, share: float = 1.0) -> DataFrame:
    """(source, source_size) -> the same with target, in words.

    Sources in code-point order, null last, take the weights in turn. The
    targets sum to ``share`` of all sizes unless every source is at its limit.
    The windows run over one row per source.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1).cast("double")
    rows = sources.withColumn("weight", weight).withColumn("most", most_repeats * F.col("source_size"))
    # Sources reach their limits in this order as the level of words per
    # weight rises; ``level`` is the level if all before are held at theirs.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    final = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("source", "source_size",
                       F.coalesce(F.least("most", final * F.col("weight")), F.col("most")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, share: float = 1.0,
                seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Result, one row per input row: the id, size (words), source, source_size,
    target (of the source), copies (times taken) and taken (copies * size). A
    null source is a source of its own; a null or empty text has size 0. The
    sample depends on ids, sizes and ``seed`` only, so reruns agree; rows that
    share an id should be copies. Other columns are ignored.
    """
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), place.alias("place"))
                  .withColumn("part", F.pmod("place", F.lit(_PARTS))), "sizes")
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             weights, most_repeats, share)
    targets = stored(targets.withColumn("whole", F.floor(
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))), "targets")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    open_size = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(
        F.sum("part_size").over(earlier), F.lit(0))
    quotas = stored(parts.join(targets.withColumnRenamed("source", "owner"), F.col("source").eqNullSafe(F.col("owner")))
                    .select(F.col("owner"), F.col("part").alias("owner_part"), "part_size", "source_size", "target",
                            "whole", open_size.alias("open_size")), "quotas")
    placed = rows.join(quotas, F.col("source").eqNullSafe(F.col("owner")) & (F.col("part") == F.col("owner_part")))
    inside = F.col("open_size") >= F.col("part_size")
    last = ~inside & (F.col("open_size") > 0)
    # In the part where the sample ends, take documents in order up to the end.
    order = Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken = placed.where(last).withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0))) \
        .withColumn("extra", (F.col("before") + F.col("size") / 2 <= F.col("open_size")).cast("long")).drop("before")
    rest = placed.where(~last).withColumn("extra", inside.cast("long"))
    copies = F.col("whole") + F.col("extra")
    return rest.unionByName(taken).select(
        F.col("id").alias(doc_id), "size", F.col("source").alias(source), "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"))
