"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonecredit.operators.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) edges -> (id, component), one row per node that has an edge.

    ``component`` is the least id that can be reached. Edges with a null end
    are ignored; repeated edges, loops and either direction are fine.

    Every node is first replaced by the least one next to it. Dense groups lose
    nearly all their edges by that, so only few are left for the rounds of
    ``_settled``, however many links their nodes had.
    """
    known = stored(edges.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    least = stored(known.select(F.explode(F.array(F.struct(F.col("a").alias("id"), "a"), F.struct(F.col("b").alias("id"), "a")))
                                .alias("one")).groupBy("one.id").agg(F.min("one.a").alias("first")), "least-neighbours")
    one = stored(known.join(least.toDF("a", "first_a"), "a").select("first_a", "b"), "half-replaced")
    few = stored(one.join(least.toDF("b", "first_b"), "b").where("first_a <> first_b").select("first_a", "first_b").distinct(),
                 "few-edges")
    if few.isEmpty():
        return least.withColumnRenamed("first", "component")
    settled = stored(_settled(few), "settled")
    return (least.join(settled.toDF("first", "component"), "first", "left")
            .select("id", F.coalesce("component", "first").alias("component")))


def _settled(edges: DataFrame) -> DataFrame:
    """``connected_components`` for edges between different nodes, without nulls.

    A node's label is the id of some node it can reach, at first the least one
    next to it. In each round every node takes the least label among its
    neighbours and passes it on to the node its own label names, and then takes
    the label of the node its label names. So whole groups join at once, and
    even badly numbered chains settle in a number of rounds that grows with the
    logarithm of their length. Rounds end when no label changes. What is joined
    is stored first: joins then shuffle both sides on the join key itself, and
    Spark can split the rows of a busy node or of the largest component.
    """
    known = edges.toDF("a", "b")
    pairs = stored(known.union(known.select("b", "a")).distinct(), "both-ways")
    labels = stored(pairs.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = (pairs.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        stepped = stored(labels.join(near, "id").select("id", F.col("label").alias("old"), "near",
                                                        F.least("label", "near").alias("label")), "stepped-labels")
        passed_on = stepped.groupBy(F.col("old").alias("id")).agg(F.min("near").alias("label"))
        beyond = stored(stepped.select("id", "label").union(passed_on).groupBy(F.col("id").alias("label"))
                        .agg(F.min("label").alias("beyond")), "next-labels")
        labels = stored(stepped.join(beyond, "label").select("id", "old", F.least("label", "beyond").alias("label")),
                        "labels")
        if labels.where("label < old").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        labels = labels.drop("old")
