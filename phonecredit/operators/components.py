"""Connected components of the phone / national-id graph.

Each valid request links its phone (ctn) to its national id (iin); phones that
share an id, directly or through other phones, belong to one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonecredit.operators.graph import connected_components
from phonecredit.operators.storage import stored


def phone_components(edges: DataFrame) -> DataFrame:
    """(ctn, iin) edges -> (ctn, component, phones, iins).

    component is the least ctn (code-point order) of the phone's component;
    phones and iins count the distinct phones and ids in it. Each phone is
    linked to the least phone of each of its ids, so the graph has no more
    edges than there are distinct (phone, id) pairs. Aggregated sides are
    stored before they are joined, which lets Spark split the rows of a busy
    id or of the largest component.
    """
    pairs = stored(edges.select("ctn", "iin").where("ctn IS NOT NULL AND iin IS NOT NULL").distinct(), "phone-ids")
    least = stored(pairs.groupBy("iin").agg(F.min("ctn").alias("least")), "least-phones")
    components = connected_components(pairs.join(least, "iin").select("ctn", "least")).withColumnRenamed("id", "ctn")
    phones = components.groupBy("component").agg(F.count(F.lit(1)).alias("phones"))
    # An id belongs to the component of its least phone.
    iins = (least.join(components, least["least"] == components["ctn"])
            .groupBy("component").agg(F.count(F.lit(1)).alias("iins")))
    sizes = stored(phones.join(iins, "component"), "component-sizes")
    return components.join(sizes, "component").select("ctn", "component", "phones", "iins")


def linked_to_blacklist(components: DataFrame, listed_phones: DataFrame) -> DataFrame:
    """Phones not listed themselves whose component holds a listed phone.

    ``listed_phones`` has one column, phone. Output: ctn, component,
    listed_phones (distinct listed phones in the component).
    """
    listed = listed_phones.select(F.col("phone").alias("ctn")).distinct() \
        .withColumn("_listed", F.lit(True))
    marked = components.join(listed, "ctn", "left") \
        .withColumn("_listed", F.coalesce("_listed", F.lit(False)))
    per_component = marked.groupBy("component").agg(F.count_if("_listed").alias("listed_phones"))
    return (marked.where(~F.col("_listed")).join(per_component, "component")
            .where(F.col("listed_phones") > 0)
            .select("ctn", "component", "listed_phones"))
