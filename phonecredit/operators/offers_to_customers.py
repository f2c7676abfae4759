"""What else a customer could buy: the dearest phones that an income allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import REASON_INCOME
from phonecredit.operators.decisions import is_affordable
from phonecredit.operators.ranking import dense_index, latest_at_or_before
from phonecredit.operators.storage import stored

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def dearest_affordable_price(income: Column) -> Column:
    """The highest whole price that the income rule approves for an income.

    The rule is monotonic in the price, so its limit lies within rounding of
    income * share * months; the prices around that are put to the rule itself.
    Null when even the lowest 32-bit price is too high.
    """
    near = F.floor(F.greatest(F.lit(float(_INT_MIN)), F.least(F.lit(float(_INT_MAX)), income * 0.2 * 12))).cast("long")
    around = F.transform(F.sequence(near - 2, near + 2), lambda p: F.least(F.greatest(p, F.lit(_INT_MIN)), F.lit(_INT_MAX)))
    return F.array_max(F.filter(around, lambda p: is_affordable(p, income))).cast("long")


def affordable_alternatives(decided: DataFrame, catalogue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` dearest affordable phones for every request rejected for income.

    Phones without a brand, model or price are left out; of equally dear ones
    the smaller id comes first. Result: request_id, rank from 1 and the phone's
    columns.

    Catalogue and incomes are put in one order of prices. Each distinct limit
    finds the price at or below it there, and with it the place in the catalogue
    from which the next ``k`` phones follow. So no request meets phones that are
    not in its result, and requests with the same limit share one lookup.
    """
    requests = stored(decided.where(F.col("reason") == REASON_INCOME)
                      .select("request_id", dearest_affordable_price(F.col("income")).alias("limit"))
                      .where("limit IS NOT NULL"), "rejected-for-income")
    phones = catalogue.dropna(subset=["smartphone_brand", "smartphone_model", "smartphone_price"])
    ranked = stored(dense_index(phones.withColumn("_dearness", -F.col("smartphone_price").cast("long")),
                                ["_dearness", "smartphone_id"], name="place"), "phones-by-price")
    prices = ranked.groupBy((-F.col("_dearness")).alias("price")).agg(F.min("place").alias("first"))
    events = prices.select(F.col("price").alias("at"), F.col("price").alias("mark")).unionByName(
        requests.select(F.col("limit").alias("at")).distinct(), allowMissingColumns=True).withColumn("all", F.lit(0))
    found = latest_at_or_before(events, "all", "at", "mark", name="price").where("mark IS NULL AND price IS NOT NULL")
    offered = (found.select(F.col("at").alias("limit"), "price").join(prices, "price")
               .select("limit", F.posexplode(F.sequence("first", F.col("first") + k - 1)).alias("nth", "place"))
               .join(ranked, "place"))
    return requests.join(stored(offered, "offered"), "limit").select(
        "request_id", (F.col("nth") + 1).cast("int").alias("rank"),
        "smartphone_id", "smartphone_brand", "smartphone_model", "smartphone_price")
