"""Catalogue operators: offers -> brand and model -> priced, numbered catalogue.

Brand is the title text before its first U+0020 space and model the rest;
titles are not trimmed or case-folded, so title variants form separate models.
A price counts when its text is a plain decimal number; the catalogue price is
the unweighted mean of counted prices, truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonecredit.constants import INCOME_SHARE, INSTALMENT_MONTHS
from phonecredit.functions.text import (brand_of, counted_price, model_of,
                                        normalize_title, truncated_int)
from phonecredit.operators.joins import broadcast_if_bounded
from phonecredit.operators.ranking import dense_index

CATALOGUE_COLUMNS = ["smartphone_id", "smartphone_brand", "smartphone_model", "smartphone_price"]


def split_brand_model(offers: DataFrame) -> DataFrame:
    """One row per offer: title, brand, model and the price text."""
    return offers.select("title", brand_of("title").alias("brand"),
                         model_of("title").alias("model"), "price")


def with_model_and_price(offers: DataFrame) -> DataFrame:
    """Offers with brand, model and the counted price as ``value`` (double)."""
    return offers.withColumns({
        "brand": brand_of("title"),
        "model": model_of("title"),
        "value": counted_price("price"),
    })


def model_means(offers: DataFrame) -> DataFrame:
    """Per (brand, model): offers, priced and the untruncated mean price."""
    return (with_model_and_price(offers)
            .groupBy("brand", "model")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count("value").alias("priced"),
                 F.avg("value").alias("mean")))


def avg_price_by_model(offers: DataFrame) -> DataFrame:
    """Mean counted price per (brand, model), truncated to a 32-bit integer."""
    return model_means(offers).select(
        "brand", "model", "offers", "priced", truncated_int(F.col("mean")).alias("price"))


def build_catalogue(offers: DataFrame) -> DataFrame:
    """The catalogue: one row per (brand, model), dense ids from 0 in
    (brand, model) code-point order with nulls first."""
    priced = avg_price_by_model(offers).select(
        F.col("brand").alias("smartphone_brand"),
        F.col("model").alias("smartphone_model"),
        F.col("price").alias("smartphone_price"))
    numbered = dense_index(priced, ["smartphone_brand", "smartphone_model"], name="smartphone_id")
    return numbered.select(*CATALOGUE_COLUMNS)


def price_spread_by_model(offers: DataFrame) -> DataFrame:
    """Per model: offers, distinct sellers and min, max and mean counted price."""
    return (with_model_and_price(offers)
            .groupBy("brand", "model")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct("seller").alias("sellers"),
                 F.min("value").alias("min_price"),
                 F.max("value").alias("max_price"),
                 F.avg("value").alias("mean_price")))


def seller_summary(offers: DataFrame) -> DataFrame:
    """Per non-null seller: offers, distinct models and mean counted price."""
    return (with_model_and_price(offers)
            .where(F.col("seller").isNotNull())
            .groupBy("seller")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct(F.struct("brand", "model")).alias("models"),
                 F.avg("value").alias("mean_price")))


def offers_per_brand(offers: DataFrame) -> DataFrame:
    """Per brand: offers, distinct models and the brand's share of all offers."""
    total = offers.count()
    return (with_model_and_price(offers)
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct(F.struct("model")).alias("models"))
            .withColumn("share", F.col("offers") / F.lit(float(total) if total else None)))


def _pair_match(left: DataFrame, right: DataFrame, lb: str, lm: str, rb: str, rm: str):
    return left[lb].eqNullSafe(right[rb]) & left[lm].eqNullSafe(right[rm])


def catalogue_changes(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh build against the stored catalogue: added, removed, repriced, same."""
    fresh = avg_price_by_model(offers).select(
        F.col("brand").alias("f_brand"), F.col("model").alias("f_model"),
        F.col("price").alias("fresh_price"), F.lit(True).alias("f_present"))
    old = stored.select(
        F.col("smartphone_brand").alias("s_brand"), F.col("smartphone_model").alias("s_model"),
        F.col("smartphone_id").alias("stored_id"), F.col("smartphone_price").alias("stored_price"),
        F.lit(True).alias("s_present"))
    joined = fresh.join(old, _pair_match(fresh, old, "f_brand", "f_model", "s_brand", "s_model"), "full")
    both = F.col("f_present").isNotNull() & F.col("s_present").isNotNull()
    change = (F.when(F.col("s_present").isNull(), F.lit("added"))
               .when(F.col("f_present").isNull(), F.lit("removed"))
               .when(both & ~F.col("stored_price").eqNullSafe(F.col("fresh_price")), F.lit("repriced"))
               .otherwise(F.lit("same")))
    fresh_side = F.col("f_present").isNotNull()
    return joined.select(
        F.when(fresh_side, F.col("f_brand")).otherwise(F.col("s_brand")).alias("brand"),
        F.when(fresh_side, F.col("f_model")).otherwise(F.col("s_model")).alias("model"),
        change.alias("change"), "stored_id", "stored_price", "fresh_price")


def upsert_catalogue(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows keep their ids and take fresh prices; new models are
    appended with ids after the largest stored id, in (brand, model) order."""
    fresh = avg_price_by_model(offers).select(
        F.col("brand").alias("f_brand"), F.col("model").alias("f_model"),
        F.col("price").alias("f_price"), F.lit(True).alias("f_present"))
    fresh_lookup = broadcast_if_bounded(fresh)
    cond = _pair_match(stored, fresh_lookup, "smartphone_brand", "smartphone_model", "f_brand", "f_model")
    kept = stored.join(fresh_lookup, cond, "left").select(
        "smartphone_id", "smartphone_brand", "smartphone_model",
        F.when(F.col("f_present").isNotNull(), F.col("f_price"))
         .otherwise(F.col("smartphone_price")).alias("smartphone_price"))
    added = fresh.join(stored, _pair_match(fresh, stored, "f_brand", "f_model",
                                           "smartphone_brand", "smartphone_model"), "left_anti")
    top = stored.agg(F.max("smartphone_id")).first()[0]
    start = (top if top is not None else -1) + 1
    numbered = dense_index(added, ["f_brand", "f_model"], name="smartphone_id", start=start)
    new_rows = numbered.select("smartphone_id", F.col("f_brand").alias("smartphone_brand"),
                               F.col("f_model").alias("smartphone_model"),
                               F.col("f_price").alias("smartphone_price"))
    return kept.unionByName(new_rows)


def merge_title_variants(offers: DataFrame) -> DataFrame:
    """Titles equal after white-space folding and lower-casing, with two or
    more raw variants: variants, offers and the most common raw title."""
    per_title = (offers.where(F.col("title").isNotNull())
                 .groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("norm", normalize_title("title"))
                 .where(F.col("norm") != ""))
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("title").alias("t")))
    return (per_title.groupBy("norm")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("offers"),
                 best.alias("best"))
            .where(F.col("variants") >= 2)
            .select("norm", "variants", F.col("offers").cast("long").alias("offers"),
                    F.col("best.t").alias("canonical")))


def catalogue_price_drift(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored price against the mean counted price of current offers."""
    means = model_means(offers).where(F.col("mean").isNotNull()).select(
        F.col("brand").alias("f_brand"), F.col("model").alias("f_model"),
        F.col("mean").alias("fresh_mean"))
    usable = stored.where(F.col("smartphone_price").isNotNull() & (F.col("smartphone_price") != 0))
    cond = _pair_match(usable, means, "smartphone_brand", "smartphone_model", "f_brand", "f_model")
    return usable.join(means, cond, "inner").select(
        "smartphone_id", F.col("smartphone_price").alias("stored_price"), "fresh_mean",
        ((F.col("fresh_mean") - F.col("smartphone_price")) / F.col("smartphone_price")).alias("drift"))


def income_threshold_by_model(catalogue: DataFrame, months: int = INSTALMENT_MONTHS,
                              share: float = INCOME_SHARE) -> DataFrame:
    """Monthly instalment and the income above which a request is affordable."""
    monthly = F.col("smartphone_price").cast("double") / F.lit(float(months))
    return (catalogue.where(F.col("smartphone_price").isNotNull())
            .select("smartphone_id", "smartphone_brand", "smartphone_model",
                    monthly.alias("monthly"), (monthly / F.lit(float(share))).alias("threshold")))


def offer_file_quality(offers: DataFrame) -> DataFrame:
    """Per harvested CSV file: rows, null and one-word titles, uncounted
    prices and distinct titles."""
    title = F.col("title")
    return (offers.groupBy("harvest_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(title.isNull()).alias("null_titles"),
                 F.count_if(title.isNotNull() & (F.instr(title, " ") == 0)).alias("one_word_titles"),
                 F.count_if(counted_price("price").isNull()).alias("uncounted_prices"),
                 F.count_distinct(title).alias("distinct_titles")))


def price_index_by_seller(offers: DataFrame) -> DataFrame:
    """Per seller: mean of price / model mean over its counted offers."""
    rows = with_model_and_price(offers)
    means = (rows.groupBy("brand", "model").agg(F.avg("value").alias("model_mean"))
             .where(F.col("model_mean").isNotNull() & (F.col("model_mean") != 0))
             .withColumnsRenamed({"brand": "m_brand", "model": "m_model"}))
    means = broadcast_if_bounded(means)
    usable = rows.where(F.col("value").isNotNull() & F.col("seller").isNotNull())
    cond = _pair_match(usable, means, "brand", "model", "m_brand", "m_model")
    return (usable.join(means, cond, "inner")
            .groupBy("seller")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.avg(F.col("value") / F.col("model_mean")).alias("price_index")))


def approx_price_quantiles_by_brand(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of counted prices per brand (rank error <= n/accuracy)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (with_model_and_price(offers)
            .where(F.col("value").isNotNull())
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
            .select("brand", "prices", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


HARVEST_FILE_REGEX = r"\Aoutput_([0-9]{1,10})\.csv\z"


def price_history(offers: DataFrame) -> DataFrame:
    """Validity periods of each model's price over all harvests.

    A harvest is the rows of all files stamped with one Unix time
    (``output_<seconds>.csv``); other files are ignored. Each harvest prices the
    models it has counted offers for, as ``avg_price_by_model`` does, and a price
    stands until a harvest gives another one. Result: brand, model, valid_from,
    valid_to (start of the next period, null for the last), price and harvests
    (how many gave that price). Offers are reduced to one row per model and
    harvest first, so windows see no more rows of a model than there are harvests.
    """
    stamp = F.regexp_extract("harvest_file", HARVEST_FILE_REGEX, 1)
    stamped = offers.where(F.col("harvest_file").rlike(HARVEST_FILE_REGEX)).withColumn("at", stamp.cast("long"))
    priced = (with_model_and_price(stamped).groupBy("brand", "model", "at")
              .agg(truncated_int(F.avg("value")).alias("price")).where("price IS NOT NULL"))
    in_time = Window.partitionBy("brand", "model").orderBy("at")
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(in_time))
    periods = (priced.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_time))
               .groupBy("brand", "model", "period")
               .agg(F.min("at").alias("start"), F.first("price").alias("price"), F.count(F.lit(1)).alias("harvests")))
    following = F.lead("start").over(Window.partitionBy("brand", "model").orderBy("start"))
    return periods.select("brand", "model", F.timestamp_seconds("start").alias("valid_from"),
                          F.timestamp_seconds(following).alias("valid_to"), "price", "harvests")
