"""Title matching by perturbation round trip and price imputation by held-out
accuracy."""

import statistics

from pyspark.sql import functions as F

from phonecredit.functions.text import normalize_title
from phonecredit.operators.catalogue import avg_price_by_model
from phonecredit.operators.matching import impute_prices, match_titles
from phonecredit.sources.tables import table_path


def test_perturbed_titles_find_their_model(spark, small_base):
    catalogue = spark.read.parquet(table_path(small_base, "smartphones")).where(
        F.col("smartphone_brand").isNotNull() & (F.col("smartphone_brand") != "")
        & F.col("smartphone_model").rlike("[0-9]+/[0-9]+GB"))
    original = F.concat_ws(" ", "smartphone_brand", "smartphone_model")
    variants = [
        F.lower(original),
        F.regexp_replace(original, " ", "  "),
        F.regexp_replace(original, " ", "\u00a0"),
        F.concat(original, F.lit(" ")),
        F.concat(original, F.lit(' 6.7" экран, NFC')),
    ]
    offers = catalogue.select(original.alias("orig"), F.explode(F.array(*variants)).alias("title")) \
        .withColumn("price", F.lit("1"))
    matched = match_titles(offers, catalogue)
    back = matched.join(offers.select("title", "orig").distinct(), "title") \
        .withColumn("got", F.concat_ws(" ", "smartphone_brand", "smartphone_model"))
    rows = back.select(normalize_title("orig").alias("want"), normalize_title("got").alias("got"),
                       "match").collect()
    assert rows and all(r.want == r.got and r.match in ("exact", "suffix") for r in rows)


def test_brand_only_and_unknown_titles_stay_unmatched(spark):
    catalogue = spark.createDataFrame([(1, "Kovix", "Flux 21 3/64GB Белый", 100)],
                                      "smartphone_id long, smartphone_brand string, "
                                      "smartphone_model string, smartphone_price int")
    offers = spark.createDataFrame([("Kovix",), ("Kovix Flux 21 3/64GB Синий",), ("Kovix Flux 21 8/256GB Синий",),
                                    ("Other Phone 1/8GB X",)], "title string").withColumn("price", F.lit("1"))
    got = {r.title: (r.smartphone_id, r.match) for r in match_titles(offers, catalogue).collect()}
    assert got == {"Kovix": (None, None), "Kovix Flux 21 3/64GB Синий": (1, "config"),
                   "Kovix Flux 21 8/256GB Синий": (1, "series"), "Other Phone 1/8GB X": (None, None)}


def test_imputation_beats_global_mean_on_held_out_models(spark, odd_base):
    offers = spark.read.parquet(table_path(odd_base, "offers"))
    priced = avg_price_by_model(offers).where(F.col("price").isNotNull() & F.col("brand").isNotNull()) \
        .select("brand", "model", "price")
    held = F.abs(F.hash("brand", "model")) % 5 == 0
    train, test = priced.where(~held), priced.where(held)
    estimates = impute_prices(train, test.select("brand", "model", F.col("price").alias("truth")))
    rows = estimates.where(F.col("estimated_price").isNotNull()).collect()
    assert len(rows) >= 0.9 * test.count()
    mean = train.agg(F.avg("price")).first()[0]
    model_err = statistics.median(abs(r.estimated_price - r.truth) / r.truth for r in rows)
    base_err = statistics.median(abs(mean - r.truth) / r.truth for r in rows)
    assert model_err < 0.5 * base_err
