"""Catalogue jobs and offer reports over the offers and smartphones tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonecredit.operators import catalogue as ops
from phonecredit.operators.matching import impute_prices, match_titles, models_without_price
from phonecredit.session import work_dir
from phonecredit.sources.csv_io import read_text_csv, write_csv
from phonecredit.sources.jdbc import EMBEDDED_DERBY_DRIVER, embedded_url, overwrite_table
from phonecredit.sources.tables import read_table

OFFER_COLUMNS = ["title", "price", "seller", "ram", "memory"]


def _offers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "offers")


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "smartphones")


def split_brand_model(spark: SparkSession, base: str) -> DataFrame:
    """Every offer with the brand and model its title gives."""
    return ops.split_brand_model(_offers(spark, base))


def avg_price_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Mean counted price per brand and model, truncated to an integer."""
    return ops.avg_price_by_model(_offers(spark, base))


def price_spread_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per model: offers, sellers and lowest, highest and mean counted price."""
    return ops.price_spread_by_model(_offers(spark, base))


def seller_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: offers, distinct models and mean counted price."""
    return ops.seller_summary(_offers(spark, base))


def offers_per_brand(spark: SparkSession, base: str) -> DataFrame:
    """Per brand: offers, models and share of all offers."""
    return ops.offers_per_brand(_offers(spark, base))


def catalogue_changes(spark: SparkSession, base: str) -> DataFrame:
    """A fresh build against the stored catalogue: added, removed, repriced or same."""
    return ops.catalogue_changes(_offers(spark, base), _stored(spark, base))


def merge_title_variants(spark: SparkSession, base: str) -> DataFrame:
    """Titles that differ only in case or white space, grouped, with the most common one."""
    return ops.merge_title_variants(_offers(spark, base))


def catalogue_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each stored price is from the mean price of current offers."""
    return ops.catalogue_price_drift(_offers(spark, base), _stored(spark, base))


def income_threshold_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue model: the monthly instalment and the income needed for approval."""
    return ops.income_threshold_by_model(_stored(spark, base))


def offer_file_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per harvested CSV file: rows and unusable titles and prices."""
    return ops.offer_file_quality(_offers(spark, base))


def price_index_by_seller(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: mean ratio of its prices to the mean price of the same model."""
    return ops.price_index_by_seller(_offers(spark, base))


def approx_price_quantiles_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of counted prices per brand."""
    return ops.approx_price_quantiles_by_brand(_offers(spark, base))


def write_catalogue(catalogue: DataFrame, parquet_dir: str, jdbc_url: str, jdbc_table: str,
                    jdbc_driver: str | None = None) -> DataFrame:
    """Overwrite the catalogue Parquet folder, then load the database table from
    the written files, so both sinks hold the same ids. Returns the written rows."""
    catalogue.write.mode("overwrite").parquet(parquet_dir)
    written = catalogue.sparkSession.read.parquet(parquet_dir)
    overwrite_table(written, jdbc_url, jdbc_table, jdbc_driver)
    return written


def embedded_sink(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """A fresh work folder plus the URL and driver of a new in-process Derby
    database, for runs that demonstrate a job's database sink."""
    out = work_dir(spark, name)
    return out, embedded_url(f"{name}_{uuid.uuid4().hex[:8]}"), EMBEDDED_DERBY_DRIVER


def build_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Build the catalogue from offers and write it to Parquet and a database
    table (an embedded one here); returns the rows written."""
    out, url, driver = embedded_sink(spark, "build_catalogue")
    return write_catalogue(ops.build_catalogue(_offers(spark, base)), f"{out}/smartphones",
                           url, "SMARTPHONES", driver)


def upsert_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Merge a fresh build into the stored catalogue and replace both sinks."""
    out, url, driver = embedded_sink(spark, "upsert_catalogue")
    merged = ops.upsert_catalogue(_offers(spark, base), _stored(spark, base))
    return write_catalogue(merged, f"{out}/smartphones", url, "SMARTPHONES", driver)


def offers_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the offer rows as quoted CSV into a new folder and read them back."""
    folder = f"{work_dir(spark, 'offers_csv')}/offers"
    write_csv(_offers(spark, base).select(*OFFER_COLUMNS), folder)
    return read_text_csv(spark, folder, OFFER_COLUMNS)


def catalogue_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Since when and until when each model had each price, over all harvests."""
    return ops.price_history(_offers(spark, base))


# Expected-result SQL (DuckDB) for the offer and catalogue queries.
OFFER_MODELS_CTE = r"""
WITH m AS (
  SELECT *,
    CASE WHEN title IS NULL THEN NULL
         WHEN strpos(title, ' ') = 0 THEN title
         ELSE substr(title, 1, strpos(title, ' ') - 1) END AS brand,
    CASE WHEN title IS NULL THEN NULL
         WHEN strpos(title, ' ') = 0 THEN ''
         ELSE substr(title, strpos(title, ' ') + 1) END AS model,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS value
  FROM offers
), g AS (
  SELECT brand, model, count(*) AS offers, count(value) AS priced, avg(value) AS mean
  FROM m GROUP BY brand, model
), p AS (
  SELECT brand, model, offers, priced, mean,
    CASE WHEN mean > -2147483649 AND mean < 2147483648 THEN CAST(trunc(mean) AS INTEGER) END AS price
  FROM g
)
"""

SPLIT_BRAND_MODEL_SQL = OFFER_MODELS_CTE + "SELECT title, brand, model, price FROM m"

AVG_PRICE_BY_MODEL_SQL = OFFER_MODELS_CTE + "SELECT brand, model, offers, priced, price FROM p"

BUILD_CATALOGUE_SQL = OFFER_MODELS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY brand NULLS FIRST, model NULLS FIRST) - 1 AS BIGINT) AS smartphone_id,
       brand AS smartphone_brand, model AS smartphone_model, price AS smartphone_price
FROM p
"""

PRICE_SPREAD_BY_MODEL_SQL = OFFER_MODELS_CTE + """
SELECT brand, model, count(*) AS offers, count(DISTINCT seller) AS sellers,
       min(value) AS min_price, max(value) AS max_price, avg(value) AS mean_price
FROM m GROUP BY brand, model
"""

SELLER_SUMMARY_SQL = OFFER_MODELS_CTE + """
SELECT seller, count(*) AS offers, count(DISTINCT (brand, model)) AS models, avg(value) AS mean_price
FROM m WHERE seller IS NOT NULL GROUP BY seller
"""

OFFERS_PER_BRAND_SQL = OFFER_MODELS_CTE + """
SELECT brand, count(*) AS offers, count(DISTINCT ROW(model)) AS models,
       count(*)::DOUBLE / (SELECT count(*) FROM offers) AS share
FROM m GROUP BY brand
"""

CATALOGUE_CHANGES_SQL = OFFER_MODELS_CTE + """
SELECT CASE WHEN p.offers IS NOT NULL THEN p.brand ELSE s.smartphone_brand END AS brand,
       CASE WHEN p.offers IS NOT NULL THEN p.model ELSE s.smartphone_model END AS model,
       CASE WHEN s.smartphone_id IS NULL THEN 'added'
            WHEN p.offers IS NULL THEN 'removed'
            WHEN s.smartphone_price IS DISTINCT FROM p.price THEN 'repriced'
            ELSE 'same' END AS change,
       s.smartphone_id AS stored_id, s.smartphone_price AS stored_price, p.price AS fresh_price
FROM p FULL OUTER JOIN smartphones s
  ON p.brand IS NOT DISTINCT FROM s.smartphone_brand AND p.model IS NOT DISTINCT FROM s.smartphone_model
"""

UPSERT_CATALOGUE_SQL = OFFER_MODELS_CTE + """
, kept AS (
  SELECT s.smartphone_id, s.smartphone_brand, s.smartphone_model,
         CASE WHEN p.offers IS NOT NULL THEN p.price ELSE s.smartphone_price END AS smartphone_price
  FROM smartphones s LEFT JOIN p
    ON p.brand IS NOT DISTINCT FROM s.smartphone_brand AND p.model IS NOT DISTINCT FROM s.smartphone_model
), added AS (
  SELECT p.* FROM p WHERE NOT EXISTS (
    SELECT 1 FROM smartphones s
    WHERE p.brand IS NOT DISTINCT FROM s.smartphone_brand AND p.model IS NOT DISTINCT FROM s.smartphone_model)
)
SELECT * FROM kept
UNION ALL
SELECT (SELECT max(smartphone_id) FROM smartphones)
         + row_number() OVER (ORDER BY brand NULLS FIRST, model NULLS FIRST),
       brand, model, price
FROM added
"""

MERGE_TITLE_VARIANTS_SQL = r"""
WITH t AS (
  SELECT title, count(*) AS n,
         lower(trim(regexp_replace(title, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'))) AS norm
  FROM offers WHERE title IS NOT NULL GROUP BY title
)
SELECT norm, count(*) AS variants, sum(n)::BIGINT AS offers, arg_min(title, (-n, title)) AS canonical
FROM t WHERE norm <> '' GROUP BY norm HAVING count(*) >= 2
"""

CATALOGUE_PRICE_DRIFT_SQL = OFFER_MODELS_CTE + """
SELECT s.smartphone_id, s.smartphone_price AS stored_price, p.mean AS fresh_mean,
       (p.mean - s.smartphone_price) / s.smartphone_price AS drift
FROM smartphones s JOIN p
  ON p.brand IS NOT DISTINCT FROM s.smartphone_brand AND p.model IS NOT DISTINCT FROM s.smartphone_model
WHERE p.mean IS NOT NULL AND s.smartphone_price IS NOT NULL AND s.smartphone_price <> 0
"""

INCOME_THRESHOLD_BY_MODEL_SQL = """
SELECT smartphone_id, smartphone_brand, smartphone_model,
       smartphone_price::DOUBLE / 12.0::DOUBLE AS monthly,
       smartphone_price::DOUBLE / 12.0::DOUBLE / 0.2::DOUBLE AS threshold
FROM smartphones WHERE smartphone_price IS NOT NULL
"""

OFFER_FILE_QUALITY_SQL = r"""
SELECT harvest_file, count(*) AS row_count,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE title IS NOT NULL AND strpos(title, ' ') = 0) AS one_word_titles,
       count(*) FILTER (WHERE price IS NULL OR NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')) AS uncounted_prices,
       count(DISTINCT title) AS distinct_titles
FROM offers GROUP BY harvest_file
"""

PRICE_INDEX_BY_SELLER_SQL = OFFER_MODELS_CTE + """
SELECT m.seller, count(*) AS offers, avg(m.value / p.mean) AS price_index
FROM m JOIN p ON m.brand IS NOT DISTINCT FROM p.brand AND m.model IS NOT DISTINCT FROM p.model
WHERE m.value IS NOT NULL AND m.seller IS NOT NULL AND p.mean IS NOT NULL AND p.mean <> 0
GROUP BY m.seller
"""

CATALOGUE_PRICE_HISTORY_SQL = OFFER_MODELS_CTE + r"""
, h AS (
  SELECT brand, model, CAST(regexp_extract(harvest_file, '^output_([0-9]+)', 1) AS BIGINT) AS harvested, avg(value) AS mean
  FROM m WHERE regexp_full_match(harvest_file, 'output_[0-9]{1,10}\.csv') GROUP BY ALL
), priced AS (
  SELECT brand, model, harvested, CAST(trunc(mean) AS INTEGER) AS price FROM h
  WHERE mean > -2147483649 AND mean < 2147483648
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY brand, model ORDER BY harvested)
            - row_number() OVER (PARTITION BY brand, model, price ORDER BY harvested) AS run FROM priced
), periods AS (
  SELECT brand, model, price, min(harvested) AS start, count(*) AS harvests FROM numbered GROUP BY brand, model, price, run
)
SELECT brand, model, to_timestamp(start) AS valid_from,
       to_timestamp(lead(start) OVER (PARTITION BY brand, model ORDER BY start)) AS valid_to, price, harvests
FROM periods
"""

OFFERS_CSV_ROUND_TRIP_SQL = "SELECT title, price, seller, ram, memory FROM offers"


def match_offer_titles_to_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct offer title with the catalogue model it most likely names."""
    return match_titles(_offers(spark, base), _stored(spark, base))


def impute_missing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Estimated prices for models whose offers give no usable price."""
    priced, missing = models_without_price(_offers(spark, base), _stored(spark, base))
    return impute_prices(priced, missing).select(
        "smartphone_id", F.col("brand").alias("smartphone_brand"),
        F.col("model").alias("smartphone_model"), "offers", "estimated_price", "method", "support")
