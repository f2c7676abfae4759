"""Title keys, offer-to-catalogue matching and price imputation.

A smartphone title reads ``<brand> <series> <ram>/<storage>GB <colour>
[extras]``, for example ``Kovix Flux 21 3/64GB Белый``. Titles are first
normalised (white-space runs folded, trimmed, lower-cased) and then cut into
keys: brand, series (the words before the memory configuration), line (the
first word of the series), RAM and storage in GB, and the words after the
configuration. Matching and imputation are equi-joins on these keys against
lookup sides reduced to one row per key, so no step pairs every title with
every catalogue row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.functions.text import normalize_title
from phonecredit.operators.catalogue import avg_price_by_model
from phonecredit.operators.joins import broadcast_if_bounded

TITLE_PARTS_REGEX = r"^(\S+) (.+?) ([0-9]+)/([0-9]+) ?gb(?: (.*))?$"


def with_title_keys(df: DataFrame, title: Column, prefix: str = "") -> DataFrame:
    """Add ``<prefix>norm``, ``brand_n``, ``series_n``, ``line_n``, ``ram_gb``,
    ``storage_gb`` and ``rest_n`` parsed from ``title``."""
    norm = normalize_title(title)
    named = df.withColumn(f"{prefix}norm", norm)
    n = F.col(f"{prefix}norm")
    parsed = F.when(n.rlike(TITLE_PARTS_REGEX), F.struct(
        *[F.regexp_extract(n, TITLE_PARTS_REGEX, i).alias(a)
          for i, a in enumerate(["brand", "series", "ram", "storage", "rest"], start=1)]))
    return named.withColumn(f"{prefix}_p", parsed).withColumns({
        f"{prefix}brand_n": F.coalesce(F.col(f"{prefix}_p.brand"), F.substring_index(n, " ", 1)),
        f"{prefix}series_n": F.col(f"{prefix}_p.series"),
        f"{prefix}line_n": F.substring_index(F.col(f"{prefix}_p.series"), " ", 1),
        f"{prefix}ram_gb": F.col(f"{prefix}_p.ram").try_cast("int"),
        f"{prefix}storage_gb": F.col(f"{prefix}_p.storage").try_cast("int"),
        f"{prefix}rest_n": F.nullif(F.col(f"{prefix}_p.rest"), F.lit("")),
    }).drop(f"{prefix}_p")


def _catalogue_title(catalogue: DataFrame) -> Column:
    return F.concat_ws(" ", F.col("smartphone_brand"), F.col("smartphone_model"))


def _one_per_key(catalogue_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Catalogue reduced to one row per key: the smallest id, and how many
    catalogue rows share the key."""
    best = F.min(F.struct("smartphone_id", "smartphone_brand", "smartphone_model"))
    return (catalogue_keys.where(F.concat_ws("", *[F.col(k).isNotNull().cast("string") for k in keys])
                                 == "true" * len(keys))
            .groupBy(*keys).agg(best.alias("c"), F.count(F.lit(1)).alias("candidates")))


def match_titles(offers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each distinct offer title to the catalogue model it most likely
    describes.

    Levels, first hit wins: 'exact' (same normalised title), 'suffix' (the
    title is a catalogue title followed by up to three extra words), 'config'
    (same brand, series and memory configuration, any colour), 'series'
    (same brand and series). Several catalogue rows on one key resolve to the
    smallest id; ``candidates`` says how many shared it. Titles without any
    hit keep null catalogue columns.
    """
    titles = (offers.where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count(F.lit(1)).alias("offers")))
    keyed = with_title_keys(titles, F.col("title"))
    cat = with_title_keys(catalogue.where(F.col("smartphone_id").isNotNull()),
                          _catalogue_title(catalogue))
    exact = broadcast_if_bounded(_one_per_key(cat, ["norm"]).withColumnRenamed("norm", "k_exact"))
    config_side = broadcast_if_bounded(_one_per_key(cat, ["brand_n", "series_n", "ram_gb", "storage_gb"])
                                       .withColumnsRenamed({"brand_n": "k_b", "series_n": "k_s",
                                                            "ram_gb": "k_r", "storage_gb": "k_g"}))
    series_side = broadcast_if_bounded(_one_per_key(cat, ["brand_n", "series_n"])
                                       .withColumnsRenamed({"brand_n": "k_b2", "series_n": "k_s2"}))

    # Suffix level: cut the title after each word that follows the memory size;
    # the longest cut that names a catalogue title wins.
    words = F.split(F.col("rest_n"), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words)),
                       lambda k: F.struct(k.alias("kept"), F.concat_ws(
                           " ", F.regexp_extract(F.col("norm"), r"^(.*?[0-9]+/[0-9]+ ?gb)", 1),
                           F.array_join(F.slice(words, 1, k), " ")).alias("key")))
    with_cuts = keyed.where(F.col("rest_n").isNotNull()).select(
        "title", F.explode(cuts).alias("cut"))
    suffix_hits = (with_cuts.join(exact, F.col("cut.key") == F.col("k_exact"))
                   .groupBy("title")
                   .agg(F.max_by(F.struct("c", "candidates"), F.col("cut.kept")).alias("s")))

    m = (keyed.join(exact, keyed["norm"] == exact["k_exact"], "left")
         .withColumnsRenamed({"c": "c1", "candidates": "n1"})
         .join(suffix_hits, "title", "left")
         .join(config_side, (F.col("brand_n") == F.col("k_b")) & (F.col("series_n") == F.col("k_s"))
               & (F.col("ram_gb") == F.col("k_r")) & (F.col("storage_gb") == F.col("k_g")), "left")
         .withColumnsRenamed({"c": "c3", "candidates": "n3"})
         .join(series_side, (F.col("brand_n") == F.col("k_b2")) & (F.col("series_n") == F.col("k_s2")),
               "left")
         .withColumnsRenamed({"c": "c4", "candidates": "n4"}))
    level = (F.when(F.col("c1").isNotNull(), F.lit("exact"))
              .when(F.col("s").isNotNull(), F.lit("suffix"))
              .when(F.col("c3").isNotNull(), F.lit("config"))
              .when(F.col("c4").isNotNull(), F.lit("series")))
    chosen = F.coalesce(F.col("c1"), F.col("s.c"), F.col("c3"), F.col("c4"))
    count = F.coalesce(F.col("n1"), F.col("s.candidates"), F.col("n3"), F.col("n4"))
    return m.select("title", "offers", chosen.smartphone_id.alias("smartphone_id"),
                    chosen.smartphone_brand.alias("smartphone_brand"),
                    chosen.smartphone_model.alias("smartphone_model"),
                    level.alias("match"), count.alias("candidates"))


IMPUTE_LEVELS = [
    ("same_config", ["brand_n", "series_n", "ram_gb", "storage_gb"]),
    ("line_config", ["brand_n", "line_n", "ram_gb", "storage_gb"]),
    ("brand_config", ["brand_n", "ram_gb", "storage_gb"]),
    ("config", ["ram_gb", "storage_gb"]),
    ("storage", ["storage_gb"]),
    ("brand", ["brand_n"]),
]


def _level_keys() -> Column:
    """One (level, key) entry per level whose key parts are all present."""
    entries = []
    for i, (_, keys) in enumerate(IMPUTE_LEVELS):
        present = None
        for k in keys:
            c = F.col(k).isNotNull()
            present = c if present is None else present & c
        key = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])
        entries.append(F.when(present, F.struct(F.lit(i).alias("level"), key.alias("key"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def impute_prices(priced: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimate a price for each target model from priced models.

    ``priced`` has brand, model and price; ``targets`` has brand and model,
    unique per pair. The estimate is the mean price of priced models sharing
    the most specific key available, in the order of ``IMPUTE_LEVELS`` (same
    series and memory configuration in another colour first, brand alone
    last). All levels live in one (level, key) table, so the work is one
    aggregation and one join whatever the number of levels. Output: the
    target's columns plus estimated_price (int), method and support (priced
    models behind the estimate); method and price are null when no level
    applies.
    """
    title = F.concat_ws(" ", F.col("brand"), F.col("model"))
    train = with_title_keys(priced.where(F.col("price").isNotNull()), title)
    means = (train.select("price", F.explode(_level_keys()).alias("e"))
             .groupBy(F.col("e.level").alias("level"), F.col("e.key").alias("key"))
             .agg(F.avg("price").alias("mean"), F.count(F.lit(1)).alias("support")))
    means = broadcast_if_bounded(means)
    wanted = with_title_keys(targets.select("brand", "model"), title).select(
        "brand", "model", F.explode(_level_keys()).alias("e")).select(
        "brand", "model", F.col("e.level").alias("level"), F.col("e.key").alias("key"))
    best = (wanted.join(means, ["level", "key"])
            .groupBy("brand", "model")
            .agg(F.min_by(F.struct("mean", "support", "level"), F.col("level")).alias("b")))
    names = F.array(*[F.lit(name) for name, _ in IMPUTE_LEVELS])
    return (targets.join(best, ["brand", "model"], "left")
            .select(*targets.columns, F.col("b.mean").try_cast("int").alias("estimated_price"),
                    F.element_at(names, F.col("b.level") + 1).alias("method"),
                    F.col("b.support").alias("support")))


def models_without_price(offers: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fresh build of ``offers`` into priced models and models whose
    offers give no usable price; the latter carry their stored id when the
    stored catalogue has the same (brand, model)."""
    built = avg_price_by_model(offers).where(F.col("brand").isNotNull())
    priced = built.where(F.col("price").isNotNull()).select("brand", "model", "price")
    missing = built.where(F.col("price").isNull()).select("brand", "model", "offers")
    ids = stored.select(F.col("smartphone_brand").alias("_b"), F.col("smartphone_model").alias("_m"),
                        "smartphone_id")
    same_pair = missing["brand"].eqNullSafe(F.col("_b")) & missing["model"].eqNullSafe(F.col("_m"))
    missing = missing.join(broadcast_if_bounded(ids), same_pair, "left").drop("_b", "_m")
    return priced, missing
