"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (blacklist phones, catalogue models) up to this many rows are
# shipped to every task; a larger side is left to a shuffle join, which
# adaptive execution may still turn into a broadcast or split for skew.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check runs one bounded count, so the side is proven small before it is
    copied to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Rows whose lookup key is null can never match; in a shuffle join they would
# all hash to one partition, so they are spread over this many salt values.
NULL_KEY_SALTS = 64


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``df`` left-joined to ``lookup`` on ``left_key == right_key``.

    ``lookup`` must hold one row per key; ``df`` may be a stream. Spark
    broadcasts the lookup when it measures it as small. Otherwise both sides
    are shuffled, and rows of ``df`` with a null key get a salt so they spread
    over many partitions; the salt is a hash of the row's plain columns, so a
    task that runs again deals its rows alike. Non-null keys keep salt 0 on
    both sides, so matches are unchanged, and adaptive execution splits the
    rows of a hot key.
    """
    plain = [F.col(name) for name, kind in df.dtypes
             if kind.split("(")[0] in ("string", "bigint", "int", "double", "timestamp", "binary", "decimal")]
    salt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*plain), F.lit(NULL_KEY_SALTS))).otherwise(F.lit(0))
    # The key and its salt travel as one struct so that both shape the
    # shuffle; a null key never equals anything, salted or not.
    salted = df.withColumn("_salted_key", F.struct(F.col(left_key).alias("k"), salt.cast("int").alias("s")))
    side = lookup.withColumn("_salted_key_r", F.struct(F.col(right_key).alias("k"), F.lit(0).alias("s")))
    cond = salted["_salted_key"] == side["_salted_key_r"]
    return salted.join(side, cond, "left").drop("_salted_key", "_salted_key_r")
