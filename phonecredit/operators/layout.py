"""Partition layout for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


# An input is spread only when it has at most 1/IDLE_FACTOR as many
# partitions as there are cores.
IDLE_FACTOR = 4


def spread_rows(df: DataFrame, keys: list[str] | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before heavy per-row
    work (JSON or HTML parsing).

    A large input already arrives in many partitions and is returned as it is
    (so are inputs that would keep more than a quarter of the cores busy). An
    input stored as a few large files or row groups would otherwise be parsed
    by one or two tasks; it is redistributed round-robin over the cluster's
    cores (default: the context's default parallelism). A streaming input
    keeps the layout of its source.

    With ``keys`` (those present in ``df``) the rows are hash-partitioned on
    them instead of dealt round-robin: no sort is needed for a deterministic
    layout, and a following grouping on those keys (de-duplication, latest
    fetch per url) needs no further shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    # Only an input that would leave most cores idle is worth a shuffle.
    if df.rdd.getNumPartitions() * IDLE_FACTOR > target:
        return df
    present = [k for k in keys or [] if k in df.columns]
    return df.repartition(target, *present) if present else df.repartition(target)
