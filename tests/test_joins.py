"""Lookup joins give the same rows whether the lookup is broadcast or shuffled."""

from phonecredit.operators.joins import broadcast_if_bounded, left_lookup


def test_left_lookup_paths_agree(spark):
    rows = [(i, None if i % 3 == 0 else f"k{i % 7}") for i in range(300)]
    left = spark.createDataFrame(rows, "id long, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(5)], "rk string, v int")
    broadcast = sorted(map(tuple, left_lookup(left, right, "k", "rk").collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(map(tuple, left_lookup(left, right, "k", "rk").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffled == broadcast
    assert len(broadcast) == 300


def test_broadcast_only_when_bounded(spark):
    small = spark.range(10)
    assert broadcast_if_bounded(small, max_rows=10) is not small
    assert broadcast_if_bounded(small, max_rows=9) is small


def test_left_lookup_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, k string")
    right = spark.createDataFrame([("a", 10)], "rk string, v int")
    got = sorted((r.id, r.v) for r in left_lookup(left, right, "k", "rk").collect())
    assert got == [(1, 10), (2, None), (3, None)]
