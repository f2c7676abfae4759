"""Catalogue rules on hand-written offers (titles and prices made up for the test)."""

import os

from pyspark.sql import functions as F

from phonecredit.operators import catalogue as ops
from phonecredit.operators.catalogue import price_history

OFFERS = [("Acme One 5G", "100"), ("Acme One 5G", "101"), ("acme One 5G", "300"),
          ("Solo", "50"), ("Solo", "junk"), (" Acme One", "10"), ("Acme  One", "20"),
          ("Acme Void", "junk"), (None, "5"), ("Acme\u00a0Nbsp X", "7"), ("Big Num", "99999999999")]


def _offers(spark, rows=OFFERS):
    return spark.createDataFrame([("f", t, p, "s", None, None) for t, p in rows],
                                 "harvest_file string, title string, price string, seller string, "
                                 "ram string, memory string")


def test_brand_model_and_price(spark):
    got = {(r.brand, r.model): (r.offers, r.priced, r.price)
           for r in ops.avg_price_by_model(_offers(spark)).collect()}
    assert got == {("Acme", "One 5G"): (2, 2, 100), ("acme", "One 5G"): (1, 1, 300),
                   ("Solo", ""): (2, 1, 50), ("", "Acme One"): (1, 1, 10), ("Acme", " One"): (1, 1, 20),
                   ("Acme", "Void"): (1, 0, None), (None, None): (1, 1, 5),
                   ("Acme\u00a0Nbsp", "X"): (1, 1, 7), ("Big", "Num"): (1, 1, None)}


def test_ids_are_dense_ordered_and_independent_of_partitioning(spark):
    offers = _offers(spark)
    one = {(r.smartphone_brand, r.smartphone_model): r.smartphone_id
           for r in ops.build_catalogue(offers).collect()}
    many = {(r.smartphone_brand, r.smartphone_model): r.smartphone_id
            for r in ops.build_catalogue(offers.repartition(7)).collect()}
    assert one == many
    ordered = sorted(one, key=lambda k: (k[0] is not None, (k[0] or "").encode(), (k[1] or "").encode()))
    assert [one[k] for k in ordered] == list(range(len(one)))


def test_upsert_keeps_ids(spark):
    stored = spark.createDataFrame([(10, "Acme", "One 5G", 1), (20, "Old", "Gone", 2), (30, None, None, 3)],
                                   "smartphone_id long, smartphone_brand string, smartphone_model string, "
                                   "smartphone_price int")
    got = {r.smartphone_id: (r.smartphone_brand, r.smartphone_model, r.smartphone_price)
           for r in ops.upsert_catalogue(_offers(spark), stored).collect()}
    assert got[10] == ("Acme", "One 5G", 100)
    assert got[20] == ("Old", "Gone", 2)
    assert got[30] == (None, None, 5)
    new_ids = sorted(k for k in got if k > 30)
    assert new_ids == list(range(31, 31 + len(new_ids)))
    assert got[31] == ("", "Acme One", 10)


def test_title_variants(spark):
    rows = [("Acme One", "1"), ("acme  one", "1"), ("ACME\u00a0One ", "1"), ("acme one", "1"),
            ("Solo", "1"), ("   ", "1")]
    got = {r.norm: (r.variants, r.offers, r.canonical) for r in ops.merge_title_variants(_offers(spark, rows)).collect()}
    assert got == {"acme one": (4, 4, "ACME\u00a0One ")}


def test_shares_sum_to_one(spark):
    shares = ops.offers_per_brand(_offers(spark)).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12


def test_price_history_runs_and_gaps(spark):
    # Offers made up for the test: files by their time, one of them no harvest.
    offers = [("output_10.csv", "A x", "5"), ("output_20.csv", "A x", "5.9"), ("output_30.csv", "A x", "N/A"),
              ("output_40.csv", "A x", "7"), ("output_50.csv", "A x", "5"), ("output_050.csv", "A x", "5"),
              ("output_60.csv.bak", "A x", "9"), ("output_10.csv", None, "3"), ("output_70.csv", None, "3")]
    got = price_history(spark.createDataFrame(offers, "harvest_file string, title string, price string"))
    rows = got.selectExpr("brand", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "price", "harvests").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("A", 10, 40, 5, 2), ("A", 40, 50, 7, 1), ("A", 50, None, 5, 1), (None, 10, None, 3, 2)], key=str)
