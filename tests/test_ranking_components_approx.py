"""Distributed numbering, running maxima, phone components and approximate
statistics against plain-Python versions."""

import math

import pandas as pd
from pyspark.sql import functions as F

from phonecredit.operators.components import linked_to_blacklist, phone_components
from phonecredit.plans import catalogue as catalogue_plans
from phonecredit.plans import requests as request_plans
from phonecredit.plans.decisions import parse_requests
from phonecredit.sources.tables import table_path


def _plain_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ctn, iin in edges:
        a, b = find(("c", ctn)), find(("i", iin))
        if a != b:
            parent[a] = b
    groups = {}
    for ctn, iin in edges:
        groups.setdefault(find(("c", ctn)), set()).add(("c", ctn))
        groups[find(("c", ctn))].add(("i", iin))
    out = {}
    for members in groups.values():
        phones = sorted(m[1] for m in members if m[0] == "c")
        iins = {m[1] for m in members if m[0] == "i"}
        for p in phones:
            out[p] = (min(phones, key=str.encode), len(phones), len(iins))
    return out


def test_components_small_graph(spark):
    # Made-up phones and national ids: a chain a-1-b-2-c, a pair d-3, and an
    # id text equal to a phone text that must stay a separate node.
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "a"), ("a", "1")]
    df = spark.createDataFrame(edges, "ctn string, iin string")
    got = {r.ctn: (r.component, r.phones, r.iins) for r in phone_components(df).collect()}
    assert got == _plain_components(edges)
    listed = spark.createDataFrame([("c",)], "phone string")
    linked = {r.ctn: r.listed_phones for r in linked_to_blacklist(phone_components(df), listed).collect()}
    assert linked == {"a": 1, "b": 1}


def test_components_on_requests(spark, odd_base):
    valid = parse_requests(spark, odd_base).where("error IS NULL AND ctn IS NOT NULL AND iin IS NOT NULL")
    edges = [(r.ctn, r.iin) for r in valid.select("ctn", "iin").collect()]
    got = {r.ctn: (r.component, r.phones, r.iins)
           for r in request_plans.link_phones_by_iin(spark, odd_base).collect()}
    assert got == _plain_components(edges)


def test_approx_distinct_within_five_percent(spark, small_base):
    got = {r.day: r.phones for r in request_plans.approx_distinct_requesters_by_day(spark, small_base).collect()}
    parsed = parse_requests(spark, small_base).where("error IS NULL AND ctn IS NOT NULL")
    raw = spark.read.parquet(table_path(small_base, "purchase_requests")).select("request_id", "received_at")
    exact = {r.day: r.n for r in parsed.join(raw.dropDuplicates(["request_id"]), "request_id")
             .groupBy(F.to_date("received_at").alias("day")).agg(F.count_distinct("ctn").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(values, q, picked):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_price_quantiles(spark, small_base):
    got = catalogue_plans.approx_price_quantiles_by_brand(spark, small_base).collect()
    offers = pd.read_parquet(table_path(small_base, "offers"))
    counted = offers[offers.price.fillna("").str.fullmatch(r"-?[0-9]+(\.[0-9]+)?")]
    brand = counted.title.map(lambda t: None if t is None else t.split(" ", 1)[0])
    prices = counted.price.astype(float)
    groups = {}
    for b, p in zip(brand, prices):
        groups.setdefault(b, []).append(p)
    assert {r.brand for r in got} == set(groups)
    for r in got:
        vals = groups[r.brand]
        assert r.prices == len(vals)
        assert _rank_ok(vals, 0.25, r.q25) and _rank_ok(vals, 0.5, r.q50) and _rank_ok(vals, 0.75, r.q75)


def test_approx_income_quantiles(spark, small_base):
    got = request_plans.approx_income_quantiles_by_model(spark, small_base).collect()
    parsed = parse_requests(spark, small_base).where("error IS NULL AND income IS NOT NULL")
    ids = spark.read.parquet(table_path(small_base, "smartphones")).select("smartphone_id")
    rows = parsed.join(ids, "smartphone_id", "left_semi").select("smartphone_id", "income").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.smartphone_id, []).append(r.income)
    assert {r.smartphone_id for r in got} == set(groups)
    for r in got:
        vals = groups[r.smartphone_id]
        assert r.requests == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)
