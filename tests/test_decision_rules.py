"""Decision rules on hand-written requests (all phone numbers, ids and
bodies here are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from phonecredit.constants import (REASON_BLACKLIST, REASON_INCOME, RESULT_APPROVED,
                                   RESULT_REJECTED)
from phonecredit.operators import decisions as ops
from phonecredit.plans import decisions
from phonecredit.sources.tables import table_path

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _body(ctn, sid, income, **extra):
    doc = {"ctn": ctn, "iin": "123456789012", "smartphoneID": sid, "income": income,
           "creationDate": "2026-03-01"}
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


def _decide(spark, bodies, urls=None):
    rows = [(i, (urls or {}).get(i, "/get_result"), b, T0) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "request_id long, url string, body string, received_at timestamp")
    catalogue = spark.createDataFrame([(0, "Acme", "One", 120000), (1, "Acme", "Two", None)],
                                      "smartphone_id long, smartphone_brand string, "
                                      "smartphone_model string, smartphone_price int")
    blacklist = spark.createDataFrame([(1, "7011234567", None), (2, "7011234567", None)],
                                      "id long, phone string, datetime timestamp_ntz")
    out = ops.decide(ops.parse_requests(raw), blacklist, catalogue)
    return {r.request_id: (r.result, r.reason, r.error) for r in out.collect()}


def test_rule_order_and_boundaries(spark):
    got = _decide(spark, [
        _body("7000000001", 0, 50001),
        _body("7000000001", 0, 50000.5),
        _body("7000000001", 0, 50000),
        _body("7000000001", 0, 0),
        _body("7011234567", 0, 1000000),
        _body("7011234567", 99, None),
        _body("7000000001", 99, 1000000),
        _body("7000000001", 1, 1000000),
        _body("7000000001", 0, None),
        _body(None, 0, 1000000),
        _body("77011234567", 0, 1000000),
    ])
    assert got[0] == (RESULT_APPROVED, None, None)
    assert got[1] == (RESULT_APPROVED, None, None)
    assert got[2] == (RESULT_REJECTED, REASON_INCOME, None)
    assert got[3] == (RESULT_REJECTED, REASON_INCOME, None)
    assert got[4] == (RESULT_REJECTED, REASON_BLACKLIST, None)
    assert got[5] == (RESULT_REJECTED, REASON_BLACKLIST, None)
    assert got[6] == (None, None, "product")
    assert got[7] == (None, None, "price")
    assert got[8] == (None, None, "income")
    assert got[9] == (None, None, "ctn")
    assert got[10] == (None, None, "ctn")


def test_body_shapes(spark):
    got = _decide(spark, [
        '{"ctn": "7000000001", "iin": "1", "smartphoneID": 0, "income": 60000}',
        _body("7000000001", 0, 60000, promo="x"),
        '{"ctn": "7000000001", "iin": "1", "smartphoneID": 0, "inc',
        '[1, 2]',
        _body(7000000001, "0", "60000"),
        _body("7000000001", "zero", 60000),
        _body("7000000001", 0, "lots"),
        '{\n  "income": 60000, "creationDate": "x", "smartphoneID": 0,\n "iin": "1", "ctn": "7000000001"}',
        _body("7000000001", 0, 60000),
    ], urls={8: "/get_result?" + "q" * 300})
    assert got[0][2] == "keys"
    assert got[1][2] == "keys"
    assert got[2][2] == "json"
    assert got[3][2] == "json"
    assert got[4] == (RESULT_APPROVED, None, None)
    assert got[5][2] == "type"
    assert got[6][2] == "type"
    assert got[7] == (RESULT_APPROVED, None, None)
    assert got[8][2] == "url"


def test_copies_are_decided_once_and_duplicate_blacklist_rows_do_not_multiply(spark):
    body = _body("7011234567", 0, 1000000)
    raw = spark.createDataFrame([(5, "/get_result", body, T0)] * 3,
                                "request_id long, url string, body string, received_at timestamp")
    catalogue = spark.createDataFrame([(0, "A", "B", 100)], "smartphone_id long, smartphone_brand string, "
                                      "smartphone_model string, smartphone_price int")
    blacklist = spark.createDataFrame([(1, "7011234567", None)] * 4,
                                      "id long, phone string, datetime timestamp_ntz")
    out = ops.decide(ops.parse_requests(raw), blacklist, catalogue).collect()
    assert len(out) == 1 and out[0].hits == 4 and out[0].result == RESULT_REJECTED


def test_raising_income_never_turns_approval_into_rejection(spark):
    incomes = [0, 1, 49999, 50000, 50000.000001, 50001, 10 ** 9]
    got = _decide(spark, [_body("7000000001", 0, x) for x in incomes])
    approved = [got[i][0] == RESULT_APPROVED for i in range(len(incomes))]
    assert approved == sorted(approved)


def test_responses_and_audit_rows(spark):
    rows = [(i, "/get_result", _body("7000000001", 0, inc), T0) for i, inc in enumerate([60000, 1, None])]
    raw = spark.createDataFrame(rows, "request_id long, url string, body string, received_at timestamp")
    catalogue = spark.createDataFrame([(0, "A", "B", 120000)], "smartphone_id long, smartphone_brand string, "
                                      "smartphone_model string, smartphone_price int")
    blacklist = spark.createDataFrame([], "id long, phone string, datetime timestamp_ntz")
    decided = ops.decide(ops.parse_requests(raw), blacklist, catalogue)
    responses = {r.request_id: json.loads(r.response) for r in ops.render_responses(decided).collect()}
    assert responses == {0: {"result": RESULT_APPROVED},
                         1: {"result": RESULT_REJECTED, "reason": REASON_INCOME}}
    audit = ops.audit_rows(decided, 41, ops.audit_clock("2026-07-01 10:11:12.987")).orderBy("id").collect()
    assert [(a.id, a.result) for a in audit] == [(42, RESULT_APPROVED), (43, RESULT_REJECTED)]
    assert audit[0].log_timestamp == dt.datetime(2026, 7, 1, 10, 11, 12)


def test_rerunning_a_decision_run_logs_once(spark, small_base, scratch):
    import os

    from phonecredit.plans.decisions import run_decide_requests
    out, audit = os.path.join(scratch, "run-1"), os.path.join(scratch, "audit")
    decided = run_decide_requests(spark, small_base, out, audit_table=audit).where("error IS NULL").count()
    logged = spark.read.parquet(audit).count()
    run_decide_requests(spark, small_base, out, audit_table=audit)
    assert spark.read.parquet(audit).count() == logged == decided
    run_decide_requests(spark, small_base, os.path.join(scratch, "run-2"), audit_table=audit)
    assert spark.read.parquet(audit).count() == 2 * logged


def test_runs_continue_an_existing_log(spark, small_base, scratch):
    import os

    from phonecredit.plans.decisions import run_decide_requests
    from phonecredit.sources.tables import read_table
    log = read_table(spark, small_base, "request_log")
    audit = os.path.join(scratch, "log")
    log.write.parquet(audit)
    decided = 0
    for run in ("run-1", "run-2", "run-2"):
        decided += run_decide_requests(spark, small_base, os.path.join(scratch, run), audit_table=audit) \
            .where("error IS NULL").count()
    old = {r.id for r in log.select("id").collect()}
    ids = [r.id for r in spark.read.parquet(audit).select("id").collect()]
    assert len(ids) == len(set(ids)) == len(old) + decided * 2 // 3
    assert sorted(set(ids) - old) == list(range(max(old) + 1, max(old) + 1 + decided * 2 // 3))


def test_latest_decisions_bring_one_row_per_phone_to_the_blacklist(spark, scratch, monkeypatch):
    busy, listed, hopeless = "7000000001", "7011234567", "7000000002"
    bodies = [_body(busy, 0, 50001 if i % 2 else 0) for i in range(200)]
    bodies += [_body(busy, 99, 50001), _body(listed, 0, 50001), _body(listed, 99, None), _body(hopeless, 99, 50001)]
    tables = {
        "purchase_requests": ([(i, "/get_result", b, T0) for i, b in enumerate(bodies)],
                              "request_id long, url string, body string, received_at timestamp"),
        "smartphones": ([(0, "Acme", "One", 120000)], "smartphone_id long, smartphone_brand string, "
                        "smartphone_model string, smartphone_price int"),
        "blacklist": ([(1, listed, None)], "id long, phone string, datetime timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(scratch, name))
    looked_up, flag = [], ops.flag_blacklisted
    monkeypatch.setattr(ops, "flag_blacklisted", lambda rows, blacklist: looked_up.append(rows) or flag(rows, blacklist))
    got = {r.ctn: (r.request_id, r.result, r.reason, r.decisions)
           for r in decisions.latest_decision_per_phone(spark, scratch).collect()}
    assert got == {busy: (199, RESULT_APPROVED, None, 200), listed: (202, RESULT_REJECTED, REASON_BLACKLIST, 2)}
    assert [rows.count() for rows in looked_up] == [3]


def test_requests_are_not_sorted_to_meet_a_large_blacklist(spark, monkeypatch):
    monkeypatch.setattr(ops, "HASHED_BLACKLIST_ROWS", 100)
    requests = spark.range(1000).select(F.col("id").cast("string").alias("ctn"))
    blacklist = spark.range(0, 2000, 2).select(F.col("id").cast("string").alias("phone"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = ops.flag_blacklisted(requests, blacklist)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        listed = flagged.where("blacklisted").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert listed == 500
