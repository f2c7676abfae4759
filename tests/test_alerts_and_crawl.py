"""Listing alerts and crawl planning against plain Python."""

import pytest

from phonecredit.operators.blacklist import decode_messages
from phonecredit.plans import streams
from phonecredit.sources.tables import read_table
from phonecredit.streaming.blacklist import start_listing_alerts


def expected_alerts(messages, log):
    approved = {}
    for r in log.where("result = 'Одобрение' AND log_timestamp IS NOT NULL AND ctn IS NOT NULL").collect():
        approved.setdefault(r.ctn, []).append(r.log_timestamp)
    out = []
    for m in decode_messages(messages).where("error IS NULL").collect():
        before = [t for t in approved.get(m.phone, ()) if t <= m.datetime]
        if before:
            out.append((m.partition, m.offset, m.phone, m.datetime, len(before), max(before)))
    return sorted(out)


@pytest.mark.parametrize("which", ["small_base", "odd_base"])
def test_alerts(spark, request, which):
    base = request.getfixturevalue(which)
    want = expected_alerts(read_table(spark, base, "blacklist_messages"), read_table(spark, base, "request_log"))
    assert sorted(map(tuple, streams.alert_listed_after_approval(spark, base).collect())) == want


def test_alerts_in_many_batches_with_a_restart_and_a_busy_phone(spark, small_base, scratch):
    messages = read_table(spark, small_base, "blacklist_messages").limit(60)
    valid = decode_messages(messages).where("error IS NULL").orderBy("datetime", "offset").collect()
    phone, middle = valid[0].phone, valid[len(valid) // 2].datetime
    # A log made up for the test: one phone with many approvals at equal and later times.
    log = spark.createDataFrame(
        [(i, "u", v.phone, "Одобрение", t) for i, (v, t) in enumerate((v, t) for v in valid for t in (v.datetime, middle))]
        + [(1000 + i, "u", phone, "Одобрение", valid[0].datetime) for i in range(300)],
        "id long, url string, ctn string, result string, log_timestamp timestamp_ntz")
    source = f"{scratch}/topic"
    messages.where("offset % 2 = 0").repartition(3).write.parquet(source)
    start = lambda: start_listing_alerts(
        spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(source), log,
        f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    start()
    messages.where("offset % 2 = 1").repartition(2).write.mode("append").parquet(source)
    start()
    got = spark.read.parquet(f"{scratch}/alerts").select("partition", "offset", "phone", "datetime", "approvals", "last_approved_at")
    assert sorted(map(tuple, got.collect())) == expected_alerts(messages, log)
