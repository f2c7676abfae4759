"""Streams drained to the end equal the batch results; restarts add nothing."""

import os

from pyspark.sql import functions as F

from phonecredit.operators import blacklist as bl_ops
from phonecredit.operators.decisions import audit_clock
from phonecredit.operators.joins import left_lookup
from phonecredit.plans import streams
from phonecredit.plans.decisions import audit_rows, decide_requests_rows
from phonecredit.sources.tables import read_table, read_table_stream, table_path
from phonecredit.streaming import blacklist as bl_stream
from phonecredit.streaming import decisions as dec_stream
from tests.compare import rows_of_spark


def _split_into_files(spark, source, folder, column, parts=3):
    """Write a table as several files, one per range of ``column``, so a
    stream reading one file per trigger sees several micro-batches."""
    df = spark.read.parquet(source)
    df.repartitionByRange(parts, column).sortWithinPartitions(column).write.parquet(folder)
    return folder


def test_ingest_equals_batch_and_restart_adds_nothing(spark, small_base, scratch):
    folder = _split_into_files(spark, table_path(small_base, "blacklist_messages"),
                               os.path.join(scratch, "topic"), "offset")
    stream = spark.readStream.schema(spark.read.parquet(folder).schema) \
        .option("maxFilesPerTrigger", "1").parquet(folder)
    table, errors, ckpt = (os.path.join(scratch, n) for n in ("table", "errors", "ckpt"))
    bl_stream.start_ingest(stream, table, errors, ckpt).awaitTermination()
    batch = bl_ops.ingest_rows(read_table(spark, small_base, "blacklist_messages"))
    assert rows_of_spark(bl_stream.read_ingested(spark, table)) == rows_of_spark(batch)
    before = spark.read.parquet(table).count()
    bl_stream.start_ingest(stream, table, errors, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == before
    invalid = spark.read.parquet(errors).count()
    total = spark.read.parquet(folder).count()
    assert before + invalid == total


def test_decision_stream_equals_batch_across_batches(spark, small_base, scratch):
    folder = _split_into_files(spark, table_path(small_base, "purchase_requests"),
                               os.path.join(scratch, "requests"), "request_id")
    # Copies of a request are identical: add one more file repeating some
    # requests so that copies arrive in a later batch.
    spark.read.parquet(folder).limit(20).write.parquet(os.path.join(folder, "again"))
    stream = spark.readStream.schema(spark.read.parquet(table_path(small_base, "purchase_requests")).schema) \
        .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(folder)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    def run():
        dec_stream.start_decision_stream(
            stream, lambda: read_table(spark, small_base, "blacklist"),
            lambda: read_table(spark, small_base, "smartphones"),
            lambda: read_table(spark, small_base, "request_log"), out, ckpt,
            audit_clock("2026-07-01 00:00:00")).awaitTermination()
    run()
    assert rows_of_spark(dec_stream.read_decisions(spark, out)) == \
        rows_of_spark(decide_requests_rows(spark, small_base))
    audit = dec_stream.read_audit(spark, out)
    ids = sorted(r.id for r in audit.collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    assert audit.count() == audit_rows(spark, small_base).count()
    run()
    assert dec_stream.read_decisions(spark, out).count() == \
        decide_requests_rows(spark, small_base).count()


def test_hourly_counts_equal_batch(spark, small_base, scratch):
    stream = read_table_stream(spark, small_base, "blacklist_messages")
    sink, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    bl_stream.start_snapshots(bl_stream.hourly_message_counts(stream), sink, ckpt).awaitTermination()
    got = rows_of_spark(bl_stream.latest_snapshot(spark, sink))
    decoded = bl_ops.decode_messages(read_table(spark, small_base, "blacklist_messages")) \
        .withColumn("window_start", F.window("timestamp", "1 hour").start)
    want = rows_of_spark(decoded.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_distinct(F.when(F.col("error").isNull(), F.col("phone"))).alias("phones")))
    assert got == want


def test_first_listing_per_phone_equals_batch(spark, small_base, scratch):
    folder = _split_into_files(spark, table_path(small_base, "blacklist_messages"),
                               os.path.join(scratch, "topic"), "timestamp")
    stream = spark.readStream.schema(spark.read.parquet(folder).schema) \
        .option("maxFilesPerTrigger", "1").parquet(folder)
    sink, ckpt = os.path.join(scratch, "phones"), os.path.join(scratch, "ckpt")
    bl_stream.start_updates(bl_stream.first_listing_per_phone(stream), sink, ckpt).awaitTermination()
    got = rows_of_spark(bl_stream.settled_first_listings(spark, sink))
    valid = bl_ops.decode_messages(read_table(spark, small_base, "blacklist_messages")) \
        .where(F.col("error").isNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "id", "datetime"))
    want = rows_of_spark(valid.groupBy("phone").agg(first.alias("f")).select(
        "phone", "f.id", "f.datetime", "f.partition", "f.offset", "f.timestamp"))
    assert got == want
    bl_stream.start_updates(bl_stream.first_listing_per_phone(stream), sink, ckpt).awaitTermination()
    assert rows_of_spark(bl_stream.settled_first_listings(spark, sink)) == want


def test_blacklist_update_counts_from_the_next_batch(spark, scratch):
    # Phones, ids and bodies below are made up for the test.
    import datetime as dt
    import json

    from phonecredit.constants import REASON_BLACKLIST, RESULT_APPROVED

    def body(ctn):
        return json.dumps({"ctn": ctn, "iin": "1", "smartphoneID": 0, "income": 10 ** 6,
                           "creationDate": "x"})

    schema = "request_id long, url string, body string, received_at timestamp"
    inbox = os.path.join(scratch, "inbox")
    blacklist_path = os.path.join(scratch, "blacklist")
    spark.createDataFrame([(1, "7000000000", None)], "id long, phone string, datetime timestamp_ntz") \
        .write.parquet(blacklist_path)
    catalogue = spark.createDataFrame([(0, "A", "B", 1200)], "smartphone_id long, smartphone_brand string, "
                                      "smartphone_model string, smartphone_price int")
    log = spark.createDataFrame([(5, "/", "7", "x", dt.datetime(2026, 1, 1))],
                                "id long, url string, ctn string, result string, log_timestamp timestamp_ntz")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        dec_stream.start_decision_stream(stream, lambda: spark.read.parquet(blacklist_path),
                                         lambda: catalogue, lambda: log, out, ckpt,
                                         audit_clock("2026-07-01 00:00:00")).awaitTermination()

    t = dt.datetime(2026, 3, 1)
    spark.createDataFrame([(10, "/get_result", body("7011111111"), t)], schema) \
        .write.parquet(os.path.join(inbox, "a"))
    run()
    spark.createDataFrame([(2, "7011111111", None)], "id long, phone string, datetime timestamp_ntz") \
        .write.mode("append").parquet(blacklist_path)
    spark.createDataFrame([(11, "/get_result", body("7011111111"), t)], schema) \
        .write.parquet(os.path.join(inbox, "b"))
    run()
    got = {r.request_id: (r.result, r.reason) for r in dec_stream.read_decisions(spark, out).collect()}
    assert got[10] == (RESULT_APPROVED, None)
    assert got[11][1] == REASON_BLACKLIST
    assert sorted(r.id for r in dec_stream.read_audit(spark, out).collect()) == [6, 7]


def test_hourly_decision_counts_survive_restart(spark, small_base, scratch):
    folder = _split_into_files(spark, table_path(small_base, "purchase_requests"),
                               os.path.join(scratch, "requests"), "request_id")
    spark.read.parquet(folder).limit(30).write.parquet(os.path.join(folder, "again"))
    schema = spark.read.parquet(table_path(small_base, "purchase_requests")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(folder)
    sink, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    counts = dec_stream.hourly_decision_counts(stream, read_table(spark, small_base, "blacklist"),
                                               read_table(spark, small_base, "smartphones"))
    bl_stream.start_snapshots(counts, sink, ckpt).awaitTermination()
    first = rows_of_spark(bl_stream.latest_snapshot(spark, sink))
    bl_stream.start_snapshots(counts, sink, ckpt).awaitTermination()
    assert rows_of_spark(bl_stream.latest_snapshot(spark, sink)) == first
    decided = decide_requests_rows(spark, small_base)
    raw = read_table(spark, small_base, "purchase_requests").select("request_id", "received_at").distinct()
    want = rows_of_spark(decided.join(raw, "request_id")
                         .groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
                         .agg(F.count(F.lit(1)).alias("requests"),
                              F.count_if(F.col("result") == "Одобрение").alias("approved"),
                              F.count_if(F.col("result") == "Отказ").alias("rejected"),
                              F.count_if(F.col("error").isNotNull()).alias("errors")))
    assert first == want


def test_new_checkpoint_adds_to_an_existing_table(spark, small_base, scratch):
    table = os.path.join(scratch, "table")
    read_table(spark, small_base, "blacklist").write.parquet(table)
    before = spark.read.parquet(table).count()
    valid = bl_ops.ingest_rows(read_table(spark, small_base, "blacklist_messages")).count()
    for n in (1, 2):
        bl_stream.start_ingest(read_table_stream(spark, small_base, "blacklist_messages"), table,
                               os.path.join(scratch, "errors"), os.path.join(scratch, f"ckpt-{n}")).awaitTermination()
        assert spark.read.parquet(table).count() == before + n * valid


def test_stream_reads_a_folder_table_by_uri(spark, small_base, scratch):
    messages = read_table(spark, small_base, "blacklist_messages")
    messages.repartition(3).write.parquet(table_path(scratch, "blacklist_messages"))
    stream = read_table_stream(spark, f"file:{scratch}", "blacklist_messages")
    table = os.path.join(scratch, "table")
    bl_stream.start_ingest(stream, table, os.path.join(scratch, "errors"),
                           os.path.join(scratch, "ckpt")).awaitTermination()
    assert spark.read.parquet(table).count() == bl_ops.ingest_rows(messages).count()


def test_larger_tables_get_more_state_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "ROWS_PER_PARTITION", 100)
    parts = []
    for name, n_rows in (("small", 10), ("large", 5_000)):
        spark.range(n_rows).write.parquet(table_path(scratch, name))
        parts.append(int(streams._stream_session(spark, scratch, name).conf.get("spark.sql.shuffle.partitions")))
    assert parts == [spark.sparkContext.defaultParallelism, 50]


def test_requests_are_not_sorted_to_look_up_their_phones(spark, scratch):
    for name, n_rows in (("requests", 100_000), ("phones", 1_000)):
        spark.range(n_rows).write.parquet(table_path(scratch, name))
    session = streams._stream_session(spark, scratch, "requests")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    requests, phones = (read_table(session, scratch, name) for name in ("requests", "phones"))
    found = left_lookup(requests, phones.toDF("phone"), "id", "phone")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert found.where("phone IS NOT NULL").count() == 1_000
