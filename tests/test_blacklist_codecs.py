"""Packed records, topic messages and exports against plain-Python decoders
(record bytes and phone numbers here are made up for the test)."""

import datetime as dt
import json
import os
import struct

import pandas as pd

from phonecredit.operators import blacklist as ops
from phonecredit.sources.tables import table_path

GOOD = [
    ("00000001" "37303131323334353637" "e607" "090a0c2238", 1, "7011234567", dt.datetime(2022, 9, 10, 12, 34, 56), "0001"),
    ("0000ffff" "37373730303030303030" "e407" "021d173b3b", 65535, "7770000000", dt.datetime(2020, 2, 29, 23, 59, 59), "ffff"),
    ("00010000" "30313233343536373839" "e607" "0101000000", 65536, "0123456789", dt.datetime(2022, 1, 1), "00010000"),
    ("ffffffff" "37303131323334353637" "e607" "0101000000", 4294967295, "7011234567", dt.datetime(2022, 1, 1), "ffffffff"),
]
BAD = [
    "00000002" "37303131323334353637" "e607" "021e000000",  # 30 February
    "00000003" "37303131323334353637" "e607" "090a0c223c",  # second 60
    "00000004" "ff303131323334353637" "e607" "0101000000",  # invalid UTF-8
    "00000005" "37303131323334353637" "0000" "0101000000",  # year 0
    "00000006" "37303131323334353637" "e607" "0d01000000",  # month 13
]


def _dumps(spark, files):
    return spark.createDataFrame([(name, dt.datetime(2026, 1, 1), content) for name, content in files],
                                 "file string, written_at timestamp, content binary")


def _plain_decode(record: bytes):
    ident = struct.unpack(">I", record[0:4])[0]
    try:
        phone = record[4:14].decode("utf-8")
    except UnicodeDecodeError:
        return None
    year = struct.unpack("<H", record[14:16])[0]
    month, day, hour, minute, second = record[16:21]
    if not (1 <= year <= 9999 and hour < 24 and minute < 60 and second < 60):
        return None
    try:
        when = dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None
    return ident, phone, when


def test_known_records(spark):
    content = b"".join(bytes.fromhex(h) for h, *_ in GOOD) + b"".join(bytes.fromhex(h) for h in BAD)
    rows = ops.unpack_blacklist(_dumps(spark, [("f", content)])).orderBy("record_index").collect()
    assert [(r.id, r.phone, r.datetime) for r in rows[:4]] == [(i, p, d) for _, i, p, d, _ in GOOD]
    assert all(r.error is None for r in rows[:4])
    assert all(r.error is not None and r.id is None for r in rows[4:])
    keys = ops.encode_messages(ops.unpack_blacklist(_dumps(spark, [("f", content)]))) \
        .orderBy("record_index").collect()
    assert [k.key.hex() for k in keys] == [k for *_, k in GOOD]
    assert json.loads(bytes(keys[0].value)) == {"id": 1, "phone": "7011234567",
                                               "datetime": "2022-09-10 12:34:56"}


def test_file_sizes(spark):
    rec = bytes.fromhex(GOOD[0][0])
    files = [("empty", b""), ("short", rec[:20]), ("one", rec), ("two", rec + rec + rec[:5])]
    counts = {r.file: r.n for r in ops.scan_fixed_width(_dumps(spark, files))
              .groupBy("file").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"one": 1, "two": 2}
    summary = {r.file: (r.bytes, r.records, r.leftover, r.invalid)
               for r in ops.dump_file_summary(_dumps(spark, files)).collect()}
    assert summary == {"empty": (0, 0, 0, 0), "short": (20, 0, 20, 0), "one": (21, 1, 0, 0),
                       "two": (47, 2, 5, 0)}


def test_stored_dumps_match_plain_decoder(spark, odd_base):
    dumps = spark.read.parquet(table_path(odd_base, "blacklist_dumps"))
    got = {(r.file, r.record_index): (r.id, r.phone, r.datetime)
           for r in ops.unpack_blacklist(dumps).collect()}
    want = {}
    for row in pd.read_parquet(table_path(odd_base, "blacklist_dumps")).itertuples():
        content = bytes(row.content)
        for i in range(len(content) // 21):
            decoded = _plain_decode(content[21 * i: 21 * i + 21])
            want[(row.file, i)] = decoded if decoded else (None, None, None)
    assert got == want


def test_encode_then_decode_is_identity(spark, small_base):
    dumps = spark.read.parquet(table_path(small_base, "blacklist_dumps"))
    decoded = ops.unpack_blacklist(dumps).where("error IS NULL")
    messages = ops.encode_messages(decoded)
    back = ops.decode_messages(messages)
    pairs = back.join(decoded.withColumnsRenamed({"id": "i0", "phone": "p0", "datetime": "d0"})
                      .drop("error"), ["file", "record_index"])
    rows = pairs.collect()
    assert rows and all(r.error is None and r.id == r.i0 and r.phone == r.p0 and r.datetime == r.d0
                        and r.key_id == r.id for r in rows)


def _plain_message(value):
    if value is None:
        return None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    ident, phone, when = doc.get("id"), doc.get("phone"), doc.get("datetime")
    if isinstance(ident, bool) or ident is None:
        return None
    if isinstance(ident, str):
        if not (ident.isascii() and ident.isdigit()):
            return None
        ident = int(ident)
    elif not isinstance(ident, int):
        return None
    if isinstance(phone, bool) or phone is None:
        return None
    if isinstance(phone, (int, float)):
        phone = str(phone)
    if not isinstance(phone, str) or len(phone) > 10:
        return None
    if not isinstance(when, str):
        return None
    import re
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", when)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    if not (1 <= y <= 9999 and h < 24 and mi < 60 and s < 60):
        return None
    try:
        when = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return ident, phone, when


def test_stored_messages_match_plain_decoder(spark, odd_base):
    messages = spark.read.parquet(table_path(odd_base, "blacklist_messages"))
    got = {(r.partition, r.offset): (r.id, r.phone, r.datetime)
           for r in ops.decode_messages(messages).collect()}
    want = {}
    for row in pd.read_parquet(table_path(odd_base, "blacklist_messages")).itertuples():
        decoded = _plain_message(row.value)
        want[(row.partition, row.offset)] = decoded if decoded else (None, None, None)
    assert got == want


def test_published_messages_read_back(spark, small_base):
    exports = spark.read.parquet(table_path(small_base, "blacklist_exports"))
    messages = ops.publish_messages(exports)
    decoded = ops.decode_messages(messages.withColumn("partition", messages.key.isNull().cast("int"))
                                  .withColumn("offset", messages.key.isNull().cast("long")))
    rows = decoded.collect()
    valid = ops.check_exports(exports).where("problem IS NULL").count()
    assert len(rows) == valid
    # Publishing keeps phones of any length; ingestion refuses those over 10.
    assert all(r.key_id == r.id for r in rows if r.error is None)
    assert all(r.error == "phone too long" for r in rows if r.error is not None)


def test_export_checks(spark):
    rows = [("e", "1", "7011234567", "2026-3-5 7:4:9"), ("e", "4294967296", "7", "2026-01-01 00:00:00"),
            ("e", "x1", "7", "2026-01-01 00:00:00"), ("e", "2", "7", "2026-02-30 00:00:00"),
            ("e", "3", "7", None), ("e", "4", None, "2026-01-01 00:00:00"),
            ("e", "5", "07011234567", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "export_file string, id string, phone string, datetime string")
    problems = [r.problem for r in ops.check_exports(df).orderBy("id").collect()]
    by_id = dict(zip(sorted(r[1] for r in rows), problems))
    assert by_id == {"1": None, "4294967296": "id", "x1": "id", "2": "datetime", "3": "datetime",
                     "4": "phone", "5": None}
    value = json.loads(bytes(ops.publish_messages(df.where("id = '1'")).first().value))
    assert value == {"id": 1, "phone": "7011234567", "datetime": "2026-03-05 07:04:09"}


def test_load_from_dumps_appends(spark, scratch):
    from phonecredit.plans.blacklist import run_load_blacklist_from_dumps
    table = os.path.join(scratch, "blacklist")
    spark.createDataFrame([(9, "7000000009", dt.datetime(2025, 1, 1))],
                          "id long, phone string, datetime timestamp_ntz").write.parquet(table)
    content = bytes.fromhex(GOOD[0][0]) * 2 + bytes.fromhex(BAD[0])
    for _ in range(2):  # repeating a run appends nothing
        appended = run_load_blacklist_from_dumps(_dumps(spark, [("f", content)]), table,
                                                 os.path.join(scratch, "run"), "monday").collect()
        assert len(appended) == 2
        assert spark.read.parquet(table).count() == 3


def test_dump_files_from_storage(spark, scratch):
    from phonecredit.sources.dumps import read_dump_files
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    record = bytes.fromhex(GOOD[0][0])
    with open(os.path.join(folder, "users_1.bin"), "wb") as f:
        f.write(record * 3 + record[:7])
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"not a dump")
    rows = ops.unpack_blacklist(read_dump_files(spark, folder)).collect()
    assert len(rows) == 3 and all(r.id == 1 and r.error is None for r in rows)


def test_dumps_vs_topic_counts_differences(spark, small_base):
    from collections import Counter

    from phonecredit.plans.blacklist import blacklist_dumps_vs_topic
    dumps = spark.read.parquet(table_path(small_base, "blacklist_dumps"))
    messages = spark.read.parquet(table_path(small_base, "blacklist_messages"))
    a = Counter(tuple(r) for r in ops.unpack_blacklist(dumps).where("error IS NULL")
                .select("id", "phone", "datetime").collect())
    b = Counter(tuple(r) for r in ops.ingest_rows(messages).collect())
    want = {k: (a[k], b[k]) for k in set(a) | set(b) if a[k] != b[k]}
    got = {(r.id, r.phone, r.datetime): (r.in_dumps, r.in_topic)
           for r in blacklist_dumps_vs_topic(spark, small_base).collect()}
    assert got == want


def test_packed_records_source_splits_files(spark, scratch):
    from phonecredit.sources.dumps import read_dump_files, read_packed_records
    folder = os.path.join(scratch, "big")
    os.makedirs(os.path.join(folder, "nested"))
    records = [bytes.fromhex(h) for h, *_ in GOOD] + [bytes.fromhex(h) for h in BAD]
    with open(os.path.join(folder, "a.bin"), "wb") as f:
        f.write(b"".join(records * 7) + b"\x00" * 9)
    with open(os.path.join(folder, "nested", "b.bin"), "wb") as f:
        f.write(b"".join(records))
    with open(os.path.join(folder, "empty.bin"), "wb") as f:
        f.write(b"")
    split = read_packed_records(spark, folder, records_per_split=5)
    assert split.rdd.getNumPartitions() > 2
    whole = ops.scan_fixed_width(read_dump_files(spark, folder))
    def rows(df):
        return sorted((os.path.basename(r.file), r.record_index, bytes(r.record)) for r in df.collect())

    assert rows(split) == rows(whole)
    decoded = ops.decode_records(split)
    assert decoded.where("error IS NULL").count() == 4 * 8
