"""Blacklist operators: packed dump records, topic messages, CSV exports and
the blacklist table.

A packed record is 21 bytes: id (4 bytes, unsigned big-endian), phone (10
bytes of UTF-8, padding kept), year (2 bytes, unsigned little-endian), then
month, day, hour, minute and second (one unsigned byte each). A topic message
has the id as key (2 bytes big-endian below 65536, else 4) and a UTF-8 JSON
value with id, phone and datetime (``yyyy-MM-dd HH:mm:ss``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import MAX_PHONE_CHARS, RECORD_WIDTH
from phonecredit.functions.binary import (byte_at, id_key, unsigned_big_endian,
                                          unsigned_little_endian_2, utf8_text)
from phonecredit.functions.jsonvalue import with_blacklist_value
from phonecredit.functions.text import is_ten_digit_phone
from phonecredit.functions.timefmt import checked_ntz, format_datetime, parse_datetime_text
from phonecredit.operators.fences import computed_once
from phonecredit.operators.layout import spread_rows

BLACKLIST_COLUMNS = ["id", "phone", "datetime"]
MAX_ID = 4_294_967_295


def record_count(content: Column, width: int = RECORD_WIDTH) -> Column:
    """Whole records in a byte string of ``width``-byte records."""
    return F.floor(F.length(content) / F.lit(width)).cast("long")


def scan_fixed_width(dumps: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """Cut each file's ``content`` into whole ``width``-byte records.

    (file, content) -> (file, record_index, record). A trailing partial record
    is dropped; files shorter than one record give no rows. Each record is cut
    out by ``transform`` before the explode, so an output row carries only its
    own bytes, never the whole file.
    """
    n = record_count(F.col("content"), width)
    starts = F.sequence(F.lit(0).cast("long"), n - 1)
    cut = F.transform(starts, lambda i: F.substring(F.col("content"), (i * width + 1).cast("int"),
                                                    F.lit(width)))
    return (dumps.where(n > 0)
            .select("file", F.posexplode(cut).alias("record_index", "record"))
            .withColumn("record_index", F.col("record_index").cast("long")))


def decode_records(records: DataFrame) -> DataFrame:
    """(…, record) -> (…, id, phone, datetime, error); invalid records keep
    null fields and name the problem in ``error``."""
    r = F.col("record")
    keep = [c for c in records.columns if c != "record"]
    fields = records.withColumns({
        "_id": unsigned_big_endian(F.substring(r, 1, 4)),
        "_phone": utf8_text(F.substring(r, 5, 10)),
        "_dt": checked_ntz(unsigned_little_endian_2(r, 15), byte_at(r, 17), byte_at(r, 18),
                           byte_at(r, 19), byte_at(r, 20), byte_at(r, 21)),
    })
    checked = fields.withColumn("error", F.when(F.col("_phone").isNull(), F.lit("invalid utf-8 phone"))
                                .when(F.col("_dt").isNull(), F.lit("invalid datetime")))
    ok = F.col("error").isNull()
    return computed_once(checked.select(*keep, F.when(ok, F.col("_id")).alias("id"),
                                        F.when(ok, F.col("_phone")).alias("phone"),
                                        F.when(ok, F.col("_dt")).alias("datetime"), "error"))


def unpack_blacklist(dumps: DataFrame) -> DataFrame:
    """Dump files -> one decoded row per whole record."""
    return decode_records(scan_fixed_width(dumps))


def dump_file_summary(dumps: DataFrame) -> DataFrame:
    """Per dump file: bytes, records, leftover, invalid records and id range."""
    files = dumps.select("file", "written_at",
                         F.length("content").cast("long").alias("bytes"))
    per_file = (unpack_blacklist(dumps).groupBy("file")
                .agg(F.count_if(F.col("error").isNotNull()).alias("invalid"),
                     F.min("id").alias("min_id"), F.max("id").alias("max_id")))
    return (files.join(per_file, "file", "left")
            .select("file", "written_at", "bytes",
                    F.floor(F.col("bytes") / RECORD_WIDTH).cast("long").alias("records"),
                    (F.col("bytes") % RECORD_WIDTH).cast("int").alias("leftover"),
                    F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid"),
                    "min_id", "max_id"))


def message_value(id_: Column, phone: Column, dt: Column) -> Column:
    """UTF-8 JSON value {"id": n, "phone": "...", "datetime": "yyyy-MM-dd HH:mm:ss"}."""
    doc = F.to_json(F.struct(id_.alias("id"), phone.alias("phone"),
                             format_datetime(dt).alias("datetime")))
    return F.encode(doc, "UTF-8")


def encode_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded rows -> (…, key, value) topic messages."""
    keep = [c for c in decoded.columns if c not in ("id", "phone", "datetime", "error")]
    valid = decoded.where(F.col("error").isNull())
    return valid.select(*keep, id_key(F.col("id")).alias("key"),
                        message_value(F.col("id"), F.col("phone"), F.col("datetime")).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic messages -> key_id, id, phone, datetime, error, keeping the
    message's other columns. The key never changes the id."""
    keep = [c for c in messages.columns if c not in ("key", "value")]
    keyed = spread_rows(messages, ["partition", "offset"]).withColumn(
        "key_id", unsigned_big_endian(F.col("key")))
    return computed_once(with_blacklist_value(keyed).select(
        *keep, "key", "key_id", "id", "phone", "datetime", "error"))


def ingest_rows(messages: DataFrame) -> DataFrame:
    """The blacklist rows a topic yields: one per valid message, copies kept."""
    return decode_messages(messages).where(F.col("error").isNull()).select(*BLACKLIST_COLUMNS)


def message_key_mismatches(messages: DataFrame) -> DataFrame:
    """Valid messages whose key is null, carries another id or has an
    unexpected width."""
    d = decode_messages(messages).where(F.col("error").isNull())
    width = F.length("key")
    expected = F.when(F.col("id") < 65536, F.lit(2)).otherwise(F.lit(4))
    bad = F.col("key").isNull() | (F.col("key_id") != F.col("id")) \
        | F.col("key_id").isNull() | (width != expected)
    return d.where(bad).select("partition", "offset", "key_id", "id",
                               width.cast("int").alias("key_bytes"))


def current_blacklist(blacklist: DataFrame) -> DataFrame:
    """Per listed phone: rows, distinct (id, datetime) entries, first and last listing."""
    return (blacklist.where(F.col("phone").isNotNull())
            .groupBy("phone")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct("id", "datetime")).alias("entries"),
                 F.min("datetime").alias("first_listed"),
                 F.max("datetime").alias("last_listed")))


def merge_unique(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct (id, phone, datetime) rows of both inputs, nulls equal."""
    return existing.select(*BLACKLIST_COLUMNS).unionByName(
        incoming.select(*BLACKLIST_COLUMNS)).distinct()


def reconcile(topic_rows: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Triples whose count differs between topic and table (one shuffle)."""
    tagged = topic_rows.select(*BLACKLIST_COLUMNS, F.lit(1).alias("t"), F.lit(0).alias("b")) \
        .unionByName(table_rows.select(*BLACKLIST_COLUMNS, F.lit(0).alias("t"), F.lit(1).alias("b")))
    return (tagged.groupBy(*BLACKLIST_COLUMNS)
            .agg(F.sum("t").cast("long").alias("in_topic"), F.sum("b").cast("long").alias("in_table"))
            .where(F.col("in_topic") != F.col("in_table")))


def growth_by_month(blacklist: DataFrame) -> DataFrame:
    """Per month of listing time: distinct entries, phones and newly listed phones."""
    rows = blacklist.where(F.col("datetime").isNotNull()).select(*BLACKLIST_COLUMNS).distinct() \
        .withColumn("month", F.trunc(F.to_date("datetime"), "month"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("entries"),
                                          F.count_distinct("phone").alias("phones"))
    firsts = (rows.where(F.col("phone").isNotNull()).groupBy("phone")
              .agg(F.min("datetime").alias("first"))
              .groupBy(F.trunc(F.to_date("first"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("new_phones")))
    return (per_month.join(firsts, "month", "left")
            .select("month", "entries", "phones",
                    F.coalesce("new_phones", F.lit(0)).cast("long").alias("new_phones")))


def valid_export_id(id_text: Column) -> Column:
    """The id as a long when it is a decimal integer from 0 to 4294967295."""
    value = id_text.try_cast("long")
    return F.when(id_text.rlike(r"\A[0-9]+\z") & value.between(0, MAX_ID), value)


def check_exports(exports: DataFrame) -> DataFrame:
    """Export rows with typed id and datetime and ``problem``: 'id', 'datetime'
    or 'phone', the first check that fails; null for a publishable row."""
    id_ = valid_export_id(F.col("id"))
    dt = parse_datetime_text(F.col("datetime"))
    problem = F.when(id_.isNull(), F.lit("id")) \
        .when(dt.isNull(), F.lit("datetime")) \
        .when(F.col("phone").isNull(), F.lit("phone"))
    return exports.withColumns({"id_value": id_, "datetime_value": dt, "problem": problem})


def invalid_exports(exports: DataFrame) -> DataFrame:
    """Export rows that cannot be published, with the first problem found."""
    return (check_exports(exports).where(F.col("problem").isNotNull())
            .select("export_file", "id", "phone", "datetime", "problem"))


def publish_messages(exports: DataFrame) -> DataFrame:
    """Valid export rows -> (key, value) messages; copies give copies."""
    ok = check_exports(exports).where(F.col("problem").isNull())
    return ok.select(id_key(F.col("id_value")).alias("key"),
                     message_value(F.col("id_value"), F.col("phone"),
                                   F.col("datetime_value")).alias("value"))


def invalid_phones(blacklist: DataFrame) -> DataFrame:
    """Phone values that cannot match a ten-digit customer number."""
    bad = F.col("phone").isNull() | ~is_ten_digit_phone("phone")
    return (blacklist.where(bad).groupBy("phone")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("phone", "row_count", F.length("phone").cast("int").alias("length")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """(key, value) pairs sent two or more times."""
    return (messages.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition").alias("partitions"),
                 F.min("timestamp").alias("first_timestamp"))
            .where(F.col("copies") >= 2))


def table_rows_from_dumps(dumps: DataFrame) -> DataFrame:
    """Decoded dump rows fit for the blacklist table (phone at most 10 characters)
    and ``error`` for the rest."""
    decoded = unpack_blacklist(dumps)
    too_long = F.col("error").isNull() & (F.length("phone") > MAX_PHONE_CHARS)
    return decoded.withColumn("error", F.when(too_long, F.lit("phone too long"))
                              .otherwise(F.col("error")))
