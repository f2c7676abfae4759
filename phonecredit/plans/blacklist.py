"""Blacklist jobs and reports over blacklist_dumps, blacklist_exports,
blacklist_messages and the blacklist table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonecredit.functions.timefmt import format_datetime
from phonecredit.operators import blacklist as ops
from phonecredit.session import work_dir
from phonecredit.sources.appends import append_once
from phonecredit.sources.csv_io import write_csv
from phonecredit.sources.kafka import write_topic
from phonecredit.sources.tables import read_table


def _dumps(spark, base):
    return read_table(spark, base, "blacklist_dumps")


def _messages(spark, base):
    return read_table(spark, base, "blacklist_messages")


def _table(spark, base):
    return read_table(spark, base, "blacklist")


def scan_fixed_width(spark: SparkSession, base: str) -> DataFrame:
    """Whole 21-byte records of every dump file, undecoded."""
    return ops.scan_fixed_width(_dumps(spark, base))


def unpack_rows(spark: SparkSession, base: str) -> DataFrame:
    """Decoded dump records, valid or with an error, without writing sinks."""
    return ops.unpack_blacklist(_dumps(spark, base))


def run_unpack_blacklist(dumps: DataFrame, out_dir: str) -> DataFrame:
    """Decode dump files once; write valid rows as CSV (header, datetime as
    ``yyyy-MM-dd HH:mm:ss``) into a new run-stamped folder and invalid records
    to an error output. Returns all decoded rows."""
    spark = dumps.sparkSession
    decoded_path = f"{out_dir}/decoded"
    ops.unpack_blacklist(dumps).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    valid = decoded.where(F.col("error").isNull())
    write_csv(valid.select(F.col("id").cast("string").alias("id"), "phone",
                           format_datetime(F.col("datetime")).alias("datetime")),
              f"{out_dir}/csv/output_{int(time.time())}")
    (decoded.where(F.col("error").isNotNull())
        .select(F.lit("record").alias("stage"),
                F.concat_ws(":", "file", F.col("record_index").cast("string")).alias("ref"), "error")
        .write.mode("overwrite").parquet(f"{out_dir}/errors"))
    return decoded


def unpack_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Run the unpack job into a fresh work folder; return the decoded records."""
    return run_unpack_blacklist(_dumps(spark, base), work_dir(spark, "unpack_blacklist"))


def dump_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dump file: size, whole records, leftover bytes, undecodable records and id range."""
    return ops.dump_file_summary(_dumps(spark, base))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid dump records encoded as keyed topic messages."""
    return ops.encode_messages(ops.unpack_blacklist(_dumps(spark, base)))


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every topic message decoded (key id, id, phone, time) or flagged with an error."""
    return ops.decode_messages(_messages(spark, base)).select(
        "partition", "offset", "key_id", "id", "phone", "datetime", "error")


def message_key_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages whose key is missing, carries another id or has the wrong width."""
    return ops.message_key_mismatches(_messages(spark, base))


def current_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed phone: rows, distinct entries, first and last listing."""
    return ops.current_blacklist(_table(spark, base))


def run_merge_blacklist_unique(messages: DataFrame, existing: DataFrame, target: str) -> DataFrame:
    """Merge the topic's valid rows into the blacklist without duplicates and
    write the merged rows as the new table at ``target``."""
    merged = ops.merge_unique(existing, ops.ingest_rows(messages))
    merged.write.mode("overwrite").parquet(target)
    return messages.sparkSession.read.parquet(target)


def merge_blacklist_unique(spark: SparkSession, base: str) -> DataFrame:
    """The blacklist table merged with the topic without duplicate rows, written as a new table."""
    target = f"{work_dir(spark, 'merge_blacklist')}/blacklist"
    return run_merge_blacklist_unique(_messages(spark, base), _table(spark, base), target)


def reconcile_blacklist_topic_table(spark: SparkSession, base: str) -> DataFrame:
    """Entries counted differently in the topic and in the blacklist table."""
    return ops.reconcile(ops.ingest_rows(_messages(spark, base)), _table(spark, base))


def blacklist_growth_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Entries, phones and newly listed phones per month of listing."""
    return ops.growth_by_month(_table(spark, base))


def validate_blacklist_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export rows that cannot be published, with the first problem found."""
    return ops.invalid_exports(read_table(spark, base, "blacklist_exports"))


def run_publish_blacklist(exports: DataFrame, topic_sink: dict, error_dir: str) -> DataFrame:
    """Publish valid export rows as keyed messages and write invalid rows to an
    error output. ``topic_sink`` holds the options of ``write_topic``."""
    messages = ops.publish_messages(exports)
    write_topic(messages, **topic_sink)
    ops.invalid_exports(exports).write.mode("overwrite").parquet(error_dir)
    return messages


def publish_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Publish to a topic stand-in: a Parquet folder with Kafka's key and value
    columns (no broker is reachable from here); returns the sent messages."""
    out = work_dir(spark, "publish_blacklist")
    run_publish_blacklist(read_table(spark, base, "blacklist_exports"),
                          {"path": f"{out}/topic", "topic": "blacklist"}, f"{out}/errors")
    return spark.read.parquet(f"{out}/topic").select("key", "value")


def invalid_blacklist_phones(spark: SparkSession, base: str) -> DataFrame:
    """Blacklist phone values that cannot match a ten-digit customer number."""
    return ops.invalid_phones(_table(spark, base))


def duplicate_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages sent more than once: same key and value at several offsets."""
    return ops.duplicate_messages(_messages(spark, base))


def run_load_blacklist_from_dumps(dumps: DataFrame, table_path: str, out_dir: str, run_id: str) -> DataFrame:
    """Append the valid records of dump files to the blacklist table at
    ``table_path`` (created when absent); invalid records go to an error output.
    A run that is repeated with the same ``run_id`` appends nothing twice.
    Returns the appended rows."""
    spark = dumps.sparkSession
    decoded_path = f"{out_dir}/decoded"
    ops.table_rows_from_dumps(dumps).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    appended = append_once(decoded.where(F.col("error").isNull()).select(*ops.BLACKLIST_COLUMNS), table_path, run_id)
    (decoded.where(F.col("error").isNotNull())
        .select("file", "record_index", "error")
        .write.mode("overwrite").parquet(f"{out_dir}/errors"))
    return appended


def load_blacklist_from_dumps(spark: SparkSession, base: str) -> DataFrame:
    """Append decoded dump rows to a working copy of the blacklist table."""
    out = work_dir(spark, "load_blacklist")
    table_path = f"{out}/blacklist"
    _table(spark, base).select(*ops.BLACKLIST_COLUMNS).write.parquet(table_path)
    return run_load_blacklist_from_dumps(_dumps(spark, base), table_path, out, "dumps")


def blacklist_dumps_vs_topic(spark: SparkSession, base: str) -> DataFrame:
    """Entries whose count differs between the valid records of the dump files
    and the valid messages of the topic: dumps that were never published, or
    messages with no dump behind them."""
    dump_rows = ops.unpack_blacklist(_dumps(spark, base)).where(F.col("error").isNull())
    topic_rows = ops.ingest_rows(_messages(spark, base))
    return ops.reconcile(dump_rows, topic_rows).withColumnsRenamed(
        {"in_topic": "in_dumps", "in_table": "in_topic"})


# Expected-result SQL (DuckDB) for the blacklist table reports.

CURRENT_BLACKLIST_SQL = """
SELECT phone, count(*) AS row_count, count(DISTINCT (id, datetime)) AS entries,
       min(datetime) AS first_listed, max(datetime) AS last_listed
FROM blacklist WHERE phone IS NOT NULL GROUP BY phone
"""

BLACKLIST_GROWTH_BY_MONTH_SQL = """
WITH r AS (
  SELECT DISTINCT id, phone, datetime, CAST(date_trunc('month', datetime) AS DATE) AS month
  FROM blacklist WHERE datetime IS NOT NULL
), firsts AS (
  SELECT CAST(date_trunc('month', min(datetime)) AS DATE) AS month, phone
  FROM r WHERE phone IS NOT NULL GROUP BY phone
)
SELECT m.month, m.entries, m.phones, coalesce(f.new_phones, 0) AS new_phones
FROM (SELECT month, count(*) AS entries, count(DISTINCT phone) AS phones FROM r GROUP BY month) m
LEFT JOIN (SELECT month, count(*) AS new_phones FROM firsts GROUP BY month) f USING (month)
"""

INVALID_BLACKLIST_PHONES_SQL = """
SELECT phone, count(*) AS row_count, CAST(length(phone) AS INTEGER) AS length
FROM blacklist WHERE phone IS NULL OR NOT regexp_full_match(phone, '[0-9]{10}')
GROUP BY phone
"""

DUPLICATE_TOPIC_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_timestamp
FROM blacklist_messages GROUP BY key, value HAVING count(*) >= 2
"""

VALIDATE_BLACKLIST_EXPORTS_SQL = r"""
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) BETWEEN 0 AND 4294967295
         THEN TRY_CAST(id AS BIGINT) END AS id_v,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS dt_v
  FROM blacklist_exports
)
SELECT export_file, id, phone, datetime,
       CASE WHEN id_v IS NULL THEN 'id' WHEN dt_v IS NULL THEN 'datetime' ELSE 'phone' END AS problem
FROM c WHERE id_v IS NULL OR dt_v IS NULL OR phone IS NULL
"""
