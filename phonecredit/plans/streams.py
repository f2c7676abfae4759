"""Streaming jobs run to completion over the stored tables.

Each function reads its table as a stream, drains it with an available-now
trigger into a fresh work folder (with its own checkpoint) and returns the
final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phonecredit.constants import DEFAULT_AUDIT_NOW
from phonecredit.operators.decisions import audit_clock
from phonecredit.plans.decisions import DECIDE_REQUESTS_SQL, DECIDED_REQUESTS_CTE
from phonecredit.session import work_dir
from phonecredit.sources.tables import read_table, read_table_stream
from phonecredit.streaming import blacklist as bl_stream
from phonecredit.streaming import decisions as dec_stream


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# A stream's table gets one state partition for about this many rows.
ROWS_PER_PARTITION = 250_000


def _stream_session(spark: SparkSession, base: str, table: str) -> SparkSession:
    """A child session (same cluster, own SQL settings) for a stream over ``table``.

    Streaming state is split into ``spark.sql.shuffle.partitions`` parts,
    fixed in the checkpoint at the first run and not resized by adaptive
    execution. A small table gets one part per core, which keeps every core busy
    without spreading the state thin; a larger one gets more parts, so that a
    task's memory does not grow with the table. Lookups too large to broadcast
    are hashed, as long as their parts are small, so that a busy phone's rows
    stream past them unsorted. State is kept in the RocksDB state store, which
    holds large state on local disk. The caller's session settings stay as they are.
    """
    parts = max(spark.sparkContext.defaultParallelism, read_table(spark, base, table).count() // ROWS_PER_PARTITION)
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(parts))
    child.conf.set("spark.sql.join.preferSortMergeJoin", "false")
    child.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return child


def ingest_blacklist_stream(spark: SparkSession, base: str) -> DataFrame:
    """Drain the topic into a fresh blacklist table as a checkpointed stream; return its rows."""
    stream_spark = _stream_session(spark, base, "blacklist_messages")
    out = work_dir(spark, "ingest_blacklist")
    query = bl_stream.start_ingest(read_table_stream(stream_spark, base, "blacklist_messages"),
                                   f"{out}/blacklist", f"{out}/errors", f"{out}/checkpoint")
    query.awaitTermination()
    return bl_stream.read_ingested(spark, f"{out}/blacklist")


def alert_listed_after_approval(spark: SparkSession, base: str) -> DataFrame:
    """Customers whom the topic lists after the audit log shows them approved, as a stream."""
    stream_spark = _stream_session(spark, base, "blacklist_messages")
    out = work_dir(spark, "listing_alerts")
    bl_stream.start_listing_alerts(read_table_stream(stream_spark, base, "blacklist_messages"),
                                   read_table(stream_spark, base, "request_log"), f"{out}/alerts",
                                   f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/alerts").select(
        "partition", "offset", "phone", "datetime", "approvals", "last_approved_at")


def stream_blacklist_counts_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Running hourly counts of topic messages, valid messages and phones."""
    stream_spark = _stream_session(spark, base, "blacklist_messages")
    out = work_dir(spark, "blacklist_counts_by_hour")
    counts = bl_stream.hourly_message_counts(read_table_stream(stream_spark, base, "blacklist_messages"))
    bl_stream.start_snapshots(counts, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return bl_stream.latest_snapshot(spark, f"{out}/counts")


def stream_new_blacklisted_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each phone's first message on the topic, as a stream."""
    stream_spark = _stream_session(spark, base, "blacklist_messages")
    out = work_dir(spark, "new_blacklisted_phones")
    firsts = bl_stream.first_listing_per_phone(read_table_stream(stream_spark, base, "blacklist_messages"))
    bl_stream.start_updates(firsts, f"{out}/phones", f"{out}/checkpoint").awaitTermination()
    return bl_stream.settled_first_listings(spark, f"{out}/phones")


def decide_request_stream(spark: SparkSession, base: str,
                          now: str = DEFAULT_AUDIT_NOW) -> DataFrame:
    """Decide requests as a checkpointed stream into fresh sinks; return the decisions."""
    stream_spark = _stream_session(spark, base, "purchase_requests")
    out = work_dir(spark, "decide_request_stream")
    query = dec_stream.start_decision_stream(
        read_table_stream(stream_spark, base, "purchase_requests"),
        lambda: read_table(stream_spark, base, "blacklist"),
        lambda: read_table(stream_spark, base, "smartphones"),
        lambda: read_table(stream_spark, base, "request_log"),
        out, f"{out}/checkpoint", audit_clock(now))
    query.awaitTermination()
    return dec_stream.read_decisions(spark, out)


def stream_decision_counts_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Running hourly counts of requests, approvals, rejections and errors."""
    stream_spark = _stream_session(spark, base, "purchase_requests")
    out = work_dir(spark, "decision_counts_by_hour")
    counts = dec_stream.hourly_decision_counts(read_table_stream(stream_spark, base, "purchase_requests"),
                                               read_table(stream_spark, base, "blacklist"),
                                               read_table(stream_spark, base, "smartphones"))
    bl_stream.start_snapshots(counts, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return bl_stream.latest_snapshot(spark, f"{out}/counts")


# Expected-result SQL (DuckDB): a drained decision stream equals the batch decisions.
STREAM_DECISION_COUNTS_BY_HOUR_SQL = DECIDED_REQUESTS_CTE + """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE result = 'Одобрение') AS approved,
       count(*) FILTER (WHERE result = 'Отказ') AS rejected,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors
FROM decided GROUP BY 1
"""

DECIDE_REQUEST_STREAM_SQL = DECIDE_REQUESTS_SQL
