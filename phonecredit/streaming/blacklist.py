"""Streaming jobs over the blacklist topic.

Sources are anything with Kafka's columns (key, value, partition, offset,
timestamp): ``format("kafka")`` on a cluster, or a folder of Parquet files.
Every query is checkpointed; ``trigger(availableNow=True)`` drains what is
there and stops, so one run equals one bounded replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonecredit.operators import blacklist as ops
from phonecredit.operators.approvals import approval_marks, approved_before
from phonecredit.sources.appends import append_once


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def batch_part(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other checkpoint's batches share.

    The query id is kept with the checkpoint: it survives restarts, and a new
    checkpoint gets a new one.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def start_ingest(messages: DataFrame, table_path: str, error_path: str, checkpoint: str,
                 available_now: bool = True):
    """Append each valid message's (id, phone, datetime) to the blacklist table.

    The table may exist already, with rows of any origin. Each micro-batch is
    added once, also when it is retried; a new checkpoint replays the topic and
    adds its messages again. Invalid messages go to
    ``error_path`` with their partition and offset. Copies of a message give
    copies of the row. Returns the started query.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded, part = ops.decode_messages(batch), batch_part(batch, batch_id)
        append_once(decoded.where(F.col("error").isNull()).select(*ops.BLACKLIST_COLUMNS), table_path, part)
        append_once(decoded.where(F.col("error").isNotNull()).select("partition", "offset", "error"),
                    error_path, part)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_listing_alerts(messages: DataFrame, request_log: DataFrame, alert_path: str, checkpoint: str,
                         available_now: bool = True):
    """Alert on customers who had been approved before they were listed.

    For every valid message whose phone has approvals in the audit log at or
    before its datetime, one row goes to ``alert_path``: partition, offset,
    phone, datetime, approvals and last_approved_at. The log is prepared once,
    when the stream starts. A message's alert depends on nothing but itself and
    the log, so late messages and other batches give the same alerts; each batch
    is added once, also when it is retried.
    """
    marks = approval_marks(request_log)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        listed = ops.decode_messages(batch).where(F.col("error").isNull()).select("partition", "offset", "phone", "datetime")
        append_once(approved_before(listed, marks), alert_path, batch_part(batch, batch_id))

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark, table_path: str) -> DataFrame:
    """The blacklist rows an ingest stream has written."""
    return spark.read.parquet(table_path).select(*ops.BLACKLIST_COLUMNS)


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Streaming counts per UTC hour of the message timestamp: messages,
    valid messages and distinct phones of valid messages.

    Distinct phones come from a streaming de-duplication of (hour, phone)
    pairs feeding the same aggregation, so the count is exact and survives
    restarts through the checkpointed state. No watermark is set: late
    messages are counted in their own hour, never dropped, at the cost of
    state that keeps every (hour, phone) pair.
    """
    decoded = ops.decode_messages(messages).withColumn(
        "window_start", F.window("timestamp", "1 hour").start)
    every = decoded.select("window_start", F.lit(1).alias("m"),
                           F.col("error").isNull().cast("int").alias("v"), F.lit(0).alias("p"))
    firsts = (decoded.where(F.col("error").isNull()).select("window_start", "phone")
              .dropDuplicates(["window_start", "phone"])
              .select("window_start", F.lit(0).alias("m"), F.lit(0).alias("v"), F.lit(1).alias("p")))
    return (every.unionByName(firsts).groupBy("window_start")
            .agg(F.sum("m").cast("long").alias("messages"), F.sum("v").cast("long").alias("valid"),
                 F.sum("p").cast("long").alias("phones")))


def first_listing_per_phone(messages: DataFrame) -> DataFrame:
    """Streaming first message of each phone among valid messages: least
    timestamp, then partition, then offset. The aggregate is a minimum, so a
    phone's row only moves to an earlier message when a late one arrives."""
    valid = ops.decode_messages(messages).where(F.col("error").isNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "id", "datetime"))
    return (valid.groupBy("phone").agg(first.alias("f"))
            .select("phone", "f.id", "f.datetime", "f.partition", "f.offset", "f.timestamp"))


def start_snapshots(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation in complete mode, storing each trigger's
    full result under ``sink/batch_id=<n>`` (idempotent on retry)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    writer = (result.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_updates(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation in update mode, appending each trigger's
    changed rows under ``sink/batch_id=<n>`` (idempotent on retry)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    writer = (result.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_snapshot(spark, sink: str) -> DataFrame:
    """The most recent complete-mode result written by ``start_snapshots``."""
    stored = spark.read.parquet(sink)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def settled_first_listings(spark, sink: str) -> DataFrame:
    """Each phone's earliest row across the updates of ``first_listing_per_phone``."""
    updates = spark.read.parquet(sink).drop("batch_id")
    first = F.min(F.struct("timestamp", "partition", "offset", "id", "datetime"))
    return (updates.groupBy("phone").agg(first.alias("f"))
            .select("phone", "f.id", "f.datetime", "f.partition", "f.offset", "f.timestamp"))
