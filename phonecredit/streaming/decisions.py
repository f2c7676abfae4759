"""Streaming decisions over arriving purchase requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import RESULT_APPROVED, RESULT_REJECTED
from phonecredit.operators import decisions as ops
from phonecredit.sources.appends import append_once, has_rows_stored
from phonecredit.streaming.blacklist import batch_part


def start_decision_stream(requests: DataFrame, load_blacklist: Callable[[], DataFrame],
                          load_catalogue: Callable[[], DataFrame],
                          load_request_log: Callable[[], DataFrame],
                          out_dir: str, checkpoint: str, now: Column | None = None,
                          available_now: bool = True):
    """Decide requests micro-batch by micro-batch.

    Copies of a request are dropped by streaming de-duplication on request_id
    before the batches are formed; the ids seen live in the checkpointed state,
    so a copy arriving in a later batch (or after a restart) is still dropped.
    For every batch the blacklist and catalogue are loaded again, so an update
    counts from the next batch on. Each batch adds its rows once to the tables
    ``decisions``, ``quarantine``, ``responses`` and ``audit`` under
    ``out_dir``, also when it is retried. Audit ids continue after the largest
    id of the stored log and of the audit table; each batch leaves a one-row
    mark of its last id for the next one. ``now`` is the time in the audit rows,
    by default the time of the batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, batch_part(batch, batch_id)
        parsed = ops.parse_requests(batch.select("request_id", "url", "body", "received_at"))
        stored = append_once(ops.decide(parsed, load_blacklist(), load_catalogue()), f"{out_dir}/decisions", part)
        append_once(stored.where(F.col("error").isNotNull()).select("request_id", "url", "error"),
                    f"{out_dir}/quarantine", part)
        append_once(ops.render_responses(stored), f"{out_dir}/responses", part)
        last = ops.last_log_id(load_request_log())
        mark, audit = f"{out_dir}/audit_marks/{batch_part(batch, batch_id - 1)}", f"{out_dir}/audit"
        for earlier in (mark, audit):
            if has_rows_stored(spark, earlier):
                last = max(last, ops.last_log_id(spark.read.parquet(earlier)))
                break
        written = append_once(ops.audit_rows(stored, last, ops.audit_clock() if now is None else now), audit, part)
        spark.createDataFrame([(max(last, ops.last_log_id(written)),)], "id long") \
            .write.mode("overwrite").parquet(f"{out_dir}/audit_marks/{part}")

    distinct = requests.dropDuplicates(["request_id"])
    writer = distinct.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_decisions(spark, out_dir: str) -> DataFrame:
    """The decisions a decision stream has written."""
    return spark.read.parquet(f"{out_dir}/decisions").select(*ops.DECISION_COLUMNS)


def read_audit(spark, out_dir: str) -> DataFrame:
    """The audit rows a decision stream has written."""
    return spark.read.parquet(f"{out_dir}/audit").select(*ops.AUDIT_COLUMNS)


def hourly_decision_counts(requests: DataFrame, blacklist: DataFrame,
                           catalogue: DataFrame) -> DataFrame:
    """Streaming counts per UTC hour of received_at: requests, approved,
    rejected and errors, each request_id once.

    Copies are removed by streaming de-duplication on request_id (state keeps
    every id seen, so late copies are still recognised); no watermark is set,
    so late requests count in their own hour.
    """
    parsed = ops.parse_requests(requests.select("request_id", "url", "body", "received_at"))
    decided = ops.decide(parsed, blacklist, catalogue)
    return (decided.groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("result") == RESULT_APPROVED).alias("approved"),
                 F.count_if(F.col("result") == RESULT_REJECTED).alias("rejected"),
                 F.count_if(F.col("error").isNotNull()).alias("errors")))
