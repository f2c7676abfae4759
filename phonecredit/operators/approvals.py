"""Earlier approvals of a phone, looked up by time in the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import RESULT_APPROVED
from phonecredit.functions.timefmt import ntz_epoch_micros
from phonecredit.operators.ranking import dense_index, latest_at_or_before
from phonecredit.operators.storage import stored


def approval_marks(request_log: DataFrame) -> DataFrame:
    """Approvals of the audit log, numbered through by phone and time, stored.

    Columns: phone, at (microseconds), approved_at, place (from 1 over all
    phones) and before (approvals of smaller phones). ``place - before`` is thus
    the phone's running count of approvals.
    """
    approved = request_log.where(F.col("result") == RESULT_APPROVED).where("ctn IS NOT NULL AND log_timestamp IS NOT NULL")
    numbered = dense_index(approved.select(F.col("ctn").alias("phone"), ntz_epoch_micros("log_timestamp").alias("at"), "id",
                                           F.col("log_timestamp").alias("approved_at")), ["phone", "at", "id"], "place", 1)
    numbered = stored(numbered.drop("id"), "approvals")
    starts = numbered.groupBy("phone").agg((F.min("place") - 1).alias("before"))
    return stored(numbered.join(starts, "phone"), "approval-marks")


def approved_before(listings: DataFrame, marks: DataFrame) -> DataFrame:
    """``listings`` (phone, datetime, ...) of phones that were approved at or
    before their datetime, with ``approvals`` (how often) and
    ``last_approved_at``.

    The last approval before a listing is found in one order of both by phone
    and time; its place gives the count. No listing meets more than one approval.
    """
    events = listings.withColumn("at", ntz_epoch_micros("datetime")).unionByName(
        marks.select("phone", "at", "place"), allowMissingColumns=True)
    found = latest_at_or_before(events, "phone", "at", "place", name="last").where("place IS NULL AND last IS NOT NULL")
    counts = marks.select(F.col("place").alias("last"), (F.col("place") - F.col("before")).alias("approvals"),
                          F.col("approved_at").alias("last_approved_at"))
    return found.drop("at", "place").join(counts, "last").drop("last")
