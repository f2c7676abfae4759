"""How long requests wait for their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonecredit.functions.timefmt import utc_date
from phonecredit.operators.ranking import dense_index
from phonecredit.operators.storage import stored


def first_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """(request_id, received_at, answered_at), one row per request.

    Copies of a request count once. The answer is the earliest one that is not
    before the receipt, null if there is none; earlier times are clock errors.
    """
    once = requests.select("request_id", "received_at").dropDuplicates(["request_id"])
    told = answers.where("responded_at IS NOT NULL").select(F.col("request_id").alias("_answers"), "responded_at")
    matched = (F.col("request_id") == F.col("_answers")) & (F.col("responded_at") >= F.col("received_at"))
    return (once.join(told, matched, "left").groupBy("request_id", "received_at")
            .agg(F.min("responded_at").alias("answered_at")))


def latency_by_day(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per UTC day of receipt: requests, unanswered_share, and the median, 95th
    percentile and greatest latency in seconds (null without any answer).

    Percentiles are exact: the values at ranks ceil(n / 2) and ceil(19 n / 20).
    All days are sorted and numbered through together, so a day's requests are
    spread over many tasks.
    """
    waits = F.unix_micros("answered_at") - F.unix_micros("received_at")
    timed = stored(first_answers(requests, answers).select(utc_date("received_at").alias("day"), "request_id",
                                                           waits.alias("micros")), "latencies")
    days = timed.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.count("micros").alias("n"),
                                    F.max("micros").alias("most"))
    placed = dense_index(timed.where("micros IS NOT NULL"), ["day", "micros", "request_id"], name="at")
    placed = placed.select("day", "micros", "at")
    first = placed.groupBy("day").agg(F.min("at").alias("first"))
    ends = days.join(first, "day").select("day", F.inline(F.array(
        F.struct(F.lit("half").alias("rank"), (F.col("first") + F.expr("(n + 1) div 2") - 1).alias("at")),
        F.struct(F.lit("most").alias("rank"), (F.col("first") + F.expr("(19 * n + 19) div 20") - 1).alias("at")))))
    found = (placed.select("at", "micros").join(ends, "at").groupBy("day")
             .agg(F.max(F.when(F.col("rank") == "half", F.col("micros"))).alias("p50"),
                  F.max(F.when(F.col("rank") == "most", F.col("micros"))).alias("p95")))
    return days.join(found, "day", "left").select(
        "day", "requests", ((F.col("requests") - F.col("n")) / F.col("requests")).alias("unanswered_share"),
        (F.col("p50") / 1e6).alias("p50_seconds"), (F.col("p95") / 1e6).alias("p95_seconds"),
        (F.col("most") / 1e6).alias("max_seconds"))
