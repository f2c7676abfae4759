"""Request stream health, audit-log and customer reports over
purchase_requests, request_log and blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonecredit.constants import REASON_BLACKLIST, RESULT_APPROVED, RESULT_REJECTED
from phonecredit.functions.jsonvalue import with_parsed_request
from phonecredit.functions.timefmt import ntz_epoch_micros, utc_date
from phonecredit.operators import decisions as ops
from phonecredit.operators.components import linked_to_blacklist, phone_components
from phonecredit.operators.fences import computed_once
from phonecredit.operators.joins import broadcast_if_bounded, left_lookup
from phonecredit.operators.latency import latency_by_day
from phonecredit.operators.layout import spread_rows
from phonecredit.operators.ranking import latest_at_or_before, running_max_before
from phonecredit.plans.decisions import DECIDED_REQUESTS_CTE, decided, parsed_requests
from phonecredit.sources.tables import read_table

NO_PHONE = "None"  # what the audit log holds for a request without a phone


def _requests(spark, base):
    return read_table(spark, base, "purchase_requests")


def late_request_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests received before some request with a smaller id, and by how much."""
    distinct = _requests(spark, base).select("request_id", F.unix_micros("received_at").alias("at")) \
        .dropDuplicates(["request_id"])
    # As a number, a time keeps its instant whatever the session's time zone.
    late = running_max_before(distinct, "request_id", "at", name="latest").where("at < latest")
    return late.select("request_id", F.timestamp_micros("at").alias("received_at"),
                       ((F.col("latest") - F.col("at")) / F.lit(1e6)).alias("lateness_seconds"))


def duplicate_request_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Requests delivered more than once, with their number of copies."""
    return (_requests(spark, base).groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
            .where(F.col("copies") >= 2))


def decision_latency_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily time from a request's receipt to its answer: median, 95th percentile,
    worst, and the share left unanswered."""
    return latency_by_day(_requests(spark, base), read_table(spark, base, "request_answers"))


def audit_log_daily(spark: SparkSession, base: str) -> DataFrame:
    """Audit-log rows and distinct phones per day and result."""
    log = read_table(spark, base, "request_log")
    phone = F.when(F.col("ctn") != NO_PHONE, F.col("ctn"))
    return (log.groupBy(F.to_date("log_timestamp").alias("day"), "result")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(phone).alias("phones")))


def audit_repeat_rejections(spark: SparkSession, base: str, at_least: int = 3) -> DataFrame:
    """Phones rejected three or more times in the audit log."""
    log = read_table(spark, base, "request_log").where(
        F.col("ctn").isNotNull() & (F.col("ctn") != NO_PHONE))
    rejected = F.col("result") == RESULT_REJECTED
    ts = F.when(rejected, F.col("log_timestamp"))
    return (log.groupBy("ctn")
            .agg(F.count_if(rejected).alias("rejections"),
                 F.count_if(F.col("result") == RESULT_APPROVED).alias("approvals"),
                 F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))
            .where(F.col("rejections") >= at_least)
            .select("ctn", "rejections", "approvals", "first_at", "last_at"))


def approx_distinct_requesters_by_day(spark: SparkSession, base: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct phones with valid requests per UTC day (HyperLogLog++).
    Copies of a request cannot change a distinct count, so they are not removed."""
    raw = spread_rows(_requests(spark, base).select("request_id", "url", "body", "received_at"),
                      ["request_id"])
    valid = computed_once(with_parsed_request(raw)).where(
        F.col("problem").isNull() & F.col("ctn").isNotNull())
    return (valid.groupBy(utc_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("ctn", relative_error).cast("double").alias("phones")))


def approx_income_quantiles_by_model(spark: SparkSession, base: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of income per requested model."""
    valid = ops.valid_requests(parsed_requests(spark, base)).where(F.col("income").isNotNull())
    ids = broadcast_if_bounded(read_table(spark, base, "smartphones").select("smartphone_id"))
    q = F.percentile_approx("income", [0.5, 0.9], accuracy)
    return (valid.join(ids, "smartphone_id", "left_semi")
            .groupBy("smartphone_id")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("smartphone_id", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def replay_decisions_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Decide again counting only blacklist rows listed at or before receipt.

    A phone counts from its earliest listing time on, so the blacklist reduces
    to one (phone, first listing) row per phone and the check stays an
    equi-join plus a comparison. Both decisions come from one parse and one
    pass of the rules.
    """
    blacklist = read_table(spark, base, "blacklist")
    firsts = (blacklist.where(F.col("phone").isNotNull() & F.col("datetime").isNotNull())
              .groupBy("phone").agg(F.min(ntz_epoch_micros("datetime")).alias("_first"))
              .withColumnRenamed("phone", "_first_phone"))
    flagged = ops.flag_blacklisted(parsed_requests(spark, base), blacklist)
    as_of = (left_lookup(flagged, firsts, "ctn", "_first_phone")
             .withColumn("_listed_then",
                         F.coalesce(F.col("_first") <= F.unix_micros("received_at"), F.lit(False))))
    priced = ops.lookup_price(as_of, read_table(spark, base, "smartphones"))
    now_rules = ops.rule_columns(F.col("blacklisted"))
    then_rules = ops.rule_columns(F.col("_listed_then"))
    both = priced.select(
        "request_id",
        then_rules["result"].alias("result"), then_rules["reason"].alias("reason"),
        then_rules["error"].alias("error"),
        now_rules["result"].alias("_result_now"), now_rules["reason"].alias("_reason_now"))
    changed = ~(F.col("result").eqNullSafe(F.col("_result_now"))
                & F.col("reason").eqNullSafe(F.col("_reason_now")))
    return both.select("request_id", "result", "reason", "error", changed.alias("changed"))


def blacklist_listing_age_at_rejection(spark: SparkSession, base: str,
                                       bucket_days: int = 30) -> DataFrame:
    """How long before each blacklist rejection the phone was last listed.

    For every request rejected for the blacklist, the age is the time from the
    phone's latest listing at or before receipt (received_at read as UTC wall
    clock) to the receipt, in whole days, grouped into ``bucket_days`` bands;
    rejections whose phone was only listed later (or without a time) form the
    null band. Old bands argue for letting entries expire. The lookup is an
    as-of join done by ``latest_at_or_before``: no pairs of requests and
    listings, and no task holds all rows of a busy phone.
    """
    rejected = (decided(spark, base).where(F.col("reason") == REASON_BLACKLIST)
                .select(F.col("ctn").alias("phone"), F.unix_micros("received_at").alias("t"),
                        F.lit(None).cast("long").alias("listed"), "request_id"))
    listings = (read_table(spark, base, "blacklist")
                .where(F.col("phone").isNotNull() & F.col("datetime").isNotNull())
                .select("phone", ntz_epoch_micros("datetime").alias("t"),
                        ntz_epoch_micros("datetime").alias("listed"),
                        F.lit(None).cast("long").alias("request_id")))
    events = latest_at_or_before(rejected.unionByName(listings), "phone", "t", "listed")
    ages = events.where(F.col("request_id").isNotNull()).withColumn(
        "age_days", F.floor((F.col("t") - F.col("latest")) / F.lit(86_400_000_000)))
    band = (F.floor(F.col("age_days") / F.lit(bucket_days)) * F.lit(bucket_days)).cast("int")
    return (ages.groupBy(band.alias("age_band_days"))
            .agg(F.count(F.lit(1)).alias("rejections"), F.count_distinct("phone").alias("phones")))


def link_phones_by_iin(spark: SparkSession, base: str) -> DataFrame:
    """Phones grouped into customers through shared national ids."""
    valid = ops.valid_requests(parsed_requests(spark, base))
    return phone_components(valid)


def extend_blacklist_by_iin(spark: SparkSession, base: str) -> DataFrame:
    """Phones not listed themselves but linked by national ids to a listed phone."""
    components = phone_components(ops.valid_requests(parsed_requests(spark, base)))
    listed = read_table(spark, base, "blacklist").where(F.col("phone").isNotNull()).select("phone")
    return linked_to_blacklist(components, listed)


# Expected-result SQL (DuckDB) for the exact reports above.
LATE_REQUEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at FROM purchase_requests),
m AS (
  SELECT request_id, received_at,
         max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM r
)
SELECT request_id, received_at,
       (epoch_us(latest) - epoch_us(received_at)) / 1e6 AS lateness_seconds
FROM m WHERE received_at < latest
"""

DUPLICATE_REQUEST_DELIVERIES_SQL = """
SELECT request_id, count(*) AS copies, min(received_at) AS received_at
FROM purchase_requests GROUP BY request_id HAVING count(*) >= 2
"""

AUDIT_LOG_DAILY_SQL = """
SELECT CAST(log_timestamp AS DATE) AS day, result, count(*) AS row_count,
       count(DISTINCT ctn) FILTER (WHERE ctn <> 'None') AS phones
FROM request_log GROUP BY 1, 2
"""

AUDIT_REPEAT_REJECTIONS_SQL = """
SELECT ctn, count(*) FILTER (WHERE result = 'Отказ') AS rejections,
       count(*) FILTER (WHERE result = 'Одобрение') AS approvals,
       min(log_timestamp) FILTER (WHERE result = 'Отказ') AS first_at,
       max(log_timestamp) FILTER (WHERE result = 'Отказ') AS last_at
FROM request_log WHERE ctn IS NOT NULL AND ctn <> 'None'
GROUP BY ctn HAVING count(*) FILTER (WHERE result = 'Отказ') >= 3
"""

REPLAY_DECISIONS_AS_OF_SQL = DECIDED_REQUESTS_CTE + """
, firsts AS (
  SELECT phone, min(datetime) AS first_listed FROM blacklist
  WHERE phone IS NOT NULL AND datetime IS NOT NULL GROUP BY phone
), p2 AS (
  SELECT j.*, coalesce(f.first_listed <= timezone('UTC', j.received_at), false) AS listed_then
  FROM joined j LEFT JOIN firsts f ON j.ctn = f.phone
), replay AS (
  SELECT request_id,
    CASE WHEN error IS NOT NULL THEN NULL
         WHEN listed_then THEN 'Отказ'
         WHEN NOT known OR price IS NULL OR income IS NULL THEN NULL
         WHEN CAST(price AS DOUBLE) / 12.0::DOUBLE >= income * 0.2::DOUBLE THEN 'Отказ'
         ELSE 'Одобрение' END AS result,
    CASE WHEN error IS NOT NULL THEN NULL
         WHEN listed_then THEN 'Клиент находится в черном списке'
         WHEN NOT known OR price IS NULL OR income IS NULL THEN NULL
         WHEN CAST(price AS DOUBLE) / 12.0::DOUBLE >= income * 0.2::DOUBLE
         THEN 'Клиент не имеет достаточный уровень дохода' END AS reason,
    CASE WHEN error IS NOT NULL THEN error
         WHEN listed_then THEN NULL
         WHEN NOT known THEN 'product'
         WHEN price IS NULL THEN 'price'
         WHEN income IS NULL THEN 'income' END AS error
  FROM p2
)
SELECT r.request_id, r.result, r.reason, r.error,
       (r.result IS DISTINCT FROM d.result OR r.reason IS DISTINCT FROM d.reason) AS changed
FROM replay r JOIN decided d USING (request_id)
"""

BLACKLIST_LISTING_AGE_AT_REJECTION_SQL = DECIDED_REQUESTS_CTE + """
, rejected AS (
  SELECT request_id, ctn, timezone('UTC', received_at) AS t FROM decided
  WHERE reason = 'Клиент находится в черном списке'
), listings AS (
  SELECT phone, datetime AS listed FROM blacklist WHERE phone IS NOT NULL AND datetime IS NOT NULL
), aged AS (
  SELECT r.request_id, r.ctn,
         CAST(floor((epoch_us(r.t) - epoch_us(l.listed)) / 86400000000) AS BIGINT) AS age_days
  FROM rejected r ASOF LEFT JOIN listings l ON r.ctn = l.phone AND r.t >= l.listed
)
SELECT CAST(floor(age_days / 30) * 30 AS INTEGER) AS age_band_days, count(*) AS rejections,
       count(DISTINCT ctn) AS phones
FROM aged GROUP BY 1
"""

DECISION_LATENCY_BY_DAY_SQL = """
WITH r AS (
  SELECT request_id, any_value(received_at) AS received_at FROM purchase_requests GROUP BY request_id
), answered AS (
  SELECT r.request_id, r.received_at, min(responded_at) AS answered_at
  FROM r LEFT JOIN request_answers a ON r.request_id = a.request_id AND a.responded_at >= r.received_at
  GROUP BY r.request_id, r.received_at
), late AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(answered_at) - epoch_us(received_at)) / CAST(1000000 AS DOUBLE) AS seconds FROM answered
), lists AS (
  SELECT day, count(*) AS requests, count(seconds) AS n,
         list_sort(list(seconds) FILTER (WHERE seconds IS NOT NULL)) AS sorted FROM late GROUP BY day
)
SELECT day, requests, (requests - n) / CAST(requests AS DOUBLE) AS unanswered_share,
       sorted[(n + 1) // 2] AS p50_seconds, sorted[(19 * n + 19) // 20] AS p95_seconds, sorted[n] AS max_seconds
FROM lists
"""
