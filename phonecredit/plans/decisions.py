"""Decision jobs and reports over purchase_requests, blacklist, smartphones
and request_log."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonecredit.constants import (DEFAULT_AUDIT_NOW, REASON_BLACKLIST, REASON_INCOME,
                                   RESULT_APPROVED, RESULT_REJECTED)
from phonecredit.functions.timefmt import utc_date
from phonecredit.operators import decisions as ops
from phonecredit.operators.joins import broadcast_if_bounded
from phonecredit.operators.offers_to_customers import affordable_alternatives as find_alternatives
from phonecredit.session import work_dir
from phonecredit.sources.appends import append_once, has_rows_stored
from phonecredit.sources.jdbc import append_table
from phonecredit.sources.tables import read_table


def parsed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct request of purchase_requests, parsed and typed, with its
    received_at."""
    raw = read_table(spark, base, "purchase_requests").select("request_id", "url", "body", "received_at")
    return ops.parse_requests(raw)


def decided(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct request with its decision or error, and its context columns."""
    return ops.decide(parsed_requests(spark, base), read_table(spark, base, "blacklist"),
                      read_table(spark, base, "smartphones"))


def parse_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct request typed, or with the problem that makes it unusable."""
    return parsed_requests(spark, base).select(*ops.PARSED_COLUMNS)


def flag_blacklisted(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests with whether, and how often, their phone is blacklisted."""
    valid = ops.valid_requests(parsed_requests(spark, base))
    return ops.flag_blacklisted(valid, read_table(spark, base, "blacklist")).select(
        "request_id", "ctn", "blacklisted", "hits")


def lookup_price(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests with whether the catalogue knows their product and its price."""
    valid = ops.valid_requests(parsed_requests(spark, base))
    return ops.lookup_price(valid, read_table(spark, base, "smartphones")).select(
        "request_id", "smartphone_id", "known", "price")


def check_affordability(spark: SparkSession, base: str) -> DataFrame:
    """Valid priced requests with an income, with the income rule's terms and verdict."""
    valid = ops.valid_requests(parsed_requests(spark, base))
    return ops.check_affordability(valid, read_table(spark, base, "smartphones"))


def count_blacklist_hits(spark: SparkSession, base: str) -> DataFrame:
    """Blacklist rows per phone, the lookup behind the blacklist decision."""
    return ops.blacklist_hits(read_table(spark, base, "blacklist"))


def decide_requests_rows(spark: SparkSession, base: str) -> DataFrame:
    """Decisions without the job's sinks: request_id, result, reason, error."""
    return decided(spark, base).select(*ops.DECISION_COLUMNS)


def run_decide_requests(spark: SparkSession, base: str, out_dir: str,
                        audit_table: str | None = None, now: str | None = None,
                        audit_jdbc: dict | None = None, run_id: str | None = None) -> DataFrame:
    """``decide_and_log`` over the stored tables under ``base``."""
    return decide_and_log(*(read_table(spark, base, name) for name in
                            ("purchase_requests", "blacklist", "smartphones", "request_log")),
                          out_dir, audit_table, now, audit_jdbc, run_id)


def decide_and_log(requests: DataFrame, blacklist: DataFrame, catalogue: DataFrame, request_log: DataFrame,
                   out_dir: str, audit_table: str | None = None, now: str | None = None,
                   audit_jdbc: dict | None = None, run_id: str | None = None) -> DataFrame:
    """The decision job: decide every request once and write each output from
    the stored decisions. Inputs may come from anywhere, a database included.

    Writes under ``out_dir``: ``decisions`` (all rows), ``quarantine`` (error
    rows), ``responses`` (one JSON response per decision) and appends audit rows
    to ``audit_table`` (default ``out_dir/audit``; see ``append_audit``),
    stamped ``now`` (default: the current time). With ``audit_jdbc`` (the
    arguments of ``sources.jdbc.append_table``: url, table, driver) the same
    rows are appended to a database table too. ``run_id`` (default: the name of
    ``out_dir``) names the run in the audit table. Returns the decisions read
    back.
    """
    spark = requests.sparkSession
    decisions_path = f"{out_dir}/decisions"
    parsed = ops.parse_requests(requests.select("request_id", "url", "body", "received_at"))
    ops.decide(parsed, blacklist, catalogue).write.mode("overwrite").parquet(decisions_path)
    stored = spark.read.parquet(decisions_path)
    stored.where(F.col("error").isNotNull()).select(
        F.lit("request").alias("stage"), F.col("request_id").cast("string").alias("ref"),
        "error", "url").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ops.render_responses(stored).write.mode("overwrite").parquet(f"{out_dir}/responses")
    logged = append_audit(stored, request_log, audit_table or f"{out_dir}/audit", run_id or _run_name(out_dir), now)
    if audit_jdbc:
        append_table(logged, **audit_jdbc)
    return stored.select(*ops.DECISION_COLUMNS)


def _run_name(out_dir: str) -> str:
    return out_dir.rstrip("/").rsplit("/", 1)[-1]


def append_audit(decisions: DataFrame, request_log: DataFrame, audit_table: str, run_id: str,
                 now: str | None = None) -> DataFrame:
    """Add one run's audit rows to the audit table (created when absent).

    Ids continue after the largest id in ``request_log`` and in the audit table.
    The table may hold rows of any other origin; they stay as they are. A run is
    logged once: running it again after a failure adds only what is missing.
    Returns the run's rows read back from the table.
    """
    spark = decisions.sparkSession
    last = ops.last_log_id(request_log)
    if has_rows_stored(spark, audit_table):
        last = max(last, ops.last_log_id(spark.read.parquet(audit_table)))
    return append_once(ops.audit_rows(decisions, last, ops.audit_clock(now)), audit_table, run_id)


def decide_requests(spark: SparkSession, base: str) -> DataFrame:
    """Run the decision job into a fresh work folder; return the decisions."""
    return run_decide_requests(spark, base, work_dir(spark, "decide_requests"), now=DEFAULT_AUDIT_NOW)


def render_responses(spark: SparkSession, base: str) -> DataFrame:
    """The JSON response of every decision."""
    return ops.render_responses(decided(spark, base))


def run_audit_rows(spark: SparkSession, base: str, audit_table: str,
                   now: str | None = None, run_id: str | None = None) -> DataFrame:
    """Append one audit row per decision to ``audit_table`` (see
    ``append_audit``). Give ``run_id`` so that a repeated run is logged once.
    Returns the appended rows."""
    return append_audit(decided(spark, base), read_table(spark, base, "request_log"), audit_table,
                        run_id or uuid.uuid4().hex, now)


def audit_rows(spark: SparkSession, base: str, now: str = DEFAULT_AUDIT_NOW) -> DataFrame:
    """Audit rows appended to a fresh audit table in a work folder."""
    return run_audit_rows(spark, base, f"{work_dir(spark, 'audit_rows')}/request_log", now)


def _outcome_counts() -> list[Column]:
    """Approvals and rejections by reason."""
    result, reason = F.col("result"), F.col("reason")
    return [
        F.count_if(result == RESULT_APPROVED).alias("approved"),
        F.count_if((result == RESULT_REJECTED) & (reason == REASON_BLACKLIST)).alias("rejected_blacklist"),
        F.count_if((result == RESULT_REJECTED) & (reason == REASON_INCOME)).alias("rejected_income"),
    ]


def decisions_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: requests, approvals, rejections by reason, errors and approval rate."""
    rows = decided(spark, base).withColumn("day", utc_date("received_at"))
    agg = rows.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), *_outcome_counts(),
                                  F.count_if(F.col("error").isNotNull()).alias("errors"))
    decided_n = F.col("approved") + F.col("rejected_blacklist") + F.col("rejected_income")
    return agg.select("day", "requests", "approved", "rejected_blacklist", "rejected_income", "errors",
                      F.when(decided_n > 0, F.col("approved") / decided_n).alias("approval_rate"))


def approval_rate_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue model: decisions, approvals, rejections by reason and approval rate."""
    rows = decided(spark, base).where(F.col("error").isNull() & F.col("known"))
    per_id = rows.groupBy("smartphone_id").agg(F.count(F.lit(1)).alias("decisions"), *_outcome_counts())
    catalogue = read_table(spark, base, "smartphones").select(
        "smartphone_id", "smartphone_brand", "smartphone_model")
    return per_id.join(catalogue, "smartphone_id").select(
        "smartphone_id", "smartphone_brand", "smartphone_model", "decisions", "approved",
        "rejected_blacklist", "rejected_income",
        (F.col("approved") / F.col("decisions")).alias("approval_rate"))


def rejection_reasons_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Rejections per brand and reason with each reason's share of the brand."""
    rows = decided(spark, base).where((F.col("result") == RESULT_REJECTED) & F.col("known"))
    catalogue = read_table(spark, base, "smartphones").select(
        "smartphone_id", F.col("smartphone_brand").alias("brand"))
    per = (rows.join(broadcast_if_bounded(catalogue), "smartphone_id")
           .groupBy("brand", "reason").agg(F.count(F.lit(1)).alias("rejections")))
    brand_total = F.sum("rejections").over(Window.partitionBy("brand"))
    return per.select("brand", "reason", "rejections",
                      (F.col("rejections") / brand_total).alias("share"))


def request_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unusable requests counted by the first problem found."""
    return (decided(spark, base).where(F.col("error").isNotNull())
            .groupBy(F.col("error").alias("kind")).agg(F.count(F.lit(1)).alias("requests")))


def unknown_product_requests(spark: SparkSession, base: str) -> DataFrame:
    """Product ids that valid requests ask for but the catalogue lacks, with their demand."""
    rows = decided(spark, base).where(
        F.col("smartphone_id").isNotNull() & ~F.col("known")
        & (F.col("error").isNull() | (F.col("error") == "product")))
    return rows.groupBy("smartphone_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ctn").alias("phones"),
        F.count_if(F.col("reason") == REASON_BLACKLIST).alias("blacklisted"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))


def top_requested_models(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The 20 catalogue models asked for most often."""
    valid = ops.valid_requests(parsed_requests(spark, base))
    catalogue = read_table(spark, base, "smartphones").select(
        "smartphone_id", "smartphone_brand", "smartphone_model")
    counts = valid.groupBy("smartphone_id").agg(F.count(F.lit(1)).alias("requests"))
    ranked = (counts.join(catalogue, "smartphone_id")
              .orderBy(F.col("requests").desc(), F.col("smartphone_id").asc())
              .limit(top))
    w = Window.orderBy(F.col("requests").desc(), F.col("smartphone_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "smartphone_id",
                         "smartphone_brand", "smartphone_model", "requests")


def top_requesting_phones(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The 100 phones sending the most valid requests, with their outcomes."""
    rows = decided(spark, base).where(F.col("ctn").isNotNull())
    per = rows.groupBy("ctn").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("result") == RESULT_APPROVED).alias("approved"),
        F.count_if(F.col("result") == RESULT_REJECTED).alias("rejected"))
    best = per.orderBy(F.col("requests").desc(), F.col("ctn").asc()).limit(top)
    w = Window.orderBy(F.col("requests").desc(), F.col("ctn").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "ctn", "requests",
                       "approved", "rejected")


def latest_decision_per_phone(spark: SparkSession, base: str) -> DataFrame:
    """Each phone's most recent decision and how many it has."""
    return ops.latest_decisions(parsed_requests(spark, base), read_table(spark, base, "blacklist"),
                                read_table(spark, base, "smartphones"))


def catalogue_coverage_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of receipt: valid requests, how many name a catalogue id,
    how many of those have a price, and the priced share. A falling share
    means the catalogue lags behind what customers ask for."""
    valid = ops.lookup_price(ops.valid_requests(parsed_requests(spark, base)),
                             read_table(spark, base, "smartphones"))
    per_day = valid.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("known")).alias("known"),
        F.count_if(F.col("known") & F.col("price").isNotNull()).alias("priced"))
    return per_day.withColumn("priced_share", F.col("priced") / F.col("requests"))


def income_bands_by_result(spark: SparkSession, base: str, width: int = 50_000) -> DataFrame:
    """Decisions per 50,000-wide band of declared income, result and reason."""
    rows = decided(spark, base).where(F.col("error").isNull() & F.col("income").isNotNull())
    band = F.try_multiply(F.floor(F.col("income") / F.lit(float(width))), F.lit(width).cast("long"))
    return (rows.groupBy(band.alias("band"), "result", "reason")
            .agg(F.count(F.lit(1)).alias("requests")))


def affordable_alternatives(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For each request rejected for income, the three dearest phones the customer could afford."""
    return find_alternatives(decided(spark, base), read_table(spark, base, "smartphones"), k)


def compare_credit_terms(spark: SparkSession, base: str, months: tuple[int, ...] = (6, 12, 18, 24),
                         shares: tuple[float, ...] = (0.1, 0.2, 0.3)) -> DataFrame:
    """How many requests, for what total price, each pair of credit terms would approve."""
    return ops.outcomes_by_terms(decided(spark, base), months, shares)


def raised_income_after_rejection(spark: SparkSession, base: str) -> DataFrame:
    """Approvals that followed a rejection for income by declaring a higher one."""
    return ops.raised_incomes(decided(spark, base))


# Expected-result SQL (DuckDB) for the decision queries, over tables registered as
# views under their own names. Tests compare each query with its statement.
DECIDED_REQUESTS_CTE = r"""
WITH raw AS (
  SELECT request_id, any_value(url) AS url, any_value(body) AS body,
         any_value(received_at) AS received_at
  FROM purchase_requests GROUP BY request_id
), valid_json AS (
  SELECT request_id, url, received_at,
         CASE WHEN json_valid(body) THEN body END AS body FROM raw
), typed AS (
  SELECT request_id, url, received_at,
         CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
         coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM valid_json
), fields AS (
  SELECT request_id, url, received_at, is_obj,
    CASE WHEN is_obj THEN list_sort(json_keys(body)) END AS keys,
    CASE WHEN is_obj THEN json_type(body, '$.ctn') END AS t_ctn,
    CASE WHEN is_obj THEN json_extract_string(body, '$.ctn') END AS s_ctn,
    CASE WHEN is_obj THEN json_type(body, '$.smartphoneID') END AS t_sid,
    CASE WHEN is_obj THEN json_extract_string(body, '$.smartphoneID') END AS s_sid,
    CASE WHEN is_obj THEN json_type(body, '$.income') END AS t_inc,
    CASE WHEN is_obj THEN json_extract_string(body, '$.income') END AS s_inc,
    CASE WHEN is_obj THEN json_extract_string(body, '$.iin') END AS s_iin,
    CASE WHEN is_obj THEN json_extract_string(body, '$.creationDate') END AS s_cd
  FROM typed
), conv AS (
  SELECT *,
    CASE WHEN t_ctn IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN s_ctn END AS ctn_v,
    CASE WHEN t_sid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_sid AS BIGINT)
         WHEN t_sid = 'VARCHAR' AND regexp_full_match(s_sid, '[0-9]+') THEN TRY_CAST(s_sid AS BIGINT)
    END AS sid_v,
    CASE WHEN t_inc IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_inc AS DOUBLE)
         WHEN t_inc = 'VARCHAR'
              AND regexp_full_match(s_inc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(s_inc) AS DOUBLE)
    END AS inc_v
  FROM fields
), checked AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'json'
         WHEN keys <> ['creationDate', 'ctn', 'iin', 'income', 'smartphoneID'] THEN 'keys'
         WHEN length(url) > 255 THEN 'url'
         WHEN ctn_v IS NULL OR length(ctn_v) > 10 THEN 'ctn'
         WHEN NOT ((sid_v IS NOT NULL OR t_sid = 'NULL') AND (inc_v IS NOT NULL OR t_inc = 'NULL')) THEN 'type'
    END AS problem
  FROM conv
), parsed AS (
  SELECT request_id, url, received_at,
    CASE WHEN problem IS NULL THEN ctn_v END AS ctn,
    CASE WHEN problem IS NULL THEN s_iin END AS iin,
    CASE WHEN problem IS NULL THEN sid_v END AS smartphone_id,
    CASE WHEN problem IS NULL THEN inc_v END AS income,
    CASE WHEN problem IS NULL THEN s_cd END AS creation_date,
    problem AS error
  FROM checked
), hits AS (
  SELECT phone, count(*) AS hits FROM blacklist WHERE phone IS NOT NULL GROUP BY phone
), joined AS (
  SELECT p.*, coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) > 0 AS blacklisted,
         s.smartphone_id IS NOT NULL AS known, s.smartphone_price AS price
  FROM parsed p
  LEFT JOIN hits h ON p.ctn = h.phone
  LEFT JOIN smartphones s ON p.smartphone_id = s.smartphone_id
), decided AS (
  SELECT request_id, url, received_at, ctn, smartphone_id, income, hits, blacklisted, known, price,
    CASE WHEN error IS NOT NULL THEN error
         WHEN blacklisted THEN NULL
         WHEN NOT known THEN 'product'
         WHEN price IS NULL THEN 'price'
         WHEN income IS NULL THEN 'income' END AS error,
    CASE WHEN error IS NOT NULL THEN NULL
         WHEN blacklisted THEN 'Отказ'
         WHEN NOT known OR price IS NULL OR income IS NULL THEN NULL
         WHEN CAST(price AS DOUBLE) / CAST(12 AS DOUBLE) >= income * CAST(0.2 AS DOUBLE) THEN 'Отказ'
         ELSE 'Одобрение' END AS result,
    CASE WHEN error IS NOT NULL THEN NULL
         WHEN blacklisted THEN 'Клиент находится в черном списке'
         WHEN NOT known OR price IS NULL OR income IS NULL THEN NULL
         WHEN CAST(price AS DOUBLE) / CAST(12 AS DOUBLE) >= income * CAST(0.2 AS DOUBLE)
         THEN 'Клиент не имеет достаточный уровень дохода' END AS reason
  FROM joined
)
"""

PARSE_REQUESTS_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id, url, ctn, iin, smartphone_id, income, creation_date, error FROM parsed
"""

DECIDE_REQUESTS_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id, result, reason, error FROM decided
"""

COUNT_BLACKLIST_HITS_SQL = """
SELECT phone, count(*) AS hits FROM blacklist WHERE phone IS NOT NULL GROUP BY phone
"""

FLAG_BLACKLISTED_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id, ctn, blacklisted, hits FROM joined WHERE error IS NULL
"""

LOOKUP_PRICE_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id, smartphone_id, known, price FROM joined WHERE error IS NULL
"""

CHECK_AFFORDABILITY_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id, price, income,
       CAST(price AS DOUBLE) / 12.0::DOUBLE AS monthly,
       income * 0.2::DOUBLE AS cap,
       CAST(price AS DOUBLE) / 12.0::DOUBLE < income * 0.2::DOUBLE AS affordable
FROM joined WHERE error IS NULL AND price IS NOT NULL AND income IS NOT NULL
"""

DECISIONS_BY_DAY_SQL = DECIDED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS requests,
       count(*) FILTER (WHERE result = 'Одобрение') AS approved,
       count(*) FILTER (WHERE reason = 'Клиент находится в черном списке') AS rejected_blacklist,
       count(*) FILTER (WHERE reason = 'Клиент не имеет достаточный уровень дохода') AS rejected_income,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors,
       CASE WHEN count(*) FILTER (WHERE result IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE result = 'Одобрение')::DOUBLE
                 / count(*) FILTER (WHERE result IS NOT NULL) END AS approval_rate
FROM decided GROUP BY 1
"""

APPROVAL_RATE_BY_MODEL_SQL = DECIDED_REQUESTS_CTE + """
SELECT d.smartphone_id, s.smartphone_brand, s.smartphone_model,
       count(*) AS decisions,
       count(*) FILTER (WHERE result = 'Одобрение') AS approved,
       count(*) FILTER (WHERE reason = 'Клиент находится в черном списке') AS rejected_blacklist,
       count(*) FILTER (WHERE reason = 'Клиент не имеет достаточный уровень дохода') AS rejected_income,
       count(*) FILTER (WHERE result = 'Одобрение')::DOUBLE / count(*) AS approval_rate
FROM decided d JOIN smartphones s ON d.smartphone_id = s.smartphone_id
WHERE d.error IS NULL
GROUP BY d.smartphone_id, s.smartphone_brand, s.smartphone_model
"""

REJECTION_REASONS_BY_BRAND_SQL = DECIDED_REQUESTS_CTE + """
, per AS (
  SELECT s.smartphone_brand AS brand, d.reason, count(*) AS rejections
  FROM decided d JOIN smartphones s ON d.smartphone_id = s.smartphone_id
  WHERE d.result = 'Отказ' GROUP BY 1, 2
)
SELECT brand, reason, rejections,
       rejections::DOUBLE / sum(rejections) OVER (PARTITION BY brand) AS share
FROM per
"""

REQUEST_ERROR_SUMMARY_SQL = DECIDED_REQUESTS_CTE + """
SELECT error AS kind, count(*) AS requests FROM decided WHERE error IS NOT NULL GROUP BY 1
"""

UNKNOWN_PRODUCT_REQUESTS_SQL = DECIDED_REQUESTS_CTE + """
SELECT j.smartphone_id, count(*) AS requests, count(DISTINCT j.ctn) AS phones,
       count(*) FILTER (WHERE j.blacklisted) AS blacklisted,
       min(j.received_at) AS first_at, max(j.received_at) AS last_at
FROM joined j
WHERE j.error IS NULL AND j.smartphone_id IS NOT NULL AND NOT j.known
GROUP BY j.smartphone_id
"""

TOP_REQUESTED_MODELS_SQL = DECIDED_REQUESTS_CTE + """
, per AS (
  SELECT p.smartphone_id, count(*) AS requests FROM parsed p
  WHERE p.error IS NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, per.smartphone_id) AS INTEGER) AS rank,
       per.smartphone_id, s.smartphone_brand, s.smartphone_model, requests
FROM per JOIN smartphones s ON per.smartphone_id = s.smartphone_id
QUALIFY rank <= 20
"""

TOP_REQUESTING_PHONES_SQL = DECIDED_REQUESTS_CTE + """
, per AS (
  SELECT ctn, count(*) AS requests,
         count(*) FILTER (WHERE result = 'Одобрение') AS approved,
         count(*) FILTER (WHERE result = 'Отказ') AS rejected
  FROM decided WHERE ctn IS NOT NULL GROUP BY ctn
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ctn) AS INTEGER) AS rank,
       ctn, requests, approved, rejected
FROM per QUALIFY rank <= 100
"""

LATEST_DECISION_PER_PHONE_SQL = DECIDED_REQUESTS_CTE + """
SELECT ctn, request_id, received_at, result, reason,
       count(*) OVER (PARTITION BY ctn) AS decisions
FROM decided WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY ctn ORDER BY received_at DESC, request_id DESC) = 1
"""

INCOME_BANDS_BY_RESULT_SQL = DECIDED_REQUESTS_CTE + """
SELECT CAST(floor(income / 50000.0) * 50000 AS BIGINT) AS band, result, reason, count(*) AS requests
FROM decided WHERE error IS NULL AND income IS NOT NULL GROUP BY 1, 2, 3
"""

AUDIT_ROWS_SQL = DECIDED_REQUESTS_CTE + """
SELECT (SELECT coalesce(max(id), 0) FROM request_log)
         + row_number() OVER (ORDER BY request_id) AS id,
       url, ctn, result, TIMESTAMP '2026-07-01 00:00:00' AS log_timestamp
FROM decided WHERE error IS NULL
"""

RENDER_RESPONSES_SQL = DECIDED_REQUESTS_CTE + """
SELECT request_id,
       CASE WHEN reason IS NULL THEN json_object('result', result)
            ELSE json_object('result', result, 'reason', reason) END::VARCHAR AS response
FROM decided WHERE error IS NULL
"""

CATALOGUE_COVERAGE_BY_DAY_SQL = DECIDED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE known) AS known,
       count(*) FILTER (WHERE known AND price IS NOT NULL) AS priced,
       (count(*) FILTER (WHERE known AND price IS NOT NULL))::DOUBLE / count(*) AS priced_share
FROM joined WHERE error IS NULL GROUP BY 1
"""

AFFORDABLE_ALTERNATIVES_SQL = DECIDED_REQUESTS_CTE + """
, incomes AS (
  SELECT DISTINCT income FROM decided WHERE reason = 'Клиент не имеет достаточный уровень дохода'
), ranked AS (
  SELECT i.income, s.*, row_number() OVER (PARTITION BY i.income ORDER BY smartphone_price DESC, smartphone_id) AS rank
  FROM incomes i JOIN smartphones s
    ON CAST(smartphone_price AS DOUBLE) / CAST(12 AS DOUBLE) < i.income * CAST(0.2 AS DOUBLE)
  WHERE smartphone_brand IS NOT NULL AND smartphone_model IS NOT NULL AND smartphone_price IS NOT NULL
)
SELECT d.request_id, CAST(rank AS INTEGER) AS rank, r.smartphone_id, smartphone_brand, smartphone_model, smartphone_price
FROM decided d JOIN ranked r ON d.income = r.income
WHERE rank <= 3 AND reason = 'Клиент не имеет достаточный уровень дохода'
"""

COMPARE_CREDIT_TERMS_SQL = DECIDED_REQUESTS_CTE + """
, terms AS (
  SELECT months, CAST(share AS DOUBLE) AS share
  FROM (VALUES (6), (12), (18), (24)) m(months), (VALUES (0.1), (0.2), (0.3)) s(share)
), outcomes AS (
  SELECT months, share, blacklisted, d.price, CAST(d.price AS DOUBLE) / CAST(months AS DOUBLE) < income * share AS fits
  FROM terms LEFT JOIN decided d ON d.error IS NULL
)
SELECT months, share, count(*) FILTER (WHERE NOT blacklisted AND fits) AS approved,
       count(*) FILTER (WHERE blacklisted) AS rejected_blacklist,
       count(*) FILTER (WHERE NOT blacklisted AND NOT fits) AS rejected_income,
       CAST(coalesce(sum(price) FILTER (WHERE NOT blacklisted AND fits), 0) AS BIGINT) AS approved_value
FROM outcomes GROUP BY months, share
"""

RAISED_INCOME_AFTER_REJECTION_SQL = DECIDED_REQUESTS_CTE + """
, series AS (
  SELECT *, lag(request_id) OVER w AS rejected_request_id, lag(income) OVER w AS rejected_income,
         lag(reason) OVER w AS last_reason, lag(received_at) OVER w AS last_at
  FROM decided WHERE error IS NULL
  WINDOW w AS (PARTITION BY ctn, smartphone_id ORDER BY received_at, request_id)
)
SELECT request_id, ctn, smartphone_id, income, rejected_request_id, rejected_income,
       (epoch_us(received_at) - epoch_us(last_at)) / CAST(1000000 AS DOUBLE) AS waited_seconds
FROM series WHERE result = 'Одобрение' AND last_reason = 'Клиент не имеет достаточный уровень дохода'
"""
