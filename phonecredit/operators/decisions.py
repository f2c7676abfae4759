"""Purchase decisions: parse requests, flag the blacklist, look up prices,
apply the income rule, render responses and build audit rows.

Per-request lookups become two left joins against lookup tables reduced to one
row per key (phones with their blacklist hit counts, catalogue ids with
prices), so duplicate blacklist rows can never multiply requests. The lookups
are broadcast when proven small; otherwise ``left_lookup`` salts null keys so
unusable requests do not pile into one shuffle partition.

The rule order is fixed: a blacklisted phone is rejected first, even when the
product is unknown or the income unusable; an unknown product, a missing
price or a missing income is an error row; otherwise the income rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import (INCOME_SHARE, INSTALMENT_MONTHS, REASON_BLACKLIST,
                                   REASON_INCOME, RESULT_APPROVED, RESULT_REJECTED)
from phonecredit.functions.jsonvalue import with_parsed_request
from phonecredit.operators.fences import computed_once
from phonecredit.operators.joins import left_lookup
from phonecredit.operators.layout import spread_rows
from phonecredit.operators.ranking import dense_index, with_previous

PARSED_COLUMNS = ["request_id", "url", "ctn", "iin", "smartphone_id", "income",
                  "creation_date", "error"]
DECISION_COLUMNS = ["request_id", "result", "reason", "error"]
AUDIT_COLUMNS = ["id", "url", "ctn", "result", "log_timestamp"]


def parse_requests(raw: DataFrame) -> DataFrame:
    """Raw requests (request_id, url, body, ...) -> one typed row per request_id.

    The body is parsed first (a narrow step) and only the compact typed rows
    are shuffled to drop the copies. Columns other than ``body`` (such as
    ``received_at``) are carried along.
    """
    extra = [c for c in raw.columns if c not in ("request_id", "url", "body")]
    spread = spread_rows(raw.select("request_id", "url", "body", *extra), ["request_id"])
    parsed = with_parsed_request(spread).drop("body")
    # Copies of a request are identical rows, so a hash-based distinct over
    # the compact parsed columns removes them without sorting (and without a
    # second shuffle when the rows were spread by request_id). The barrier
    # after it keeps later filters from re-running the parse.
    typed = parsed.select("request_id", "url", "ctn", "iin", "smartphone_id", "income",
                          "creation_date", F.col("problem").alias("error"), *extra)
    # A stream keeps only the ids it has seen as de-duplication state.
    distinct = typed.dropDuplicates(["request_id"]) if typed.isStreaming else typed.distinct()
    return computed_once(distinct)


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Parsed requests without a parse problem."""
    return parsed.where(F.col("error").isNull())


def blacklist_hits(blacklist: DataFrame) -> DataFrame:
    """Blacklist rows per non-null phone (exact text); duplicates included."""
    return (blacklist.where(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.count(F.lit(1)).alias("hits")))


# A blacklist of more rows than this is about too large for Spark to broadcast.
HASHED_BLACKLIST_ROWS = 1_000_000


def flag_blacklisted(requests: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``blacklisted`` and ``hits`` (0 when the phone is not listed).

    The phones of a large blacklist are hashed, so that the requests of a busy
    phone stream past them; a sort-merge join would hold and sort them in one task.
    """
    hits = blacklist_hits(blacklist).withColumnsRenamed({"phone": "_bl_phone", "hits": "_bl_hits"})
    if blacklist.count() > HASHED_BLACKLIST_ROWS:
        hits = hits.hint("shuffle_hash")
    return (left_lookup(requests, hits, "ctn", "_bl_phone")
            .withColumn("hits", F.coalesce(F.col("_bl_hits"), F.lit(0)).cast("long"))
            .withColumn("blacklisted", F.col("hits") > 0)
            .drop("_bl_phone", "_bl_hits"))


def lookup_price(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``known`` (the id is in the catalogue) and its ``price``."""
    prices = catalogue.select(F.col("smartphone_id").alias("_cat_id"),
                              F.col("smartphone_price").alias("_cat_price"),
                              F.lit(True).alias("_cat_known"))
    return (left_lookup(requests, prices, "smartphone_id", "_cat_id")
            .withColumn("known", F.coalesce(F.col("_cat_known"), F.lit(False)))
            .withColumn("price", F.col("_cat_price"))
            .drop("_cat_id", "_cat_price", "_cat_known"))


def monthly_instalment(price: Column, months: int = INSTALMENT_MONTHS) -> Column:
    """One of the monthly instalments for a price, in doubles."""
    return price.cast("double") / F.lit(float(months))


def income_cap(income: Column, share: float = INCOME_SHARE) -> Column:
    """The share of income an instalment must stay below, in doubles."""
    return income.cast("double") * F.lit(float(share))


def is_affordable(price: Column, income: Column, months: int = INSTALMENT_MONTHS,
                  share: float = INCOME_SHARE) -> Column:
    """Twelve instalments must stay strictly below a fifth of income (doubles)."""
    return monthly_instalment(price, months) < income_cap(income, share)


def check_affordability(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Valid requests with a catalogue price and an income, with the rule's terms."""
    priced = lookup_price(requests, catalogue).where(
        F.col("price").isNotNull() & F.col("income").isNotNull())
    return priced.select("request_id", "price", "income",
                         monthly_instalment(F.col("price")).alias("monthly"),
                         income_cap(F.col("income")).alias("cap"),
                         is_affordable(F.col("price"), F.col("income")).alias("affordable"))


def rule_columns(listed: Column) -> dict[str, Column]:
    """error, result and reason of the decision rules, in their fixed order.

    Reads the parse problem from ``error`` and ``known``, ``price`` and
    ``income``; ``listed`` says whether the phone is on the blacklist.
    """
    problem = F.col("error")
    price, income = F.col("price"), F.col("income")
    error = (F.when(problem.isNotNull(), problem)
              .when(listed, F.lit(None).cast("string"))
              .when(~F.col("known"), F.lit("product"))
              .when(price.isNull(), F.lit("price"))
              .when(income.isNull(), F.lit("income")))
    unusable = problem.isNotNull() | (~listed & (~F.col("known") | price.isNull() | income.isNull()))
    affordable = is_affordable(price, income)
    result = (F.when(unusable, F.lit(None).cast("string"))
               .when(listed, F.lit(RESULT_REJECTED))
               .when(~affordable, F.lit(RESULT_REJECTED))
               .otherwise(F.lit(RESULT_APPROVED)))
    reason = (F.when(unusable, F.lit(None).cast("string"))
               .when(listed, F.lit(REASON_BLACKLIST))
               .when(~affordable, F.lit(REASON_INCOME)))
    return {"error": error, "result": result, "reason": reason}


def decide(parsed: DataFrame, blacklist: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Decide every parsed request.

    Output keeps the request's columns and adds hits, blacklisted, known,
    price, result and reason; ``error`` is set for unusable requests, whose
    result and reason are null.
    """
    flagged = lookup_price(flag_blacklisted(parsed, blacklist), catalogue)
    rules = rule_columns(F.col("blacklisted"))
    # result and reason read the parse problem, so they are computed before
    # error is replaced.
    return flagged.withColumns({"result": rules["result"], "reason": rules["reason"]}) \
        .withColumn("error", rules["error"])


def latest_decisions(parsed: DataFrame, blacklist: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each phone's most recent decision, by received_at and then request_id, and
    how many it has: ctn, request_id, received_at, result, reason, decisions.

    The blacklist treats all requests of a phone alike. They are therefore reduced
    to what holds if the phone is listed and what holds if it is not, and only
    that one row per phone meets the blacklist. The rows of a busy phone are
    reduced where they are and never gather in one task.
    """
    def summary(listed: bool) -> Column:
        rules = rule_columns(F.lit(listed))
        counts = rules["error"].isNull()
        decision = F.struct("request_id", "received_at", rules["result"].alias("result"), rules["reason"].alias("reason"))
        return F.struct(F.max_by(decision, F.when(counts, F.struct("received_at", "request_id"))).alias("latest"),
                        F.count_if(counts).alias("decisions"))

    priced = lookup_price(valid_requests(parsed), catalogue)
    phones = priced.groupBy("ctn").agg(summary(True).alias("if_listed"), summary(False).alias("if_not"))
    chosen = F.when(F.col("blacklisted"), F.col("if_listed")).otherwise(F.col("if_not"))
    return (flag_blacklisted(phones, blacklist).select("ctn", chosen.alias("c")).where("c.decisions > 0")
            .select("ctn", "c.latest.*", "c.decisions"))


def outcomes_by_terms(decided: DataFrame, months: Sequence[int], shares: Sequence[float]) -> DataFrame:
    """Outcomes of decided requests under every pair of credit terms.

    Result, one row per number of instalments and share of income: months, share,
    approved, rejected_blacklist, rejected_income and approved_value (sum of the
    approved prices). Only the income rule depends on the terms, so all pairs are
    counted side by side in one pass over the decisions.
    """
    ok = F.col("error").isNull()
    open_to_all = ok & ~F.col("blacklisted")
    counts = [F.count_if(ok & F.col("blacklisted")).alias("listed"), F.count_if(open_to_all).alias("others")]
    terms = [(m, s) for m in months for s in shares]
    for i, (m, s) in enumerate(terms):
        fits = open_to_all & is_affordable(F.col("price"), F.col("income"), m, s)
        counts += [F.count_if(fits).alias(f"n{i}"),
                   F.coalesce(F.sum(F.when(fits, F.col("price").cast("long"))), F.lit(0)).alias(f"value{i}")]
    rows = [F.struct(F.lit(m).alias("months"), F.lit(float(s)).alias("share"), F.col(f"n{i}").alias("approved"),
                     F.col("listed").alias("rejected_blacklist"), (F.col("others") - F.col(f"n{i}")).alias("rejected_income"),
                     F.col(f"value{i}").alias("approved_value")) for i, (m, s) in enumerate(terms)]
    return decided.agg(*counts).select(F.inline(F.array(*rows)))


def raised_incomes(decided: DataFrame) -> DataFrame:
    """Approvals whose direct predecessor, by the same phone for the same
    product, was rejected for income: the customer declared more the second time.

    ``decided`` also needs received_at, by which the decisions of a phone for a
    product follow each other, then by request_id.
    """
    series = decided.where("error IS NULL").select(
        "ctn", "smartphone_id", "received_at", "request_id", "income", "result", "reason")
    follows = with_previous(series, ["ctn", "smartphone_id"], ["received_at", "request_id"],
                            ["request_id", "income", "reason", "received_at"], F.col("result") == RESULT_APPROVED)
    waited = F.unix_micros("received_at") - F.unix_micros("previous.received_at")
    return follows.where(F.col("previous.reason") == REASON_INCOME).select(
        "request_id", "ctn", "smartphone_id", "income", F.col("previous.request_id").alias("rejected_request_id"),
        F.col("previous.income").alias("rejected_income"), (waited / 1e6).alias("waited_seconds"))


def render_responses(decisions: DataFrame) -> DataFrame:
    """JSON response per decision: result, and reason only when there is one."""
    return (decisions.where(F.col("error").isNull())
            .select("request_id", F.to_json(F.struct("result", "reason")).alias("response")))


def audit_rows(decisions: DataFrame, last_id: int, now: Column) -> DataFrame:
    """Audit rows of decisions, numbered last_id + 1, ... by request_id.

    ``now`` is the zoneless processing time in whole seconds (see
    ``audit_clock``); the reason is not logged.
    """
    decided = decisions.where(F.col("error").isNull()).select("request_id", "url", "ctn", "result")
    numbered = dense_index(decided, ["request_id"], name="id", start=last_id + 1)
    return numbered.select("id", "url", "ctn", "result", now.alias("log_timestamp"))


def audit_clock(text: str | None = None) -> Column:
    """A zoneless audit time in whole seconds: from text, or else the local
    time at which the rows are computed."""
    ts = F.localtimestamp() if text is None else F.to_timestamp_ntz(F.lit(text))
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.floor(F.second(ts)))


def last_log_id(request_log: DataFrame) -> int:
    """Largest id in an audit log, 0 when it is empty."""
    top = request_log.agg(F.max("id")).first()[0]
    return int(top) if top is not None else 0
