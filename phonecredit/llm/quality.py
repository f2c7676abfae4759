"""Quality rules: simple text statistics and a likelihood ratio.

The ratio compares two models of hashed words and pairs of neighbouring words:
one of documents known to be good, one of the whole corpus. A text whose words
are much likelier in the corpus at large than in good text is rejected. Its
score is the mean log ratio over its words and pairs, so length does not matter,
and the verdict is a fixed threshold.

Everything is built-in functions; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.operators.fences import computed_once
from phonecredit.operators.storage import stored

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

SLOTS = 1 << 16
PRIOR = 1 << 12  # words' worth of trust in the corpus model where trusted text says little


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare != "", F.split(bare, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def _slot(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(SLOTS)).cast("int")


def slot_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(slot, ratio): the log of how much likelier the slot's words and pairs are
    in trusted documents than in the corpus.

    Counts cover every document. The trusted model leans on that of the corpus,
    so a slot that trusted documents say nothing about stays near 0 while they
    are few. ``trusted`` has one column, the ids of the
    trusted ones; it is broadcast, so its size must be bounded.
    """
    known = trusted.toDF("_trusted").distinct()
    words = computed_once(docs.join(F.broadcast(known), F.col(doc_id) == F.col("_trusted"), "left")
                          .select(F.col("_trusted").isNotNull().alias("good"), words_of(F.col(text)).alias("words")))
    # One row per word, made and hashed within generated code.
    places = (words.where(F.size("words") > 0)
              .select("good", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("at")))
    word, following = F.get("words", F.col("at") - 1), F.get("words", "at")
    slots = F.array(_slot(word), F.when(following.isNotNull(), _slot(word, following)))
    counts = (places.select("good", F.explode(slots).alias("slot")).where("slot IS NOT NULL")
              .groupBy("slot").agg(F.count_if("good").alias("good"), F.count(F.lit(1)).alias("all")))
    counts = stored(counts, "slot-counts")
    slots = (docs.sparkSession.range(SLOTS).withColumnRenamed("id", "slot").join(counts, "slot", "left")
             .na.fill(0, ["good", "all"]))
    every = slots.agg(F.sum("good").alias("n_good"), F.sum("all").alias("n_all")).first()
    every_share = (F.col("all") + 1) / (every["n_all"] + SLOTS)
    good_share = (F.col("good") + PRIOR * every_share) / (every["n_good"] + PRIOR)
    return slots.select("slot", (F.log(good_share) - F.log(every_share)).alias("ratio"))


def _repeat_words(starts: Column) -> Column:
    """Words covered by the 3-word windows that start at sorted ``starts``."""
    return F.aggregate(F.transform(starts, lambda at, i: F.when(i == 0, 3).otherwise(
        F.least(F.lit(3), at - F.get(starts, i - 1)))), F.lit(0), lambda total, n: total + n)


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.15, doc_id: str = "doc_id",
                  text: str = "text", carry: bool = False) -> DataFrame:
    """Statistics and verdict for every document.

    Result, one row per input row: the id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in 3-word windows found twice or more),
    base_failed (under 50 words, or over half of them repeated), score (mean log
    ratio; 0 without words) and kept. A null text has no words. Windows are told
    apart by 64-bit hashes. Other columns are ignored, but with ``carry`` the
    result also has ``row``, a struct of the whole input row.
    """
    # One number per slot, whatever the size of the corpus, read as a constant.
    ratios = [row.ratio for row in slot_ratios(docs, trusted, doc_id, text).orderBy("slot").collect()]
    ratios = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    words = F.col("words")
    carried = ["row"] if carry else []
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    first = computed_once(docs.select(
        F.col(doc_id).alias("id"), *([F.struct(*docs.columns).alias("row")] if carry else []),
        words_of(F.col(text)).alias("words"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(SYMBOL)), F.lit(0)).alias("n_symbols"),
        F.coalesce(F.size(lines) - F.size(F.array_distinct(lines)), F.lit(0)).alias("n_dup_lines")))
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    ratio = lambda *some: F.get(ratios, _slot(*some))
    score = F.aggregate(F.transform(words, lambda word, i: ratio(word) + F.when(
        i + 1 < F.size(words), ratio(word, F.get(words, i + 1))).otherwise(0.0)), F.lit(0.0), lambda total, one: total + one)
    second = computed_once(first.select(
        "id", *carried, "n_symbols", "n_dup_lines", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"), windows.alias("windows"),
        (score / F.greatest(2 * F.size("words") - 1, F.lit(1))).alias("score")))
    # Only texts with a repeated window need their windows sorted.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    third = computed_once(second.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows"))
    same = lambda w, i: (w["w"] == F.get("placed", i - 1)["w"]) | (w["w"] == F.get("placed", i + 1)["w"])
    repeats = F.sort_array(F.transform(F.filter("placed", lambda w, i: F.coalesce(same(w, i), F.lit(False))),
                                       lambda w: w["i"]))
    fourth = computed_once(third.withColumn("starts", repeats).drop("placed"))
    counted = fourth.withColumn("n_repeat_words", F.coalesce(_repeat_words(F.col("starts")), F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        F.col("id").alias(doc_id), *(F.col(c).cast("long").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"), *carried)
