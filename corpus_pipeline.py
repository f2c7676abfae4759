"""Clean, mix and encode a corpus for training.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; ``run``
writes what a stage returns and gives it to the next one. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonecredit.llm.bpe import with_token_ids
from phonecredit.llm.line_dedup import remove_line_runs, repeated_line_runs
from phonecredit.llm.mixing import mix_sources
from phonecredit.llm.near_copies import near_copies
from phonecredit.llm.quality import quality_rules
from phonecredit.llm.queries import tokenizer_definition, trusted_documents
from phonecredit.operators.storage import stored
from phonecredit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, with or without an id."""
    return quality_rules(docs, trusted_documents(spark, base_dir), carry=True).where("kept").select("row.*")


def drop_copied_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete runs of lines that are copies of earlier ones."""
    return remove_line_runs(docs, repeated_line_runs(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document of least id in every group of near copies, once.

    Rows that share an id are copies. Documents without an id all stay.
    """
    others = near_copies(docs).where("component_id < doc_id").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).join(others, "doc_id", "left_anti")
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    Documents without an id are numbered, so that each is taken on its own.
    """
    row = F.struct(*docs.columns).alias("row")
    unnamed = stored(docs.where("doc_id IS NULL").select(F.monotonically_increasing_id().alias("number"), row), "unnamed")
    named = docs.where("doc_id IS NOT NULL").select(F.lit(None).cast("long").alias("number"), row)
    keyed = named.union(unnamed).select(F.struct("row.doc_id", "number").alias("key"), "row")
    copies = (mix_sources(keyed.select("key", "row.source", "row.text"), doc_id="key").where("copies > 0")
              .groupBy("key").agg(F.max("copies").cast("int").alias("copies")))
    return (keyed.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return with_token_ids(docs.select("doc_id", "source", "lang", "text"), tokenizer_definition()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("lines", drop_copied_lines),
    ("near copies", keep_one_of_each),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
