"""Corpus jobs over the stored tables of one folder.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``documents.parquet`` and the other tables, and returns one DataFrame. They
apply the operators of this package with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonecredit.llm.bpe import round_trip
from phonecredit.llm.language import predict_languages
from phonecredit.llm.line_dedup import repeated_line_runs
from phonecredit.llm.mixing import mix_sources
from phonecredit.llm.near_copies import near_copies
from phonecredit.llm.packing import pack_documents
from phonecredit.llm.passages import repeated_passages
from phonecredit.llm.quality import quality_rules
from phonecredit.llm.token_files import read_token_table, with_ids_crc32, write_token_table
from phonecredit.llm.vector_codes import compressed_vectors
from phonecredit.llm.vector_copies import vector_copies
from phonecredit.llm.window_dedup import remove_repeated_windows
from phonecredit.session import work_dir
from phonecredit.sources.tables import read_table


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` (default: byte-level BPE) in ``folder`` (by default TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as a token table; report each one's place and checksum."""
    path = work_dir(spark, "tokens")
    write_token_table(read_table(spark, base_dir, "documents"), path, tokenizer_definition())
    return with_ids_crc32(read_token_table(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(read_table(spark, base_dir, "documents"), tokenizer_definition())


def repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left of each document once every repeated 35-word window is gone."""
    cut = remove_repeated_windows(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by links of at least 80 % shared 5-word shingles."""
    return near_copies(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, with a third held out of the fit."""
    return predict_languages(read_table(spark, base_dir, "documents"))


def copied_line_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of lines in documents that are copies of earlier ones."""
    return repeated_line_runs(read_table(spark, base_dir, "documents"))


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings grouped by links of a cosine of at least 0.98."""
    return vector_copies(read_table(spark, base_dir, "embeddings"))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(read_table(spark, base_dir, "documents"))


def trusted_documents(spark: SparkSession, base_dir: str, most: int = 5000) -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic, chosen by hash."""
    labels = read_table(spark, base_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return labels.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document."""
    return quality_rules(read_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as one byte per quarter, with codebooks fitted on all of them."""
    return compressed_vectors(read_table(spark, base_dir, "embeddings"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    definition = tokenizer_definition(name="word_bpe_49k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), definition).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
