"""Token ids in Parquet files that training jobs can read selectively.

A token table holds its documents in ascending order of their ids. The tokens
are a list column with dictionary encoding, which stores an id in as many bits
as the row group's distinct ids need. Row groups and pages are small and carry
Parquet's page index, so a reader can fetch only some documents, or only the
columns that describe them.

Columns: the id, part (number of the file in the order of the table),
start_in_part (tokens before the document in its part), n_tokens, tokens.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from phonecredit.llm.bpe import TextEncoder, id_lists
from phonecredit.llm.words import slices

LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),  # room for every id of a vocabulary
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def write_token_table(docs: DataFrame, path: str, definition: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each and write a token table.

    A null text counts as empty, and rows with a null id come first. Rows that
    share an id are all written, in no set order. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id), F.col(text).alias("_text"))
    schema = StructType([docs.schema[0], StructField("part", IntegerType()), StructField("start_in_part", LongType()),
                         StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType()))])
    end = np.array([end_id], np.int32).tobytes()

    def encode(batches):
        encoder = TextEncoder(definition)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "_text"):
                found = [encoder.encode(t) + end for t in rows.column("_text").to_pylist()]
                sizes = np.array([len(f) // 4 for f in found])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(starts), pa.array(sizes),
                     id_lists(found)], schema.names)

    (docs.repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id)
     .mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """A token table with ``start``, the tokens of all documents before each.

    Only the columns that are used are read. The window runs over one row per
    part.
    """
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return (table.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("start_in_part") + F.col("offset")).drop("part", "start_in_part", "offset"))


def with_ids_crc32(table: DataFrame) -> DataFrame:
    """A token table with ids_crc32 in place of its tokens: the checksum of each
    document's ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in table.schema if f.name != "tokens"]

    def check(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            ids, offsets = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_pylist()
            sums = [crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())],
                                             [*(f.name for f in kept), "ids_crc32"])

    return table.mapInArrow(check, StructType([*kept, StructField("ids_crc32", LongType())]))
