"""Named tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` as ``<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as an object of it."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files.

    A table stored as a folder streams its files as they appear; a table stored
    as one file is picked out of ``base_dir`` by name. The schema is taken from
    the stored files, never inferred from data.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, stored = file_system(spark, path)
    if fs.getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
