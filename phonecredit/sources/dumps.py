"""Packed blacklist dump files read straight from storage.

Small files can be read whole with ``read_dump_files``. Very large files are
read with ``PackedRecordsSource``, which cuts every file into ranges of whole
records so that one file is spread over many tasks.
"""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from phonecredit.constants import RECORD_WIDTH

# The reader travels to Python workers by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_dump_files(spark: SparkSession, path: str, pattern: str = "*.bin") -> DataFrame:
    """Read dump files into (file, written_at, content), the shape of the
    dumps table, with Spark's ``binaryFile`` source.

    One file becomes one row, so this suits files up to a few hundred
    megabytes (a row cannot exceed 2 GiB); the records are then cut by
    ``operators.blacklist.scan_fixed_width``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.col("path").alias("file"), F.col("modificationTime").alias("written_at"),
                        "content")


class _RecordRange(InputPartition):
    """Records ``first`` .. ``first + count - 1`` of one file."""

    def __init__(self, path: str, first: int, count: int):
        self.path, self.first, self.count = path, first, count


class PackedRecordsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.width = int(options.get("width", RECORD_WIDTH))
        self.split_records = int(options.get("recordsPerSplit", 4_000_000))
        self.batch_records = int(options.get("recordsPerBatch", 65_536))
        self.suffix = options.get("suffix", ".bin")

    def partitions(self):
        filesystem, root = pafs.FileSystem.from_uri(self.path)
        info = filesystem.get_file_info(root)
        if info.type == pafs.FileType.Directory:
            found = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
            files = [f for f in found if f.type == pafs.FileType.File and f.path.endswith(self.suffix)]
        else:
            files = [info]
        ranges = []
        for f in sorted(files, key=lambda f: f.path):
            records = f.size // self.width
            uri = self.path if info.type != pafs.FileType.Directory else \
                self.path.rstrip("/") + f.path[len(root.rstrip("/")):]
            for first in range(0, records, self.split_records):
                ranges.append(_RecordRange(uri, first, min(self.split_records, records - first)))
        return ranges or [_RecordRange(self.path, 0, 0)]

    def read(self, partition: _RecordRange):
        if partition.count == 0:
            return
        filesystem, path = pafs.FileSystem.from_uri(partition.path)
        with filesystem.open_input_file(path) as handle:
            done = 0
            while done < partition.count:
                n = min(self.batch_records, partition.count - done)
                start = partition.first + done
                data = handle.read_at(n * self.width, start * self.width)
                records = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(self.width), n, [None, pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.path] * n, pa.string()),
                     pa.array(range(start, start + n), pa.int64()), records],
                    names=["file", "record_index", "record"])
                done += n


class PackedRecordsSource(DataSource):
    """Whole records of packed files, split at record boundaries.

    ``spark.read.format("packed_records").load(path)`` gives (file,
    record_index, record) for every whole ``width``-byte record (default 21)
    of the files under ``path``; a trailing partial record is dropped. Each
    file is cut into ranges of ``recordsPerSplit`` records, so one very large
    file is read by many tasks; bytes are read directly at their offsets
    through Arrow's file systems (local, HDFS, S3 and others).
    """

    @classmethod
    def name(cls) -> str:
        return "packed_records"

    def schema(self) -> str:
        return "file string, record_index bigint, record binary"

    def reader(self, schema) -> DataSourceReader:
        return PackedRecordsReader(self.options)


def read_packed_records(spark: SparkSession, path: str, records_per_split: int = 4_000_000,
                        width: int = RECORD_WIDTH) -> DataFrame:
    """Records of the packed files under ``path`` via ``PackedRecordsSource``."""
    spark.dataSource.register(PackedRecordsSource)
    return (spark.read.format("packed_records").option("recordsPerSplit", str(records_per_split))
            .option("width", str(width)).load(path))
