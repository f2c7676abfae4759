"""Short codes for vectors: each part is replaced by its nearest codebook entry.

A vector's components become integers and are cut into a few equal parts, each
with a codebook of its own. Rounds of assigning every part to its nearest entry
and moving every entry to the mean of its parts fit the codebooks.

The distinct parts of a batch form a trie: sorted, those with equal leading
components stand together, and the squared distances to all entries, summed
over these components, are computed once for all of them. The trie is walked
depth first, a block of leaves at a time. A leaf's sums give its nearest entry,
and its components count as often as the part occurs.

All arithmetic is exact, so the result does not depend on how rows are spread.
"""

from __future__ import annotations

from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from phonecredit.operators.storage import stored

SCALE = 1024
# Components from this size on count as not finite, so that scaled ones fit 64 bits.
TOO_LARGE = 2.0 ** 40
_LEAVES = 512


def whole_components(vectors: pa.Array) -> np.ndarray:
    """Rows of floor(SCALE * component) for equally long vectors without nulls."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), -1)


def _number_type(width: int, most: int) -> type:
    """A type that holds squared distances of ``width`` components up to ``most``."""
    largest = width * (2 * most + 1) ** 2
    return np.int32 if largest < 2**31 else np.int64 if largest < 2**63 else object


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lower one of equals, and its squared
    distance for every part. Parts must be distinct and in lexicographic order."""
    n, width = parts.shape
    most = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    kind = _number_type(width, most)
    parts, entries = parts.astype(kind), entries.astype(kind)
    # The first component in which a part differs from the one before it.
    differs = np.zeros(n, np.int64)
    differs[1:] = np.argmax(parts[1:] != parts[:-1], axis=1) if width else 0
    best, distance = np.zeros(n, np.int64), np.zeros(n, kind)
    for low in range(0, n, _LEAVES):
        rows, new = parts[low:low + _LEAVES], differs[low:low + _LEAVES].copy()
        new[0] = 0
        sums, node = np.zeros((1, len(entries)), kind), np.zeros(len(rows), np.int64)
        for level in range(width):
            first = np.flatnonzero(new <= level)  # one row of every trie node at this level
            step = rows[first, level, None] - entries[:, level]
            step *= step
            step += sums[node[first]]
            sums, node = step, np.cumsum(new <= level) - 1
        sums = sums[node]
        best[low:low + _LEAVES] = sums.argmin(axis=1)
        distance[low:low + _LEAVES] = sums[np.arange(len(rows)), best[low:low + _LEAVES]]
    return best, distance


def _moved_entries(vectors: DataFrame, books: list[np.ndarray], bounds: list[tuple[int, int]]) -> list[np.ndarray]:
    """Codebooks after one round: every entry at the floored mean of its parts."""
    schema = "part int, entry int, at int, total decimal(38,0)"

    def add(batches):
        sums = [np.zeros((len(b), b.shape[1] + 1), object) for b in books]  # the last column counts parts
        for batch in batches:
            rows = whole_components(batch.column("vector"))
            for (low, high), book, total in zip(bounds, books, sums):
                parts, times = np.unique(rows[:, low:high], axis=0, return_counts=True)
                best, _ = nearest_entries(parts, book)
                exact = np.int64 if int(np.abs(parts).max(initial=0)) * len(rows) < 2**63 else object
                found = np.zeros(total.shape, exact)
                np.add.at(found, best, np.column_stack([parts, np.ones_like(times)]).astype(exact) * times[:, None])
                total += found
        for part, total in enumerate(sums):
            entry, at = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), part, np.int32)), pa.array(entry.astype(np.int32)),
                 pa.array(at.astype(np.int32)), pa.array([Decimal(int(v)) for v in total[entry, at]], pa.decimal128(38))],
                ["part", "entry", "at", "total"])

    totals = [np.zeros((len(b), b.shape[1] + 1), object) for b in books]
    # One number per component of every codebook, whatever the number of vectors.
    for part, entry, at, total in (vectors.select("vector").mapInArrow(add, schema).groupBy("part", "entry", "at")
                                   .agg(F.sum("total")).collect()):
        totals[part][entry, at] = int(total)
    return [np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book).astype(np.int64)
            for book, total in zip(books, totals)]


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook per part, from (id, vector) rows of equally long vectors.

    Entries start as the parts of the vectors with the smallest ids.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), F.hash("vector")).select("vector").limit(entries).toArrow()
    start = whole_components(first.column("vector").combine_chunks())
    bounds = part_bounds(start.shape[1], parts)
    books = [start[:, low:high] for low, high in bounds]
    for _ in range(rounds):
        books = _moved_entries(vectors, books, bounds)
    return books


def part_bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each part begins and ends; the last ones are shorter if need be."""
    size = -(-width // max(parts, 1))
    return [(min(i * size, width), min(i * size + size, width)) for i in range(parts)]


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, vector, kept columns) of the rows that can be coded, stored.

    Left out are null vectors, those with a null or non-finite component or one
    of 2**40 or more, and those of another length than the vector of least id.
    """
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    found = stored(table.where(F.col(vector).isNotNull() & good)
                   .select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), *keep), "vectors")
    first = found.orderBy(F.col("id").asc_nulls_last(), F.hash("vector")).select(F.size("vector")).first()
    return found.where(F.size("vector") == first[0]) if first else found


def vector_codes(vectors: DataFrame, books: list[np.ndarray], keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, kept columns, code, error) for rows of ``usable_vectors``.

    ``code`` has two hex digits per part, the index of its nearest entry.
    ``error`` is the sum of the squared distances, null if beyond 64 bits.
    """
    bounds = part_bounds(sum(b.shape[1] for b in books), len(books))
    kept = [f for f in vectors.schema if f.name in ("id", *keep)]
    digits = np.array([f"{i:02x}" for i in range(256)], object)

    def assign(batches):
        for batch in batches:
            rows = whole_components(batch.column("vector"))
            code, error = np.full(len(rows), "", object), np.zeros(len(rows), object)
            for (low, high), book in zip(bounds, books):
                parts, place = np.unique(rows[:, low:high], axis=0, return_inverse=True)
                best, distance = nearest_entries(parts, book)
                code += digits[best[place.ravel()]]
                error += distance[place.ravel()].astype(object)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(code, pa.string()),
                 pa.array([int(e) if e < 2**63 else None for e in error], pa.int64())],
                [*(f.name for f in kept), "code", "error"])

    return vectors.mapInArrow(assign, StructType([*kept, StructField("code", StringType()),
                                                  StructField("error", LongType())]))


def compressed_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                       vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Fit codebooks on all usable vectors of a table and code every one of them.

    Result: the id, code, error, label_error (errors summed over rows of equal
    label, nulls together) and codebooks_sha256. Rows that ``usable_vectors``
    leaves out have no row here. Rows that share an id are each coded.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code has two hex digits, so a codebook holds 1 to 256 entries")
    source = table.select(F.col(vec_id).alias("_id"), F.col(vector).alias("_vector"), F.col(label).alias("group"))
    vectors = usable_vectors(source, "_id", "_vector", keep=("group",))
    books = fit_codebooks(vectors, parts, entries, rounds) if not vectors.isEmpty() else []
    coded = stored(vector_codes(vectors, books, keep=("group",)), "vector-codes")
    sums = stored(coded.groupBy("group").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long")
                                             .alias("label_error")), "label-errors")
    sums = sums.withColumnRenamed("group", "_group")
    return (coded.join(sums, F.col("group").eqNullSafe(F.col("_group")))
            .select(F.col("id").alias(vec_id), "code", "error", "label_error",
                    F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
