"""Texts that share most of their word shingles, by an exact Jaccard join.

A text's set holds its distinct runs of a few words. Two texts link when the
shared part of their sets is at least a given share of the union. If all sets
are sorted by one common order, two linked sets must share an element among
their first few (the prefix), so only texts that share a prefix element are
compared. The order puts rare shingles first, which keeps the passages and
phrases that many texts share out of the prefixes.

How rare a shingle is comes from counts of all shingles of the corpus in a
table of fixed size. Shingles in one slot share a count, which can only make
the order less apt, never the join wrong.

Candidates pass a length filter, a positional filter (how much the sets can
still share after the common element), a bound from small maps of both sets and
a suffix filter (how much they can
share given the sizes of their parts) before their sets are compared, once per
pair. Texts with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from phonecredit.llm.words import find_words, mix, run_codes, slices
from phonecredit.operators.graph import connected_components
from phonecredit.operators.storage import stored

# Slots of the shingle counts: 4 MB, whatever the size of the corpus.
_SLOT_BITS = 20
_BLOCKS = 64
# Rows of a shingle that the others are compared with first.
_HUBS = 16
# Bits of a set's parity map. Bounds from it are close for sets of up to about as
# many shingles, and hold for all.
_MAP_BITS = 1024


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted codes of its distinct shingles of ``size``
    words. A shorter text is one shingle; one without words has none."""
    words = find_words(texts, fold_case=True)
    codes = run_codes(words.codes, size)
    for begin, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if stop - begin >= size:
            yield np.unique(codes[begin:stop - size + 1])
        elif stop > begin:
            yield mix(run_codes(words.codes[begin:stop], stop - begin) + np.uint64(stop - begin))
        else:
            yield codes[:0]


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each slot occur, over all texts.

    Every task counts its own texts; the counts are summed in blocks, and only
    the final table of fixed size reaches the driver.
    """
    schema = "block int, counts binary"

    def count(batches):
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text"), size))
                found = np.concatenate(sets) >> np.uint64(64 - _SLOT_BITS)
                total += np.bincount(found.astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(range(_BLOCKS), pa.int32()),
            "counts": [b.tobytes() for b in np.split(total, _BLOCKS)]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()),
                                          "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    rows = docs.mapInArrow(count, schema).repartition(_BLOCKS, "block").mapInArrow(add, schema).collect()
    total = np.zeros((_BLOCKS, (1 << _SLOT_BITS) // _BLOCKS), np.int64)
    for row in rows:
        total[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(total.ravel(), 2**31 - 1).astype(np.int32)


def _can_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two prefix entries of one shingle.

    Sets of sizes m and n that share s elements link when
    100 * s >= percent * (m + n - s). A linked pair passes at the first
    shingle it shares: nothing before it is shared, and what follows suffices.
    """
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{y}") for y in ("size", "at") for x in (a, b))
    most = F.least(size_a - at_a, size_b - at_b)
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & ((100 + percent) * most >= percent * (size_a + size_b)))


def parity_map(found: np.ndarray) -> bytes:
    """For each slot of a small table, whether a set has an odd number of elements there."""
    return np.packbits(np.bincount((found & np.uint64(_MAP_BITS - 1)).astype(np.int64), minlength=_MAP_BITS) & 1).tobytes()


def _maps_allow(one: str, two: str, percent: int) -> Column:
    """Whether two sets can link by their parity maps.

    Every bit in which the maps differ needs an element that only one set has,
    so sets of sizes m and n share at most (m + n - differing bits) / 2.
    """
    differing = sum((F.bit_count(F.get(f"{one}.map", F.lit(i)).bitwiseXOR(F.get(f"{two}.map", F.lit(i))))
                     for i in range(_MAP_BITS // 64)), F.lit(0))
    total = F.col(f"{one}.size") + F.col(f"{two}.size")
    return (100 + percent) * (total - differing) >= 2 * percent * total


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    need = percent * (len(a) + len(b))
    # Suffix filter: cut both sets at the same values. What they share is at
    # most the smaller part on each side of every cut.
    cuts = a[len(a) // 8::max(1, len(a) // 8)]
    parts = [np.diff(np.concatenate(([0], np.searchsorted(x, cuts), [len(x)]))) for x in (a, b)]
    if (100 + percent) * int(np.minimum(*parts).sum()) < need:
        return False
    return (100 + percent) * len(np.intersect1d(a, b, assume_unique=True)) >= need


def _first_partners(near: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by shingle and size, the pairs of rows to compare first.

    ``near`` says which rows have the shingle and about the size of the row
    before. Rows of one shingle and size class are paired with the first
    ``_HUBS`` of them, and those with the last row of the class before, if near.
    So pairs grow with the rows, not with their square, and yet nearly all
    texts of a large group get linked even if many of its pairs are too unlike.
    """
    classes = np.floor(np.log(sizes) / np.log(100 / percent)) if percent < 100 else sizes
    starts = ~near
    starts[1:] |= classes[1:] != classes[:-1]
    rows = np.arange(len(near))
    first = np.maximum.accumulate(np.where(starts, rows, 0))
    tied = rows[near[first] & (rows - first < _HUBS)]
    one, two = [tied], [first[tied] - 1]
    for i in range(_HUBS):
        later = rows[rows - first > i]
        one.append(later)
        two.append(first[later] + i)
    return np.concatenate(one), np.concatenate(two)


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose sets link. Texts travel rather than their sets,
    which are larger and do not compress; those without a pair stay behind."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    texts = stored(docs.join(ids, "id", "left_semi").dropDuplicates(["id"]), "compared-texts")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches):
        for batch in batches:
            for part in slices(batch, "text_a"):
                sets = zip(*(shingle_sets(part.column(text), size) for text in ("text_a", "text_b")))
                keep = [linked(a, b, percent) for a, b in sets]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both.mapInArrow(compare, pairs.schema), "links")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets share at least ``percent`` % of their union.

    Result, one row per input row: the id, n_shingles (size of the set) and
    component_id (the least id reachable over links, itself included). Letters
    A-Z count as a-z. A null or empty text has an empty set and links with
    nothing; so does a row with a null id, whose component_id is null. Rows
    that share an id must be copies. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counts = shingle_counts(docs, size)
    id_field = docs.schema[0]
    names = ["id", "size", "key", "at", "digest", "map"]

    def prefixes(batches):
        for batch in batches:
            for part in slices(batch):
                keys, sizes, digests, maps, lengths = [], [], [], [], []
                for found in shingle_sets(part.column("text"), size):
                    n = len(found)
                    order = np.lexsort((found, counts[(found >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]))
                    keys.append(found[order[:n - -(-percent * n // 100) + 1]] if n else found)
                    sizes.append(n)
                    lengths.append(len(keys[-1]))
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                    maps.append(np.frombuffer(parity_map(found), np.int64))
                owners = np.repeat(np.arange(len(part)), lengths)
                at = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                n, nulls = len(part), len(owners)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int32()), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.int32()), pa.array(digests, pa.binary()), pa.array(maps, pa.list_(pa.int64()))],
                    names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owners)), pa.array(np.array(sizes, np.int32)[owners]),
                     pa.array(np.concatenate(keys).view(np.int64)), pa.array(at.astype(np.int32)),
                     pa.nulls(nulls, pa.binary()), pa.nulls(nulls, pa.list_(pa.int64()))], names)

    schema = StructType([id_field, StructField("size", IntegerType()), StructField("key", LongType()),
                         StructField("at", IntegerType()), StructField("digest", BinaryType()),
                         StructField("map", ArrayType(LongType()))])
    found = stored(docs.mapInArrow(prefixes, schema), "prefixes")
    texts = found.where("digest IS NOT NULL").select("id", "size", "digest")
    same = stored(texts.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n"))
                  .where("n > 1").select("digest", "first"), "equal-sets")
    copies = stored(texts.join(same, "digest").where("id IS NOT NULL").select("id", "first").distinct(), "copies")

    # Only shingles that two prefixes share can give a pair. Rows are sorted by
    # shingle and size over many tasks, so a common shingle is spread out too.
    later = copies.where("id <> first").select("id")
    entries = (found.where("key IS NOT NULL AND id IS NOT NULL").select("key", "id", "size", "at")
               .join(later, "id", "left_anti").select("key", "size", "id", "at"))

    def shared_only(batches):
        """Shared entries, and among them rows without a key: pairs to compare first."""
        # The last row so far waits for its next one. ``before``: whether the row before it is near in size.
        held, before = None, True
        for batch in filter(len, batches):
            table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            keys = table.column("key").to_numpy()
            sizes, at = (table.column(x).to_numpy().astype(np.int64) for x in ("size", "at"))
            near = (keys[1:] == keys[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
            keep = np.append(near, True) | np.insert(near, 0, before)
            one, two = _first_partners(np.insert(near, 0, False), sizes, percent)
            fit = (100 + percent) * np.minimum(sizes[one] - at[one], sizes[two] - at[two]) >= percent * (
                sizes[one] + sizes[two])
            a, b = (table.column("id").take(pa.array(x[fit])) for x in (one, two))
            pairs = pa.table({"id": a, "partner": b}).group_by(["id", "partner"]).aggregate([])
            entries = table.slice(0, len(table) - 1).filter(pa.array(keep[:-1]))
            for part in (entries, pairs):
                yield from pa.table([part.column(f.name) if f.name in part.column_names else pa.nulls(len(part), f.type)
                                     for f in with_partner], schema=with_partner).to_batches()
            held, before = table.slice(len(table) - 1).to_batches()[0], bool(near[-1]) if len(near) else before
        if held:  # its shingle may go on in the next task
            yield pa.RecordBatch.from_arrays([*held.columns, pa.nulls(1, with_partner.field("partner").type)],
                                             schema=with_partner)

    schema = StructType([*entries.schema, StructField("partner", id_field.dataType)])
    with_partner = to_arrow_schema(schema)
    mixed = stored(entries.repartitionByRange("key", "size", "id").sortWithinPartitions("key", "size", "id")
                   .mapInArrow(shared_only, schema), "shared")
    shared = mixed.where("key IS NOT NULL")
    pairs = stored(mixed.where("key IS NULL").select(F.least("id", "partner").alias("a"),
                                                     F.greatest("id", "partner").alias("b")).distinct(), "first-pairs")
    links = _verified(pairs, docs, size, percent)
    groups = connected_components(links)

    # Then compare the pairs that those links have not joined yet.
    placed = shared.join(groups, "id", "left").select("key", "id", "size", "at", F.coalesce("component", "id").alias("group"))
    split = stored(placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("low < high").select("key"), "split-shingles")
    open_entries = stored(placed.join(split, "key"), "split-entries")
    maps = stored(found.where("map IS NOT NULL").select("id", "map").join(open_entries.select("id").distinct(), "id")
                  .dropDuplicates(["id"]), "parity-maps")
    left = stored(open_entries.join(maps, "id").select("key", F.struct("id", "size", "at", "map").alias("one"), "group"),
                  "mapped-entries")
    right = left.select("key", F.col("one").alias("two"), F.col("group").alias("group_two"))
    rest = stored(left.join(right, "key").where("one.id < two.id AND group <> group_two")
                  .where(_can_link("one", "two", percent) & _maps_allow("one", "two", percent))
                  .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct()
                  .join(pairs, ["a", "b"], "left_anti"), "other-pairs")
    if not rest.isEmpty():
        more = _verified(rest, docs, size, percent)
        if not more.isEmpty():
            groups = connected_components(links.union(more))

    nodes = (texts.join(copies, "id", "left").withColumn("node", F.coalesce("first", "id"))
             .join(groups.withColumnRenamed("id", "node"), "node", "left"))
    return nodes.select(F.col("id").alias(doc_id), F.col("size").cast("long").alias("n_shingles"),
                        F.coalesce("component", "node").alias("component_id"))
