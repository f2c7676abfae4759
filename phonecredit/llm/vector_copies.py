"""Near-equal vectors, by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other.
Vectors are turned to their principal axes and laid on a grid of that width
along the leading ones. Sorted by grid cell, they are cut into sequence
intervals. An interval is joined with itself and with those vectors of earlier
ones that are near the box around it; the join halves both sides again and
again and skips distant halves.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from phonecredit.operators.graph import connected_components
from phonecredit.operators.storage import stored

AXES = 6  # leading principal axes that make up the grid
# Most vectors in an interval. Fewer and longer intervals send fewer vectors to
# their neighbours; one of 64 components still takes only 2 MB.
BLOCK = 8192
_LEAF = 128  # intervals this short are compared directly


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed float32 vectors of one length as unit rows in double precision."""
    return _unit(np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading principal axes of all vectors. Tasks
    send sums of products, whose size does not depend on the number of rows."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) // 4 for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes).tolist():
                rows = _matrix(batch.column("vector").filter(pa.array(sizes == size)))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        yield pa.RecordBatch.from_pydict({
            "size": pa.array(sums, pa.int32()),
            "products": pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))})

    sums = vectors.select("vector").mapInArrow(add, "size int, products array<double>")
    totals = (sums.select("size", F.posexplode("products").alias("place", "product"))
              .groupBy("size", "place").agg(F.sum("product").alias("total"))
              .groupBy("size").agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("totals")))
    return {size: np.linalg.eigh(np.reshape(total, (size, size)))[1][:, ::-1][:, :AXES] for size, total in totals.collect()}


def _components(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For n rows joined by the edges (one, two), the least row of their component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[one], label[two])
        new = label.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def matches(a: np.ndarray, b: np.ndarray, grid_a: np.ndarray, grid_b: np.ndarray, least: float, copies_a: np.ndarray,
            copies_b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compare rows of ``a`` and ``b``, or those of one interval with each other.

    Returns, for the rows of a and then those of b (of a alone if ``same``), how
    many copies match and the least row reachable over matches.
    """
    far = 2 - 2 * least + 1e-9  # squared distance, with room for rounding
    shift = 0 if same else len(a)
    links = np.zeros(shift + len(b), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    open_pairs = [(0, len(a), 0, len(b))]
    while open_pairs:
        i, j, k, n = open_pairs.pop()
        one, two = grid_a[i:j], grid_b[k:n]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > far:
            continue
        if max(j - i, n - k) > _LEAF:
            if j - i >= n - k:
                open_pairs += (i, (i + j) // 2, k, n), ((i + j) // 2, j, k, n)
            else:
                open_pairs += (i, j, k, (k + n) // 2), (i, j, (k + n) // 2, n)
            continue
        found = a[i:j] @ b[k:n].T >= least
        if same:
            found &= np.arange(i, j)[:, None] != np.arange(k, n)
        rows, columns = np.nonzero(found)
        if not len(rows):
            continue
        links[i:j] += found @ copies_b[k:n]
        if not same:
            links[shift + k:shift + n] += copies_a[i:j] @ found
        # A row for each vector that matches is enough to join them.
        roots = _components(j - i + n - k, rows, columns + j - i)
        place = np.concatenate((np.arange(i, j), np.arange(k, n) + shift))
        hit = np.unique(np.concatenate((rows, columns + j - i)))
        edges.append(np.stack((place[hit], place[roots[hit]])))
    return links, _components(len(links), *np.concatenate(edges, axis=1))


def vector_copies(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding",
                  label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Result, one row per input row: the id, n_links (other vectors linked
    directly), component_id (least id reachable over links, itself included)
    and kept (whether it is that id). Vectors link with nothing if they are
    null, empty or all zero, hold a null or non-finite component, or have a
    null label or id; vectors of different lengths never link. Rows that share
    an id must be copies and count once. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<float>").alias("vector"),
                          F.col(label).alias("label"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    types = dict(rows.dtypes)

    def pack(batches):
        for batch in batches:
            lists = batch.column("vector")
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype(np.float32) + 0, lists.offsets.to_pylist()
            packed = [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            digests = [blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(packed, pa.binary()), pa.array(digests, pa.binary())],
                ["id", "label", "vector", "digest"])

    good = (rows.where("id IS NOT NULL AND label IS NOT NULL").where(sound)
            .mapInArrow(pack, f"id {types['id']}, label {types['label']}, vector binary, digest binary"))
    # Equal vectors are one node, so a large group of copies costs no pairs.
    # Digests find them; the vectors themselves are shuffled only once.
    ids = stored(good.select("id", "label", "digest").distinct(), "vector-digests")
    equal = stored(ids.groupBy("label", "digest").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
                   .where("copies > 1"), "equal-vectors")
    copies = stored(ids.join(equal, ["label", "digest"]).select("id", "node", "copies"), "copies")
    axes = principal_axes(good)
    width, far = float(np.sqrt(2 - 2 * least)), 2 - 2 * least + 1e-9

    def place(batches):
        for batch in batches:
            cells = []
            for packed in batch.column("vector").to_pylist():
                one = np.frombuffer(packed, np.float32).astype(np.float64)
                cells.append([len(one), *np.floor(one / np.linalg.norm(one) @ axes[len(one)] / width).astype(int)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "cells"])

    placed = (good.drop("digest").join(copies, "id", "left").where("node IS NULL OR node = id")
              .select("label", "vector", F.col("id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"))
              .mapInArrow(place, f"label {types['label']}, vector binary, node {types['id']}, copies long, "
                                 "cells array<int>"))

    def cut(batches):
        held = None  # rows of the interval that is still open
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            if held:
                table = pa.concat_tables([held, table]).combine_chunks()
            nodes = table.column("node").to_pylist()  # repeated rows stand side by side and count once
            table = table.filter(pa.array([True, *(a != b for a, b in zip(nodes, nodes[1:]))]))
            labels, cells = (table.column(x).to_pylist() for x in ("label", "cells"))
            lo = 0
            for hi in range(1, len(table)):
                if hi - lo == BLOCK or labels[hi] != labels[lo] or cells[hi][0] != cells[lo][0]:
                    yield interval(table.slice(lo, hi - lo), cells[lo][0])
                    lo = hi
            held = table.slice(lo)
        if held:
            yield interval(held, held.column("cells")[0].as_py()[0])

    def interval(part: pa.Table, size: int) -> pa.RecordBatch:
        nodes = part.column("node").combine_chunks()
        grid = _matrix(part.column("vector")) @ axes[size]
        return pa.RecordBatch.from_pydict({
            "label": part.column("label").combine_chunks().slice(0, 1), "size": pa.array([size], pa.int32()),
            "block": nodes.slice(0, 1), "low": [grid.min(0).tolist()], "high": [grid.max(0).tolist()],
            "nodes": [nodes.to_pylist()], "copies": [part.column("copies").to_pylist()],
            "vectors": [b"".join(part.column("vector").to_pylist())]})

    blocks = stored(placed.repartitionByRange("label", "cells", "node").sortWithinPartitions("label", "cells", "node")
                    .mapInArrow(cut, f"label {types['label']}, size int, block {types['id']}, low array<double>, "
                                     f"high array<double>, nodes array<{types['id']}>, copies array<long>, "
                                     "vectors binary"), "intervals")
    # Boxes meet on the cells of the first axis that both reach into.
    def cells(low: int, high: int) -> Column:
        first, last = (F.floor(F.get(side, F.lit(0)) / width).cast("int") for side in ("low", "high"))
        return F.explode(F.sequence(first + low, last + high))

    box = blocks.select("label", "size", "block", "low", "high")
    other = box.withColumn("cell", cells(-1, 1)).withColumnsRenamed({"block": "block_b", "low": "low_b", "high": "high_b"})
    gap = F.aggregate(F.zip_with(F.zip_with("low", "high_b", lambda x, y: x - y),
                                 F.zip_with("low_b", "high", lambda x, y: x - y),
                                 lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda t, x: t + x * x)
    near = stored(box.withColumn("cell", cells(0, 0)).join(other, ["label", "size", "cell"]).where("block < block_b")
                  .where(gap <= far).select("block", "block_b", "low_b", "high_b").distinct(), "near-intervals")
    data = blocks.select("block", "size", "nodes", "copies", "vectors")

    def unpacked(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1).to_pylist()[0]

    def unit(packed: bytes, size: int) -> np.ndarray:
        return _unit(np.frombuffer(packed, np.float32).reshape(-1, size))

    def send(batches):
        """Of each interval, the vectors that are near the box of another one."""
        for row in unpacked(batches):
            grid = unit(row["vectors"], row["size"]) @ axes[row["size"]]
            away = np.maximum(0, np.maximum(np.array(row["low_b"]) - grid, grid - np.array(row["high_b"])))
            hit = np.flatnonzero((away ** 2).sum(1) <= far)
            if len(hit):
                sent = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["size"])[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block_b"]], id_type), pa.array([[row["nodes"][i] for i in hit]], pa.list_(id_type)),
                     pa.array([[row["copies"][i] for i in hit]], pa.list_(pa.int64())), pa.array([sent.tobytes()])],
                    ["block", "nodes_a", "copies_a", "vectors_a"])

    def compare(batches):
        """Links of an interval's vectors, among themselves or with those sent to it."""
        for row in unpacked(batches):
            same = "nodes_a" not in row
            b, copies_b = unit(row["vectors"], row["size"]), np.array(row["copies"])
            a, copies_a = (b, copies_b) if same else (unit(row["vectors_a"], row["size"]), np.array(row["copies_a"]))
            nodes = row["nodes"] if same else row["nodes_a"] + row["nodes"]
            links, roots = matches(a, b, a @ axes[row["size"]], b @ axes[row["size"]], least, copies_a, copies_b, same)
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in hit], id_type), pa.array(links[hit]),
                 pa.array([nodes[i] for i in roots[hit]], id_type)], ["node", "links", "root"])

    id_type = to_arrow_type(rows.schema["id"].dataType)
    sent = near.join(data, "block").mapInArrow(
        send, f"block {types['id']}, nodes_a array<{types['id']}>, copies_a array<long>, vectors_a binary")
    schema = f"node {types['id']}, links long, root {types['id']}"
    found = stored(data.mapInArrow(compare, schema).union(sent.join(data, "block").mapInArrow(compare, schema)),
                   "vector-links")
    groups = connected_components(found.select("node", "root"))
    linked = (ids.select("id").distinct().join(copies, "id", "left")
              .select("id", F.coalesce("node", "id").alias("node"), (F.coalesce("copies", F.lit(1)) - 1).alias("copies"))
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups.withColumnRenamed("id", "node"), "node", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies")).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
