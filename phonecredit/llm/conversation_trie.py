"""The trie of conversations that share their first turns.

Every distinct sequence of first turns is a node. A training or serving job
that computes each node once saves the tokens that its conversations share.

Conversations are put in the order of their turns' codes, so those below one
node are neighbours, and the number of turns that two neighbours share tells
where their paths part. Within a batch of neighbours these edges are taken from
the deepest up, and union-find merges the groups they join; each merge makes
the node at which the groups branch off. Nodes that hold the first or last
conversation of a batch may go on in the next one. They alone are kept open,
and batches are merged with their neighbours until all nodes are closed.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phonecredit.operators.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_CODE = 16  # bytes of a turn's code
# Neighbouring batches that one task merges at a time.
_MERGED = 64

# A node as tasks pass it on. Of an open node, n, ends_at, children, leaves and
# saved cover only what its batches have closed. ``code`` names nodes that were
# open, ``parent`` is the code of a parent whose least conversation is not known
# yet, words are those of the node's last turn. ``left`` and ``right`` say
# whether an open node holds the first or last conversation of its batch; both
# are null for closed ones.
_ROW = ("conv long, depth long, above long, n long, children long, leaves long, saved long, ends_at long, "
        "code binary, parent binary, words long, left boolean, right boolean, forest long")
_NAMES = [column.split()[0] for column in _ROW.split(", ")]


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two sequences of codes have in common."""
    low, high = 0, min(len(a), len(b)) // _CODE
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _CODE:middle * _CODE] == b[low * _CODE:middle * _CODE]:
            low = middle
        else:
            high = middle - 1
    return low


def _path_codes(path: bytes) -> list[bytes]:
    """A code for every node on the way from the root to the end of ``path``."""
    running = blake2b(digest_size=_CODE)
    codes = [running.digest()]
    for at in range(0, len(path), _CODE):
        running.update(path[at:at + _CODE])
        codes.append(running.copy().digest())
    return codes


class _Group:
    """Neighbouring conversations ``low`` to ``high`` joined so far, and their
    deepest common node: its depth, number and sums."""

    def __init__(self, at: int, depth: int, conv: int):
        self.low = self.high = self.node = at
        self.depth, self.conv, self.n, self.ends_at = depth, conv, 1, conv
        self.children = self.leaves = self.saved = 0


def batch_nodes(convs: list[int], paths: list[bytes], words: list[list[int]]) -> list[list]:
    """All nodes above neighbouring conversations, as rows of ``_ROW`` without forest."""
    count = len(convs)
    shared = [_shared_turns(paths[i], paths[i + 1]) for i in range(count - 1)]
    first, last = _path_codes(paths[0]), _path_codes(paths[-1])
    groups = [_Group(i, len(paths[i]) // _CODE, convs[i]) for i in range(count)]
    joined = list(range(count))
    least = list(convs)  # the least conversation of every numbered node
    codes: dict[int, bytes] = {}  # of open ones
    waiting = defaultdict(list)  # closed rows by the number of their parent
    rows: list[list] = []

    def find(i: int) -> _Group:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return groups[i]

    def rise(g: _Group, depth: int, parent: int) -> None:
        """Turn a group's nodes below ``depth`` into rows; its sums become what they add to the node there."""
        open_ = g.low == 0 or g.high == count - 1
        path = first if g.low == 0 else last
        if open_:
            codes[g.node] = path[g.depth]
        for d in range(g.depth, depth, -1):
            n_words = words[g.low][d - 1] if d else 0
            row = [g.conv, d, g.conv, g.n, g.children, g.leaves, g.saved, g.ends_at, None, None, n_words, None, None]
            if open_:
                row[2], row[8], row[9] = None, path[d], path[d - 1] if d else None
                row[11:] = g.low == 0, g.high == count - 1
                g.children = g.leaves = g.saved = 0
            else:
                g.leaves = row[5] = g.leaves or 1
                g.saved = row[6] = g.saved + (g.n - 1) * n_words
                g.children = 1
                if d == depth + 1:
                    waiting[parent].append(row)
            g.ends_at = None
            rows.append(row)
        g.depth, g.node = depth, parent

    # Ties go from left to right, so a group on the right never has a node at the edge's depth
    # that branches.
    for i in sorted(range(count - 1), key=lambda i: (-shared[i], i)):
        a, b = find(i), find(i + 1)
        if a.depth > shared[i]:
            least.append(a.conv)
            rise(a, shared[i], len(least) - 1)
        if b.depth > shared[i]:
            rise(b, shared[i], a.node)
        a.high, a.conv, a.n, a.ends_at = b.high, min(a.conv, b.conv), a.n + b.n, _least(a.ends_at, b.ends_at)
        a.children, a.leaves, a.saved = a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
        least[a.node] = a.conv
        joined[b.low] = a.low
    rise(find(0), -1, -1)
    for node, below in waiting.items():
        for row in below:
            row[2], row[9] = (None, codes[node]) if node in codes else (least[node], None)
    return rows


def merged_nodes(rows: list[dict], first: int | None, last: int | None) -> list[dict]:
    """Merge the open nodes of neighbouring batches and close those that end there.

    ``first`` and ``last`` are the outer batches, or null if none lie beyond them.
    """
    nodes: dict[bytes, dict] = {}
    for row in rows:
        row["left"], row["right"] = row["left"] and row["forest"] == first, row["right"] and row["forest"] == last
        seen = nodes.setdefault(row["code"], row)
        if seen is not row:
            for name in ("n", "children", "leaves", "saved"):
                seen[name] += row[name]
            seen["conv"], seen["ends_at"] = min(seen["conv"], row["conv"]), _least(seen["ends_at"], row["ends_at"])
            seen["left"], seen["right"] = seen["left"] or row["left"], seen["right"] or row["right"]
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        if node["left"] or node["right"]:
            continue
        node["left"] = node["right"] = None
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["words"]
        if node["parent"] is not None:
            above = nodes[node["parent"]]
            above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
    return list(nodes.values())


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) for every conversation, stored.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    go by number, null first, and those of equal number by a hash of their role
    and text. Null and empty roles or texts are the same. ``path`` holds a
    128-bit code per turn and ``words`` its number of words; a conversation's
    codes must fit in a task's memory, its texts need not. ``everyone`` has one
    column, ids of conversations to include even if they have no turns. Rows
    without a conversation id belong to none and are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    coded = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", code.alias("code"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("one"))
    if everyone is not None:
        coded = coded.unionByName(everyone.toDF("conv_id").where("conv_id IS NOT NULL"), allowMissingColumns=True)
    return stored(coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
                  .select("conv_id", F.col("all.code").alias("path"), F.col("all.words").alias("words")), "paths")


def conversation_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie over the rows of ``conversation_paths``.

    Result, one row per distinct sequence of first turns, the empty one included:
    conv_id (the least conversation that starts with it; with depth it names the
    node), depth (turns), parent_conv_id (null for the root), n_convs
    (conversations that start with it), n_children, n_leaves (nodes without
    children in its subtree), saved_words (words in its subtree that need no
    second computation if every node is computed once) and ends_at (the least
    conversation that consists of just these turns, or null).
    """
    schema = to_arrow_schema(StructType.fromDDL(_ROW))

    def build(batches):
        for i, batch in enumerate(filter(len, batches)):
            path, data = batch.column("path"), batch.column("path").flatten()
            joined, ends = b"".join(data.to_pylist()), [0, *pa.compute.cumulative_sum(path.value_lengths()).to_pylist()]
            rows = batch_nodes(batch.column("conv_id").to_pylist(),
                               [joined[a * _CODE:b * _CODE] for a, b in zip(ends, ends[1:])],
                               batch.column("words").to_pylist())
            forest = (TaskContext.get().partitionId() << 33) + i
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, f.type) for c, f in zip(zip(*rows), schema)), pa.array([forest] * len(rows))], schema=schema)

    nodes = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(build, _ROW), "nodes")
    done = [nodes.where("left IS NULL")]
    # One row per batch.
    order = nodes.select("forest").distinct().select("forest", (F.row_number().over(Window.orderBy("forest")) - 1).alias("at"))
    still_open = nodes.where("left IS NOT NULL").join(order, "forest").withColumn("forest", F.col("at").cast("long")).drop("at")
    count = order.count()
    while count:
        single = count <= _MERGED

        def merge(table: pa.Table) -> pa.Table:
            rows = table.select(_NAMES).to_pylist()
            batch = [row["forest"] for row in rows]
            merged = merged_nodes(rows, None if single else min(batch), None if single else max(batch))
            return pa.Table.from_pylist([{**row, "forest": min(batch) // _MERGED} for row in merged], schema=schema)

        merged = stored(still_open.withColumn("group", F.floor(F.col("forest") / _MERGED)).groupBy("group")
                        .applyInArrow(merge, _ROW), "merged-nodes")
        done.append(merged.where("left IS NULL"))
        still_open, count = merged.where("left IS NOT NULL").select(_NAMES), 0 if single else -(-count // _MERGED)
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    # Children of nodes that were open learn their parent's least conversation now.
    parents = every.where("code IS NOT NULL").select(F.col("code").alias("parent"), F.col("conv").alias("_above"))
    found = every.where("parent IS NOT NULL").join(parents, "parent").withColumn("above", F.col("_above"))
    return every.where("parent IS NULL").unionByName(found.select(_NAMES)).select(
        F.col("conv").alias("conv_id"), "depth", F.col("above").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_words"),
        "ends_at")
