"""Packing tokenized documents into training sequences with little padding.

Only the histogram of lengths decides the packing. Lengths are placed longest
first, each into the sequences that are shortest so far, and all sequences with
the same contents are one pattern with a count. Documents then find their place
by their rank among those of equal length: every task ranks its own, and counts
per task and length say how many come before. So no step sees all documents of
one length, however common it is.

Sequences that stay too empty are laid end to end and cut anew, which cuts at
most one document per sequence.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from phonecredit.llm.word_bpe import WordEncoder
from phonecredit.llm.words import slices
from phonecredit.operators.storage import stored

# Bytes of text encoded at once; distinct words are encoded once in each.
_TEXT_BYTES = 4 << 20


@dataclass
class Plan:
    """Places for the pieces of every length.

    Run i takes the pieces of length ``length[i]`` from rank ``rank[i]`` on,
    ``copies[i]`` side by side in each sequence from ``sequence[i]`` on, after
    the first ``used[i]`` tokens. Group j holds the sequences from ``first[j]``
    on, ``filled[j]`` tokens in each. Kept ones are numbered from ``number[j]``;
    others are laid end to end from token ``stream[j]`` on (-1 for kept ones)
    and cut at ``cuts``, the first of them being sequence ``next_number``.
    """

    length: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    used: np.ndarray
    first: np.ndarray
    filled: np.ndarray
    number: np.ndarray
    stream: np.ndarray
    full_cuts: int
    last_cuts: np.ndarray
    next_number: int
    size: int

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut pieces of the given lengths and ranks into their final places:
        index of the piece, tokens before, length, sequence and offset there."""
        order = np.lexsort((ranks, lengths))
        at, low = np.empty(len(lengths), np.int64), np.searchsorted(self.length, lengths)
        high = np.searchsorted(self.length, lengths, "right")
        for begin in np.unique(low):
            mine = order[low[order] == begin]
            at[mine] = begin + np.searchsorted(self.rank[begin:high[mine[0]]], ranks[mine], "right") - 1
        turn = ranks - self.rank[at]
        sequence = self.sequence[at] + turn // self.copies[at]
        offset = self.used[at] + turn % self.copies[at] * lengths
        group = np.searchsorted(self.first, sequence, "right") - 1
        nth = sequence - self.first[group]
        loose = self.stream[group] >= 0
        kept = np.flatnonzero(~loose)
        out = [(kept, np.zeros(len(kept), np.int64), lengths[kept], (self.number[group] + nth)[kept], offset[kept])]
        rest = np.flatnonzero(loose)
        begin = (self.stream[group] + nth * self.filled[group] + offset)[rest]
        end, start = begin + lengths[rest], begin
        while len(rest):
            whole = start < self.full_cuts * self.size
            last = np.searchsorted(self.last_cuts, start, "right") - 1
            number = np.where(whole, start // self.size, self.full_cuts + last)
            low = np.where(whole, number * self.size, self.last_cuts[last])
            high = np.where(whole, low + self.size, self.last_cuts[np.minimum(last + 1, len(self.last_cuts) - 1)])
            stop = np.minimum(end, high)
            out.append((rest, start - begin, stop - start, self.next_number + number, start - low))
            more = stop < end
            rest, begin, end, start = rest[more], begin[more], end[more], stop[more]
        return tuple(np.concatenate(x) for x in zip(*out))


def plan_packing(histogram: dict[int, int], size: int, most_padding: float) -> Plan:
    """Pack pieces, given as counts by length up to ``size``, shortest pack first."""
    runs: list[tuple[int, ...]] = []
    groups: list[tuple[int, int, int]] = []  # first sequence, sequences, filled tokens
    open_packs: list[tuple[int, int, int]] = []  # heap of filled tokens, first sequence, sequences
    following = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, first, n = heapq.heappop(open_packs)
                level = open_packs[0][0] if open_packs else size
                copies = min((size - used) // length, max(1, -(-(level - used) // length)))
            else:  # it fits nowhere: start packs with as many as they hold
                used, first, copies = 0, following, size // length
                n = max(1, left // copies)
                following += n
            if left < copies * n:  # only some of these packs are reached
                copies = min(copies, left)
                taken = left // copies
                if taken < n:
                    heapq.heappush(open_packs, (used, first + taken, n - taken))
                n = taken
            runs.append((length, rank, copies, first, used))
            rank, left = rank + copies * n, left - copies * n
            if used + copies * length < size:
                heapq.heappush(open_packs, (used + copies * length, first, n))
            else:
                groups.append((first, n, size))
    groups = sorted(groups + [(first, n, used) for used, first, n in open_packs])
    number, stream, kept, loose = [], [], 0, 0
    for _, n, filled in groups:
        whole = size - filled <= most_padding * size
        number.append(kept if whole else -1)
        stream.append(-1 if whole else loose)
        kept, loose = (kept + n, loose) if whole else (kept, loose + n * filled)
    full, rest = divmod(loose, size)
    # The last tokens fill sequences whose lengths are powers of two.
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    firsts, _, filled = np.array(groups, np.int64).reshape(-1, 3).T
    return Plan(*columns, firsts, filled, np.array(number, np.int64), np.array(stream, np.int64), full,
                full * size + np.cumsum([0, *powers]), kept, size)


def token_pieces(docs: DataFrame, definition: str, size: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Tokens of every whole text, in pieces of at most ``size``, stored.

    ``part`` names the task that wrote a piece and ``turn`` is its rank there
    among pieces of equal length. ``ids`` are packed 32-bit integers, which are
    lighter to write and read than a list.
    """
    docs = docs.select(F.col(doc_id), F.col(text).alias("_text"))
    schema = StructType([docs.schema[0], *(StructField(n, LongType()) for n in ("doc_tokens", "start", "length")),
                         StructField("part", IntegerType()), StructField("turn", LongType()),
                         StructField("ids", BinaryType())])

    def encode(batches):
        encoder, part = WordEncoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, "_text", _TEXT_BYTES):
                ids, totals = encoder.encode(rows.column("_text"), end_id)
                n = -(-totals // size)
                owner = np.repeat(np.arange(len(rows)), n)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * size
                length = np.minimum(size, totals[owner] - start)
                order = np.argsort(length, kind="stable")
                firsts = np.searchsorted(length[order], length[order])
                turn = np.empty(len(order), np.int64)
                turn[order] = seen[length[order]] + np.arange(len(order)) - firsts
                seen += np.bincount(length, minlength=size + 1)
                ends = pa.array(4 * np.concatenate([[0], np.cumsum(length)]), pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), len(length), [None, ends.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), pa.array(totals[owner]), pa.array(start), pa.array(length),
                     pa.array(np.full(len(owner), part, np.int32)), pa.array(turn), packed], schema.names)

    return stored(docs.mapInArrow(encode, schema), "token-pieces")


def pack_documents(docs: DataFrame, definition: str, size: int = 4096, end_id: int = 2, most_padding: float = 0.01,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, ``end_id`` after each, and pack them into sequences.

    Result, one row per piece of a document: the id, start (the document's
    tokens before the piece), length, doc_tokens, sequence_id, offset (the
    sequence's tokens before the piece), ids_crc32 (checksum of its tokens as
    little-endian 32-bit integers) and tokens. Documents over ``size`` are
    cut. Sequences have at most ``most_padding`` of padding; those that would
    have more are joined and cut anew, and the last tokens fill sequences whose
    lengths are powers of two, which need no padding. A null text counts as
    empty and gives ``end_id`` alone; rows that share an id are separate
    documents. Other columns are ignored.
    """
    pieces = token_pieces(docs, definition, size, end_id, doc_id, text)
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    # At most ``size`` lengths, whatever the number of documents.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, size, most_padding)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        doc_id, "doc_tokens", "start", "length", (F.col("turn") + F.col("before")).alias("rank"), "ids")
    schema = StructType([pieces.schema[doc_id], *(StructField(n, LongType()) for n in (
        "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32")),
                         StructField("tokens", ArrayType(IntegerType()))])

    def place(batches):
        for batch in batches:
            for rows in slices(batch, "ids", _TEXT_BYTES):
                start, length, rank = (rows.column(n).to_numpy() for n in ("start", "length", "rank"))
                row, skip, taken, sequence, offset = plan.places(length, rank)
                packed = rows.column("ids")
                ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
                begin = (np.cumsum(length) - length)[row] + skip
                ends = np.concatenate([[0], np.cumsum(taken)])
                ids = ids[np.repeat(begin - ends[:-1], taken) + np.arange(ends[-1])]
                sums = [crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(start[row] + skip), pa.array(taken),
                     rows.column("doc_tokens").take(pa.array(row)), pa.array(sequence), pa.array(offset),
                     pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))],
                    schema.names)

    return ranked.mapInArrow(place, schema)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, tokens, lengths): each sequence of ``pack_documents`` put
    together, with the lengths of its pieces so that attention can stay inside them."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.tokens").alias("tokens"),
                    F.transform("parts.tokens", F.size).alias("lengths")))
