"""Byte-level BPE encoding that reuses chunks of text seen before.

A rolling hash over the last bytes cuts texts into chunks, so a passage is cut
alike wherever it stands. Each distinct chunk is encoded once per task. A cut
may fall inside a word, so every join is repaired: the text from the last safe
place before the cut to the first one after it is encoded anew. A place is safe
between a visible character and white space, since the tokenizer's pattern
always splits there; the tokens on both sides then agree with those of the
whole text. If a chunk has no safe place, the repaired part grows on into the
next chunk.
"""

from __future__ import annotations

import json
import re
from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from phonecredit.llm.words import slices

# A chunk ends where the top bits of the rolling hash are zero: every 1,024
# bytes on average.
_CUT_BITS = 10
_WINDOW = 16
# Chunks after which the table starts afresh, which bounds its memory to about
# 100 MB and changes no result.
_MOST_CHUNKS = 20_000

# How byte-level vocabularies of this kind split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SPACES = (b" ", b"\t", b"\n", b"\r", b"\f", b"\v")
_FIRST_SAFE = re.compile(rb"[^ \t\n\r\f\v](?=[ \t\n\r\f\v])")
# White space beyond ASCII could make a place unsafe; such texts are not cut.
_WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; the last entry is the text's length."""
    codes = _BYTE_CODES[np.frombuffer(text, np.uint8)]
    step = 1
    while step < _WINDOW:  # after each step a code covers twice as many bytes
        codes[step:] += codes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 2**64))
        step *= 2
    cuts = np.flatnonzero(codes[_WINDOW:-1] >> np.uint64(64 - _CUT_BITS) == 0) + _WINDOW + 1
    return [*cuts.tolist(), len(text)]


def token_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for.

    Byte-level vocabularies write a visible Latin-1 character for its own byte
    and the characters from 256 on for the other bytes in order.
    """
    return bytes(map(_BYTE_OF.__getitem__, token))


_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class TextEncoder:
    """Encodes whole texts with a byte-level BPE vocabulary.

    ``definition`` is the JSON text of a tokenizer file of the tokenizers
    library, in which every merge makes the next id. Ids equal those of that
    library, which takes several times as long. They are returned as
    packed unsigned 32-bit integers. Special tokens written out in a
    text become their ids.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {token_bytes(t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.special = set(special)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for null or empty text."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special=self.special)).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8, special tokens included."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return data.decode(errors="replace").encode()


class ChunkEncoder(TextEncoder):
    """A ``TextEncoder`` that encodes each distinct chunk of text once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """(text before the first safe place, ids from there to the last safe
        place, text after it); None for a chunk without a safe place."""
        found = self.chunks.get(chunk)
        if found is None:
            first = _FIRST_SAFE.search(chunk)
            if not first:
                return None
            last = len(chunk[:max(map(chunk.rfind, _SPACES)) + 1].rstrip())
            if len(self.chunks) >= _MOST_CHUNKS:
                self.chunks.clear()
            found = chunk[:first.end()], super().encode(chunk[first.end():last].decode()), chunk[last:]
            self.chunks[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for null or empty text."""
        if not text:
            return b""
        if not text.isascii() and _WIDE_SPACE.search(text) or any(s in text for s in self.special):
            return super().encode(text)
        data = text.encode()
        out, open_text, begin = [], b"", 0
        for end in chunk_ends(data):
            chunk = self._chunk(data[begin:end])
            if chunk:
                head, ids, tail = chunk
                out += super().encode((open_text + head).decode()), ids
                open_text = tail
            else:
                open_text += data[begin:end]
            begin = end
        out.append(super().encode(open_text.decode()))
        return b"".join(out)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Packed ids of several texts as one list column."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def with_token_ids(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with one more column, the token ids of each whole text.

    A null or empty text has an empty list. Other columns stay as they are; a
    column already called ``ids`` is replaced.
    """
    docs = docs.drop(ids)

    def encode(batches):
        encoder = ChunkEncoder(definition)
        for batch in batches:
            for part in slices(batch, text):
                found = id_lists([encoder.encode(t) for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, ids])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Result, one row per input row: the id, n_tokens, ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256 (of the decoded text in UTF-8), so
    that runs and engines can be compared without storing the ids. A null text
    counts as empty. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id), F.col(text).alias("_text"))
    schema = StructType([docs.schema[0], StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])

    def digest(batches):
        encoder = ChunkEncoder(definition)
        decimal = {i: str(i) for i in encoder.bytes_of}
        for batch in batches:
            for part in slices(batch, "_text"):
                sizes, written, decoded = [], [], []
                for one in part.column("_text").to_pylist():
                    ids = np.frombuffer(encoder.encode(one), np.uint32)
                    sizes.append(len(ids))
                    written.append(sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                    decoded.append(sha256(encoder.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(written, pa.string()),
                     pa.array(decoded, pa.string())], schema.names)

    return docs.mapInArrow(digest, schema)
