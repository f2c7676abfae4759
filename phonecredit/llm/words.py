"""Words of whole text columns, found and hashed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; UTF-8 never uses those bytes inside a longer
character. Each word gets a 64-bit code, a polynomial over its bytes. Two
different words share a code with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
# Bytes whose codes are computed together, few enough to stay in the cache.
_PIECE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _FOLDED_CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[i]`` is the
    index of text i's first word, and ``first`` has one entry more than texts.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self, i: int) -> bytes:
        """The words of text i with one space between them."""
        lo, hi = self.first[i], self.first[i + 1]
        if lo == hi:
            return b""
        return b" ".join(self.data[self.starts[lo]:self.ends[hi - 1]].tobytes().split())


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    powers = inverses = np.empty(0, dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        begin = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, begin + _PIECE_BYTES, "right")))
        size = int(ends[hi - 1] - begin)
        if len(powers) < size:
            powers = _powers(_BASE, max(size, _PIECE_BYTES))
            inverses = _powers(pow(_BASE, -1, 2**64), len(powers))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(byte_codes[data[begin:begin + size]] * powers[:size], out=sums[1:])
        a, b = starts[lo:hi] - begin, ends[lo:hi] - begin
        out[lo:hi] = (sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64)
        lo = hi
    return mix(out)


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of a string column; a null text has none.

    With ``fold_case`` the letters A-Z count as a-z in the codes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = _IS_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end ends its last word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = _codes(data, starts, ends, _FOLDED_CODES if fold_case else _BYTE_CODES)
    return Words(data, starts, ends, codes, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    sizes = batch.column(text).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    lo = 0
    while lo < len(batch):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` consecutive words: entry i covers words
    i to i + length - 1. Runs may cross texts; callers leave those out."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        out *= np.uint64(_BASE)
        out += codes[j:j + n]
    return mix(out)


def whole_runs(words: Words, length: int) -> np.ndarray:
    """Mask over word positions: True where ``length`` words of one text start."""
    ends = np.repeat(words.first[1:], words.counts())
    return np.arange(len(words.codes)) + length <= ends


def batches_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
