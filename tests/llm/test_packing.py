"""Packing: ids against the tokenizers library, and places that hold every token once."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from phonecredit.llm.packing import pack_documents, packed_sequences, plan_packing
from phonecredit.llm.word_bpe import WordEncoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts(n=400):
    """Random texts, made up for the test, with odd spaces, marks and special tokens."""
    rng = random.Random(4)
    bits = ["word", "Straße", "ΟΔΟΣ", "it's", "DON'T", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "é", "́",
            "İ", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "123", "4.5", "漢字", "🙂", "‍", "...", "'", "s", "\r\n", "\x00"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(0, 30))) for _ in range(n)]


def test_ids_equal_the_tokenizers_library(definition):
    latin = ["".join(map(chr, range(a, a + 16))) for a in range(0, 0x260, 16)]
    texts = [*odd_texts(), "", *latin, *" ".join(latin).replace("\n", "")]
    tokenizer = Tokenizer.from_str(definition)
    ids, sizes = WordEncoder(definition).encode(pa.array(texts), 2)
    got = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("seed", range(30))
def test_every_plan_fills_sequences_once(seed):
    rng = random.Random(seed)
    size, padding = rng.choice([16, 64, 100]), rng.choice([0, 0.05])
    histogram = {rng.randint(1, size): rng.choice([1, 3, 50, 1000]) for _ in range(rng.randint(1, 40))}
    plan = plan_packing(histogram, size, padding)
    lengths = np.repeat(list(histogram), list(histogram.values()))
    ranks = np.concatenate([np.arange(n) for n in histogram.values()])
    row, skip, taken, sequence, offset = plan.places(lengths, ranks)
    pieces = defaultdict(list)
    for r, s, n in zip(row, skip, taken):
        pieces[r].append((s, n))
    for r, length in enumerate(lengths):
        at = 0
        for s, n in sorted(pieces[r]):
            assert s == at and n > 0
            at += n
        assert at == length
    filled = Counter()
    for s, o, n in sorted(zip(sequence, offset, taken)):
        assert filled[s] == o
        filled[s] += n
    assert sorted(filled) == list(range(len(filled)))
    assert all(n <= size and (size - n <= padding * size or n & (n - 1) == 0) for n in filled.values())
    assert len(row) - len(lengths) <= len(filled) + 2 * size.bit_length()  # few documents are cut


def test_documents_come_back_whole(spark, definition):
    texts = [*odd_texts(60), None, "", "long " * 700, "same length", "same length"]
    docs = spark.createDataFrame([(i % 62, t, i) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = pack_documents(docs.repartition(4), definition, size=128).cache()
    tokenizer = Tokenizer.from_str(definition)
    want = Counter(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    rows = pieces.collect()
    assert all(r.ids_crc32 == crc32(np.array(r.tokens, "<u4")) for r in rows)
    assert sum(r.length for r in rows) == sum(k * n for k, n in want.items())
    alone = [i for i in range(62) if i > 2]
    for i in alone:
        mine = sorted((r.start, r.tokens) for r in rows if r.doc_id == i)
        assert sum((t for _, t in mine), []) == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
    for r in packed_sequences(pieces).collect():
        assert len(r.tokens) == sum(r.lengths) <= 128
        for p in (p for p in rows if p.sequence_id == r.sequence_id):
            assert r.tokens[p.offset:p.offset + p.length] == p.tokens
    assert pack_documents(docs.limit(0), definition).count() == 0
