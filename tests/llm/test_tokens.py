import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from phonecredit.llm.bpe import ChunkEncoder, TextEncoder, chunk_ends, round_trip, with_token_ids
from phonecredit.llm.token_files import read_token_table, with_ids_crc32, write_token_table


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


def made_up_texts(n, seed=5):
    """Invented texts from parts that tokenizers split in odd ways."""
    rng = random.Random(seed)
    plain = ["the", " of", " ", "  ", "\n", "'s", "'ll", ".", " 12", "é", " größe", "word", " Hello"]
    odd = plain + ["\xa0", " ", "　", "\x85", "\x1f", "\r\n", "\x0b", "​", "日本", "🙂", "<|endoftext|>", "x" * 40]
    return [None, "", " ", "\n\n", "x" * 9000, " " * 3000 + "a"] + [
        "".join(rng.choice(odd if k % 3 == 0 else plain) for _ in range(rng.choice([1, 5, 40, 3000])))
        for k in range(n)]


def test_ids_equal_the_tokenizers_library(definition, tokenizer):
    plain, chunked = TextEncoder(definition), ChunkEncoder(definition)
    for text in made_up_texts(400):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(plain.encode(text), np.uint32).tolist() == want
        assert np.frombuffer(chunked.encode(text), np.uint32).tolist() == want
        assert chunked.decode(np.array(want, np.uint32)).decode() == tokenizer.decode(want, skip_special_tokens=False)


def test_shared_passages_give_shared_chunks(definition):
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = words(3000)
    encoder = ChunkEncoder(definition)
    encoder.encode(words(50) + " " + passage)
    known = len(encoder.chunks)
    encoder.encode(words(70) + "\n" + passage)
    assert known > 10 and len(encoder.chunks) <= known + 3
    assert chunk_ends(b"short") == [5]


def test_round_trip_and_column(spark, definition, tokenizer):
    rows = [(i, t, i) for i, t in enumerate(made_up_texts(30))] + [(None, "null id", 1), (3, "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text long").repartition(3)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = sorted(((r[0], len(i), sha(",".join(map(str, i))), sha(r[1] or "")) for r, i in zip(rows, ids)), key=str)
    assert sorted(map(tuple, round_trip(docs.drop("_text"), definition).collect()), key=str) == want
    got = with_token_ids(docs, definition).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*r, i) for r, i in zip(rows, ids)), key=str)
    assert round_trip(docs.limit(0), definition).count() == 0


def test_token_table(spark, definition, tokenizer, scratch):
    rows = list(enumerate(made_up_texts(60)))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_table(docs, f"{scratch}/t", definition)
    table = read_token_table(spark, f"{scratch}/t")
    want, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, table.select("doc_id", "start", "n_tokens", "tokens").collect())) == want
    sums = {r.doc_id: r.ids_crc32 for r in with_ids_crc32(table).collect()}
    assert sums == {d: zlib.crc32(np.array(ids, "<u4").tobytes()) for d, _, _, ids in want}


def test_empty_token_table(spark, definition, scratch):
    write_token_table(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", definition)
    assert with_ids_crc32(read_token_table(spark, f"{scratch}/t")).count() == 0
