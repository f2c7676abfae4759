"""Fast ids for vocabularies whose tokens mark the ends of words.

Such a tokenizer lower-cases its text, drops white space and never joins what
stands on both sides of it, so each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from phonecredit.llm.bpe import token_bytes

WORD_END = "</w>"
# How the tokenizer splits text; a newline, which it drops, keeps words apart here.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
# Below this character no text changes when normalised, and lower case is plain.
_PLAIN = "ɐ"


class WordEncoder:
    """Encodes texts as the tokenizers library does, in a fraction of the time.

    ``definition`` is the JSON text of a tokenizer file in which every merge
    makes the next id. A newline stands for the end of a word, so that merges by
    rank give the same tokens. Words with special tokens or characters outside
    the Latin blocks go to the library itself.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        parsed = json.loads(definition)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {token_bytes(t.removesuffix(WORD_END)) + b"\n" * t.endswith(WORD_END): i
                 for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.between = ranks[b"\n"]  # no word holds a newline, so this id only separates them
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.special = regex.compile("|".join(map(regex.escape, sorted(special))) or "(?!)")
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids begin and end."""
        plain = np.fromiter(((w.isascii() or max(w) < _PLAIN) and not ("<" in w and self.special.search(w))
                             for w in words), bool, len(words))
        begins, ends = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        ids = np.empty(0, np.int32)
        if plain.any():
            split = _SPLIT.findall("\n".join(w for w, p in zip(words, plain) if p).lower())
            ids = self.fast.encode_to_numpy("\n".join(split) + "\n", disallowed_special=()).astype(np.int32)
            cuts = np.flatnonzero(ids == self.between)  # two between neighbouring words
            begins[plain], ends[plain] = np.append(0, cuts[1::2] + 1), np.append(cuts[::2], len(ids))
        if not plain.all():
            found = self.library.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
            more = [f.ids for f in found]
            ends[~plain] = len(ids) + np.cumsum([len(m) for m in more])
            begins[~plain] = ends[~plain] - [len(m) for m in more]
            ids = np.concatenate([ids, np.array([i for m in more for i in m], np.int32)])
        return ids, begins, ends

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` after it, and each text's number of ids."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        ids, begins, ends = self._word_ids(coded.dictionary.to_pylist())
        place = coded.indices.to_numpy(zero_copy_only=False)
        sizes = (ends - begins)[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        text_ends = before[np.cumsum(counts)]
        found = ids[np.repeat(begins[place] - before[:-1], sizes) + np.arange(before[-1])]
        return np.insert(found, text_ends, end_id), np.diff(text_ends, prepend=0) + 1
