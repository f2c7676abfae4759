"""Language of texts that may switch languages, by a conditional random field.

A linear-chain model labels every word of a text with a language. Its evidence
for a word is the sum of learned weights of the word itself (the lexicon), its
beginning and end, and its byte n-grams; learned transition weights say how
often neighbouring words change language. Forward-backward gives each word's
probabilities, and a text's language is the one with the largest share of its
words.

The model is fitted on the driver from a bounded sample; texts are labelled in
tasks, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from phonecredit.llm.words import Words, find_words, slices
from phonecredit.operators.storage import stored

FEATURE_BITS = 16
UNKNOWN = "und"
_BLOCK = 64  # words handled in step with those of other texts
_SPAN = 40  # words in each piece of a training text
_STEP_PIECES = 1000  # pieces that one step of the fit takes


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def byte_features(words: Words) -> list[np.ndarray]:
    """For every byte, the slots of the 1-, 2- and 3-grams that end there.
    White space counts as one kind of byte, so n-grams at the start of a word
    are its prefixes."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    one = np.where(np.cumsum(inside[:-1]) > 0, words.data, 32).astype(np.uint64)
    before = np.append(np.uint64(32), one[:-1])[:len(one)]
    before[words.starts] = 32
    two = one << np.uint64(8) | before
    earlier = np.append(np.uint64(32), before[:-1])[:len(one)]
    return [_slot(one, 1), _slot(two, 2), _slot(two << np.uint64(8) | earlier, 3)]


def word_features(words: Words) -> list[np.ndarray]:
    """For every word, the slots of the word itself and of its last bytes."""
    last = np.zeros(len(words.ends), np.uint64)
    out = []
    for n in range(1, 4):
        at = words.ends - n
        last = last << np.uint64(8) | np.where(at >= words.starts, words.data[np.maximum(at, 0)], 32).astype(np.uint64)
        out.append(_slot(last, 10 + n))
    return [*out, _slot(words.codes, 4)]


def evidence(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum of each word's feature weights: one row per word."""
    if not len(words.starts):
        return np.zeros((0, weights.shape[1]))
    total = np.zeros((len(words.starts), weights.shape[1]), np.float32)
    edges = np.stack([words.starts, words.ends], 1).ravel()
    edges = edges[:-1] if edges[-1] == len(words.data) else edges
    for slots in byte_features(words):
        total += np.add.reduceat(weights[slots], edges, axis=0)[::2]
    for slots in word_features(words):
        total += weights[slots]
    return total.astype(np.float64)


@dataclass
class LanguageModel:
    """Learned weights: features by language, and language by next language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _normal(rows: np.ndarray, axes: int | tuple[int, ...]) -> np.ndarray:
    return rows / rows.sum(axes, keepdims=True)


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each word's languages by forward-backward.

    Text i's words are rows ``first[i]`` to ``first[i + 1] - 1``. Texts are cut
    into blocks that advance in step; the product of a block's transition
    matrices carries messages across it, so that a long text takes few steps.
    """
    k = scores.shape[1]
    sizes = np.diff(first)
    n_blocks = -(-sizes // _BLOCK)
    begin = np.cumsum(n_blocks) - n_blocks
    text = np.repeat(np.arange(len(sizes)), n_blocks)
    order = np.arange(len(text)) - begin[text]
    start = first[text] + order * _BLOCK
    length = np.minimum(_BLOCK, first[text + 1] - start)
    place = start[:, None] + np.arange(_BLOCK)
    real = np.arange(_BLOCK) < length[:, None]
    local = np.exp(scores - scores.max(1, keepdims=True))[np.where(real, place, 0)]
    change = np.exp(transitions - transitions.max())
    # Nothing comes before a text's first word, so no change leads to it.
    entry = np.where((order == 0)[:, None, None], np.eye(k), change)
    through = np.broadcast_to(np.eye(k), (len(text), k, k))
    for t in range(_BLOCK):
        step = _normal(through @ (change if t else entry) * local[:, t, None], (1, 2))
        through = np.where(real[:, t, None, None], step, through)
    ahead, back = np.full((len(text), k), 1 / k), np.full((len(text), k), 1 / k)
    for j in range(1, int(n_blocks.max(initial=0))):
        now = np.flatnonzero(order == j)
        ahead[now] = _normal((ahead[now - 1, None] @ through[now - 1])[:, 0], 1)
        now = begin[n_blocks > j] + n_blocks[n_blocks > j] - 1 - j
        back[now] = _normal((through[now + 1] @ back[now + 1, :, None])[:, :, 0], 1)
    forward = np.empty((len(text), _BLOCK, k))
    for t in range(_BLOCK):
        ahead = (ahead[:, None] @ (change if t else entry))[:, 0] * local[:, t]
        ahead = forward[:, t] = _normal(ahead, 1)
    for t in reversed(range(_BLOCK)):
        forward[:, t] *= back
        back = np.where(real[:, t, None], _normal((back * local[:, t]) @ change.T, 1), back)
    return _normal(forward[real], 1)


def training_texts(docs: DataFrame, most_texts: int, text: str = "text", lang: str = "lang") -> list[tuple[str, str]]:
    """At most ``most_texts`` labelled texts, whole, as (lower-case text, language).

    Copies of a text with the same language count once. Every language gets the
    same number of texts; what one with fewer texts leaves goes to the others.
    So none is missing unless there are more than ``most_texts`` languages.
    Within a language the choice goes by a hash of the text.
    """
    chosen = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("place"))
    schema = "lang string, text string, place long"

    def choose(batches):
        """Texts of the first ``most_texts`` places of each language in this task."""
        texts: dict[str, dict[int, str]] = {}
        last: dict[str, int] = {}
        for batch in batches:
            for name, one, place in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "place"))):
                found = texts.setdefault(name, {})
                if place in found or place > last.get(name, place) or one.isspace() or not one:
                    continue
                found[place] = one
                if len(found) >= 2 * most_texts:
                    first = sorted(found)[:most_texts]
                    texts[name], last[name] = {p: found[p] for p in first}, first[-1]
        for name, found in texts.items():
            first = sorted(found)[:most_texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(first), pa.string()), pa.array([found[p] for p in first], pa.string()),
                 pa.array(first, pa.int64())], ["lang", "text", "place"])

    found = stored(chosen.mapInArrow(choose, schema).dropDuplicates(["lang", "place"])
                   .withColumn("part", F.shiftright("place", 52)), "training-texts")
    # Only the first parts of each language's hash range are put in order: those
    # with fewer than ``most_texts`` texts before them.
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (found.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .where(F.col("before") < most_texts).select("lang", "part"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    rows = (found.join(stored(first, "training-parts"), ["lang", "part"]).withColumn("turn", turn)
            .orderBy("turn", "place", "lang").limit(most_texts).collect())
    return [(r.text.lower(), r.lang) for r in sorted(rows, key=lambda r: (r.place, r.text, r.lang))]


def fit(texts: list[tuple[str, str]], passes: int = 2, least_steps: int = 60, seed: int = 1) -> LanguageModel:
    """Fit a model by gradient steps on the likelihood of the words' languages.

    Every word of every text is used ``passes`` times, or more often if that
    would give too few steps. Texts carry one label each, so they are cut into
    pieces, and sequences of several pieces are put together at random; they
    teach the transitions that languages do change.
    """
    languages = sorted({lang for _, lang in texts})
    pieces = [(" ".join(words[at:at + _SPAN]), languages.index(lang))
              for words, lang in ((text.split(), lang) for text, lang in texts) for at in range(0, len(words), _SPAN)]
    k = len(languages)
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k)))
    seen = np.full_like(model.weights, 1e-6), np.full((k, k), 1e-6)
    steps = -(-len(pieces) // _STEP_PIECES)
    for _ in range(max(passes, -(-least_steps // steps))):
        for chosen in np.array_split(rng.permutation(len(pieces)), steps):
            _step(model, [pieces[i] for i in chosen], seen, rng)
    return model


def _step(model: LanguageModel, pieces: list[tuple[str, int]], seen: tuple[np.ndarray, np.ndarray],
          rng: np.random.Generator) -> None:
    """One gradient step on some pieces; ``seen`` sums the squared slopes so far."""
    k = len(model.languages)
    words = find_words(pa.array([text for text, _ in pieces], pa.string()))
    truth = np.repeat([lang for _, lang in pieces], words.counts()).astype(int)
    ends = np.flatnonzero(rng.random(len(pieces)) < 0.4) + 1  # where sequences end
    first = np.unique(np.concatenate([[0], words.first[ends], words.first[-1:]]))
    found = marginals(evidence(words, model.weights), first, model.transitions)
    error = np.eye(k)[truth] - found
    sizes = words.ends - words.starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner))
    slope = -0.01 * model.weights
    for slots, owners in [*((s[inside], owner) for s in byte_features(words)),
                          *((s, slice(None)) for s in word_features(words))]:
        slope += np.stack([np.bincount(slots, error[owners, j], len(slope)) for j in range(k)], 1)
    # Expected changes between neighbours, from the words' probabilities.
    inner = np.ones(len(truth), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    pairs = found[inner - 1, :, None] * np.exp(model.transitions) * found[inner, None]
    changes = -_normal(pairs, (1, 2)).sum(0) if len(inner) else np.zeros((k, k))
    np.add.at(changes, (truth[inner - 1], truth[inner]), 1)
    for weights, change, total in ((model.weights, slope, seen[0]), (model.transitions, changes, seen[1])):
        total += change ** 2
        weights += (0.1 * change / np.sqrt(total)).astype(weights.dtype)


def label_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The main language of every whole text.

    Result, one row per input row: the id, the columns in ``keep``, lang_pred
    and score (the language's share of the words, weighted by probability).
    Text that is null or has no letter is ``und`` with score 0. Other columns
    are ignored.
    """
    rows = docs.select(F.col(doc_id), *keep, F.col(text).alias("_text"))
    fields = [f for f in rows.schema if f.name != "_text"]
    names = [*model.languages, UNKNOWN]

    def label(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column("_text")
                words = find_words(pc.utf8_lower(texts))
                found = marginals(evidence(words, model.weights), words.first, model.transitions)
                counts = words.counts()
                sums = np.vstack([np.zeros(found.shape[1]), np.cumsum(found, 0)])
                shares = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(counts, 1)[:, None]
                known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
                best = np.where(known, shares.argmax(1), len(names) - 1)
                score = np.where(known, np.minimum(shares.max(1), 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(fields))), pa.array([names[i] for i in best], pa.string()),
                     pa.array(score)], [*(f.name for f in fields), "lang_pred", "score"])

    return rows.mapInArrow(label, StructType([*fields, StructField("lang_pred", StringType()),
                                              StructField("score", DoubleType())]))


def predict_languages(docs: DataFrame, most_texts: int = 2000, doc_id: str = "doc_id", text: str = "text",
                      lang: str = "lang") -> DataFrame:
    """Fit on two thirds of the documents and label all of them.

    Documents whose id, written out, has a CRC-32 with remainder 1 modulo 3 are
    held out of the fit. At most ``most_texts`` labelled texts are used, shared
    out among the languages. The result is that of ``label_languages`` with
    held_out after the id. Without any labelled text every text is ``und``.
    """
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    marked = docs.select(F.col(doc_id), F.col(text), F.col(lang), held_out.alias("held_out"))
    texts = training_texts(marked.where("NOT held_out"), most_texts, text, lang)
    if not texts:
        return marked.select(doc_id, "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return label_languages(marked, fit(texts), doc_id, text, keep=("held_out",))
