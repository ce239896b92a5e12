"""Languages of the words of code-switched text, by a linear-chain conditional random field.

A word speaks for a language through its affixes, its character trigrams and,
if it's common, itself; learned transitions say how readily one language
follows another. Forward-backward gives each word's probabilities, and their
mean over a text gives the text's main language.

Only whole texts are labelled, so training sequences are put together from
spans of labelled texts in different languages. Texts are labelled whole: long
ones are cut into segments, the effect of a segment on the state is computed
for all segments at once, and the exact messages are then passed along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.words import _BYTE_AT, Words, blocks, column, split_words, text_bytes

#: About so many labelled texts of each language are trained on; a hash of the text picks them.
SAMPLE_TEXTS = 150
#: Longer texts are not trained on.
SAMPLE_LENGTH = 20_000
#: Words of the sample that are features themselves.
LEXICON = 4000
UNKNOWN = "und"

_FEATURES = 1 << 17
_SEGMENT = 64
_ROUNDS = 40


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray
    #: A row for each hashed affix and trigram, then for each word of the lexicon, then one for other words.
    weights: np.ndarray
    transitions: np.ndarray


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Lower-case letters of the texts, all else turned to spaces, and the words they form."""
    lower = np.where((data - np.uint8(65)) < 26, data + np.uint8(32), data)
    lower[1:] += np.where((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E), np.uint8(32), np.uint8(0))
    data = np.where(((lower - np.uint8(97)) < 26) | (data >= 0x80), lower, np.uint8(32))
    return data, split_words(data, offsets)


def _features(data: np.ndarray, words: Words, which: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of the given words, and where each word's begin."""
    start, size = words.starts[which], (words.ends - words.starts)[which]
    count = size + 5
    at = np.cumsum(count) - count
    word = np.repeat(np.arange(len(which)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    here = start[word] + place
    padded = np.append(data, np.uint8(32))
    trigram = _BYTE_AT[padded[here - 1 * (here > 0)] * (place > 0)] * np.uint64(3) + _BYTE_AT[256 + padded[here].astype(np.int64)] + _BYTE_AT[512 + padded[here + 1].astype(np.int64)]
    out = np.empty(count.sum(), np.int64)
    slot = lambda h: ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)).astype(np.int64)
    out[at[word] + place] = slot(trigram)
    for i, (length, back) in enumerate(((3, False), (4, False), (3, True), (4, True))):
        h = np.full(len(which), np.uint64(i + 1))
        for k in range(length):
            byte = padded[np.where(back, start + size - 1 - k, start + k).clip(0, len(data))].astype(np.int64)
            h += np.where(k < size, _BYTE_AT[(1024 * (i + 1) + 256 * k) + byte], np.uint64(0))
        out[at + size + i] = slot(h)
    known = np.minimum(np.searchsorted(lexicon, words.hashes[which]), max(len(lexicon) - 1, 0))
    hit = lexicon[known] == words.hashes[which] if len(lexicon) else np.zeros(len(which), bool)
    out[at + size + 4] = _FEATURES + np.where(hit, known, len(lexicon))
    return out, at


def _pass(state: np.ndarray, potentials: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """States after each word of all rows: (rows, words, languages)."""
    out = np.empty_like(potentials)
    for t in range(potentials.shape[1]):
        new = (state @ transitions) * potentials[:, t]
        new /= new.sum(axis=1, keepdims=True)
        state = np.where(valid[:, t, None], new, state)
        out[:, t] = state
    return out


def _backward(state: np.ndarray, potentials: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """What follows each word says about it: (rows, words, languages)."""
    out = np.empty_like(potentials)
    for t in range(potentials.shape[1] - 1, -1, -1):
        out[:, t] = state
        new = (potentials[:, t] * state) @ transitions.T
        new /= new.sum(axis=1, keepdims=True)
        state = np.where(valid[:, t, None], new, state)
    return out


def train(texts: list[str], labels: list[str], seed: int = 0) -> Model:
    """Fit the field to sequences of 200 words made of spans of the labelled texts."""
    languages = sorted(set(labels))
    size = len(languages)
    data, words = _letters(*text_bytes(pa.array(texts, pa.string())))
    unique, first, inverse, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    if not size or not len(unique):
        return Model([], np.empty(0, np.uint64), np.zeros((_FEATURES + 1, 1)), np.ones((1, 1)))
    lexicon = np.sort(unique[np.argsort(-counts, kind="stable")[:LEXICON]])
    features, at = _features(data, words, first, lexicon)
    label = np.repeat(np.searchsorted(languages, labels), words.counts)
    # Spans of 1 to 60 words in random order, so that languages change within sequences.
    random = np.random.default_rng(seed)
    cut = np.zeros(len(label), bool)
    cut[np.cumsum(random.integers(1, 60, len(label))).clip(max=len(label) - 1)] = True
    cut[words.offsets[:-1][words.offsets[:-1] < len(label)]] = True
    order = np.argsort(random.permutation(cut.sum() + 1)[np.cumsum(cut)], kind="stable")
    length = min(200, len(order))
    order = order[: len(order) // length * length].reshape(-1, length)
    word, target = inverse[order], label[order]
    valid = np.ones(order.shape, bool)
    weights = np.zeros((_FEATURES + len(lexicon) + 1, size))
    jumps = np.zeros((size, size))
    seen_words = np.zeros((len(unique), size))
    np.add.at(seen_words, (word, target), 1)
    seen_jumps = np.zeros((size, size))
    np.add.at(seen_jumps, (target[:, :-1], target[:, 1:]), 1)
    parts = np.diff(np.append(at, len(features)))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, jumps)]
    for step in range(1, _ROUNDS + 1):
        emission = np.add.reduceat(weights[features], at)
        potentials = np.exp(emission - emission.max(axis=1, keepdims=True))[word]
        transitions = np.exp(jumps)
        uniform = np.full((len(order), size), 1 / size)
        before, after = _pass(uniform, potentials, valid, transitions), _backward(uniform, potentials, valid, transitions)
        chance = before * after
        chance /= chance.sum(axis=2, keepdims=True)
        expected = np.stack([np.bincount(word.ravel(), chance[..., k].ravel(), len(unique)) for k in range(size)], axis=1)
        pair = before[:, :-1, :, None] * transitions * (potentials * after)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        slope = np.repeat(seen_words - expected, parts, axis=0)
        slopes = [np.stack([np.bincount(features, slope[:, k], len(weights)) for k in range(size)], axis=1) - 0.1 * weights, seen_jumps - pair.sum(axis=(0, 1))]
        for x, g, m in zip((weights, jumps), slopes, moments, strict=True):  # Adam
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            x += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return Model(languages, lexicon, weights, np.exp(jumps))


def word_chances(words: Words, potentials: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probability of each language, given its whole text."""
    size = potentials.shape[1]
    count = -(-words.counts // _SEGMENT)
    text = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    nth = np.arange(len(text)) - first[text]
    at = (words.offsets[text] + nth * _SEGMENT)[:, None] + np.arange(_SEGMENT)
    valid = at < words.offsets[text + 1][:, None]
    at = np.minimum(at, len(potentials) - 1)
    psi = potentials[at]
    # The effect of each segment on every possible state before it.
    effect = np.broadcast_to(np.eye(size), (len(text), size, size))
    for t in range(_SEGMENT):
        new = (effect @ transitions) * psi[:, t, None, :]
        new = new / new.sum(axis=(1, 2), keepdims=True)
        effect = np.where(valid[:, t, None, None], new, effect)
    # States at the segments' ends, passed on along each text.
    before, after = np.full((len(text), size), 1 / size), np.full((len(text), size), 1 / size)
    by_length = np.argsort(-count, kind="stable")
    active = np.searchsorted(-count[by_length], -np.arange(1, count.max(initial=0) + 1), side="right")
    for step in range(1, len(active)):
        forward = first[by_length[: active[step]]] + step
        state = np.einsum("ni,nij->nj", before[forward - 1], effect[forward - 1])
        before[forward] = state / state.sum(axis=1, keepdims=True)
        back = first[by_length[: active[step]]] + count[by_length[: active[step]]] - 1 - step
        state = np.einsum("nij,nj->ni", effect[back + 1], after[back + 1])
        after[back] = state / state.sum(axis=1, keepdims=True)
    chance = _pass(before, psi, valid, transitions) * _backward(after, psi, valid, transitions)
    chance /= chance.sum(axis=2, keepdims=True)
    return chance[valid]


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for block in blocks(batches):
        texts = column(block, "text")
        data, words = _letters(*text_bytes(texts))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = np.full(block.num_rows, len(names) - 1), np.zeros(block.num_rows)
        if model.languages and len(words.hashes):
            _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            features, at = _features(data, words, first, model.lexicon)
            emission = np.add.reduceat(model.weights[features], at)
            potentials = np.exp((emission - emission.max(axis=1, keepdims=True)).clip(min=-50))
            chance = np.vstack([np.zeros(len(names) - 1), np.cumsum(word_chances(words, potentials[inverse], model.transitions), axis=0)])
            mean = (chance[words.offsets[1:]] - chance[words.offsets[:-1]]) / np.maximum(words.counts, 1)[:, None]
            best = np.where(lettered, mean.argmax(axis=1), best)
            score = np.where(lettered, mean.max(axis=1).clip(0, 1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [column(block, "doc_id"), column(block, "held_out"), pa.array(names[best], pa.string()), pa.array(score)],
            ["doc_id", "held_out", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, held_out: Column, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document.

    The field learns from text and lang of a bounded sample of the rows where
    ``held_out`` is false and lang isn't null; predictions read the text only.
    ``score`` is the mean probability of the predicted language over the words.
    Texts that are null or have no letter get ``und`` and 0, as do all texts if
    there is nothing to learn from. Repeated rows and null ids come back as
    they are.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    labelled = docs.filter(~F.col("held_out") & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_LENGTH))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    numbers = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(sample / n)) for lang, n in numbers.items()], F.lit(0.0))
    rows = labelled.filter(chance < share).select("text", "lang").orderBy("lang", "text").collect()
    model = train([r["text"] for r in rows], [r["lang"] for r in rows])
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        lambda b: _label(b, model), "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
