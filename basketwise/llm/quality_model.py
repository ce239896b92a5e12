"""Text quality as perplexity under a language model of trusted text.

The model is an interpolated Kneser-Ney bigram model with three discounts per
order. Half of the trusted texts are counted, all of them and whole, and what
is too perplexing is a quantile of the other half, taken for each language.

The counts grow with the corpus, so they are never held in one place. They are
dealt to buckets by the hashes of their words. Texts are encoded in blocks of
some megabytes; each block asks the buckets for what they know of its distinct
word pairs and words, and gets the part of the model that its own texts need.
A large corpus is taken in several passes, each with a share of the documents,
so that only that share's words and messages lie on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint, temporary_copy
from basketwise.llm.language_model import _distinct, _packed, _read, _shuffles_removed
from basketwise.llm.words import blocks, column, mix, signed, split_words, text_bytes

#: This share of trusted text is less perplexing than the threshold.
QUANTILE = 0.99
#: The threshold is this factor above the quantile.
MARGIN = 1.5
#: Shorter texts are kept: their perplexity says little.
LEAST_WORDS = 50
#: Text bytes of a block (one text is never split), and of all texts for each bucket.
BLOCK_BYTES = 1 << 23
BUCKET_BYTES = 1 << 25
#: Shares of the documents that are taken one after the other to save disk; small corpora take fewer.
PASSES = 8

_START = np.uint64(0x53544152)
_TEXTS = "block bigint, doc_id array<bigint>, lang array<string>, n bigint, sizes binary, words binary, numbers binary"


_PARTS = "bucket int, keys binary, values binary"


@dataclass
class Model:
    """A row for each bucket with all that it knows, and the probability of a new word.

    The first ``buckets`` have the discounted count of each word pair. As many
    more have three numbers for each word: the count of pairs that it begins, the
    share of them that goes to the lower order, and its own probability there.
    """

    parts: DataFrame
    buckets: int
    unknown: float


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before + np.uint64(1)) + word


def _before(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.append(_START, hashes[:-1])
    out[offsets[:-1][offsets[:-1] < len(out)]] = _START
    return out[: len(hashes)]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = split_words(*text_bytes(column(block, "text")))
        yield pa.RecordBatch.from_arrays([signed(_before(words.hashes, words.offsets)), signed(words.hashes)], ["before", "word"])


def _discounts(table: DataFrame) -> list[float]:
    """The discounts of counts 1, 2 and from 3 on, after Chen and Goodman."""
    of = {r["n"]: r["count"] for r in table.filter("n <= 4").groupBy("n").count().collect()}
    if not all(of.get(i) for i in (1, 2, 3, 4)):
        return [0.5, 0.75, 0.9]
    y = of[1] / (of[1] + 2 * of[2])
    return [min(max(i - (i + 1) * y * of[i + 1] / of[i], 0.05), i - 0.05) for i in (1, 2, 3)]


def _discount(n: str, d: list[float]):
    return F.when(F.col(n) == 1, d[0]).when(F.col(n) == 2, d[1]).otherwise(d[2])


def _bucket_width(buckets: int) -> np.uint64:
    """Buckets, of which there are two or more, are equal ranges of keys."""
    return np.uint64((1 << 64) // buckets + 1)


def _steps(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _stored(rows: DataFrame, buckets: int, values: list[str]) -> DataFrame:
    """A row for each bucket with its keys in order and their ``values``; ``rows`` are of pairs if they have ``before``."""
    pairs = "before" in rows.columns

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = column(batch, "word").to_numpy().view(np.uint64)
            keys = _pair_keys(column(batch, "before").to_numpy().view(np.uint64), word) if pairs else mix(word)
            bucket = (keys // _bucket_width(buckets)).astype(np.int32) + np.int32(0 if pairs else buckets)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), signed(keys), *(column(batch, name) for name in values)], ["bucket", "key", *values])

    def gathered(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        numbers = np.column_stack([table[name].to_numpy() for name in values])[order]
        return pa.table({"bucket": table["bucket"][:1], "keys": pa.array([_steps(keys[order])], pa.binary()), "values": pa.array([_packed(numbers.ravel())], pa.binary())})

    schema = "bucket int, key bigint, " + ", ".join(f"{name} double" for name in values)
    return rows.mapInArrow(dealt, schema).groupBy("bucket").applyInArrow(gathered, _PARTS)


def train(texts: DataFrame, buckets: int = 2) -> Model:
    """A model of the whole column ``text``."""
    counted = texts.select("text").mapInArrow(_pairs, "before bigint, word bigint").groupBy("before", "word").agg(F.count(F.lit(1)).alias("n"))
    # The lower order counts the different words before a word.
    lower = lambda pairs: pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    with temporary_copy(counted) as pairs, temporary_copy(lower(pairs)) as types:
        d, lower_d = _discounts(pairs), _discounts(types)
        total, left, many = types.agg(F.sum("n"), F.sum(_discount("n", lower_d)), F.count(F.lit(1))).first()
        unknown = left / total / (many + 1) if total else 1.0
        none = F.lit(None).cast("double")
        begun = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n").cast("double").alias("total"), F.sum(_discount("n", d)).alias("left"))
        histories = begun.select("word", "total", (F.col("left") / F.col("total")).alias("left"), none.alias("own"))
        own = types.select("word", none.alias("total"), none.alias("left"), ((F.col("n") - _discount("n", lower_d)) / float(total or 1) + unknown).alias("own"))
        names = ["total", "left", "own"]
        words = histories.unionByName(own).groupBy("word").agg(*(F.coalesce(F.max(name), F.lit(float("nan"))).alias(name) for name in names))
        of_pairs = pairs.select("before", "word", (F.col("n") - _discount("n", d)).alias("value"))
        parts = [checkpoint(_stored(of_pairs, buckets, ["value"])), checkpoint(_stored(words, buckets, names))]
        return Model(reduce(DataFrame.unionByName, parts), buckets, unknown)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of texts: its distinct words and, in order, the number of each text's words among them."""
    at_block = TaskContext.get().partitionId() << 32
    for block in blocks(batches, size=BLOCK_BYTES):
        parts = [split_words(*text_bytes(column(part, "text"))) for part in blocks([block])]
        words, _, number = _distinct(np.concatenate([part.hashes for part in parts])) if sum(len(part.hashes) for part in parts) else (np.empty(0, np.uint64), None, np.empty(0, np.int64))
        lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), column(block, name)) for name in ("doc_id", "lang")]
        binary = [np.concatenate([part.counts for part in parts]).astype(np.int32), np.diff(words, prepend=np.uint64(0)), number.astype(np.int32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([at_block]), *lists, pa.array([len(number)]), *(pa.array([_packed(x)], pa.binary()) for x in binary)],
            ["block", "doc_id", "lang", "n", "sizes", "words", "numbers"],
        )
        at_block += 1


class _Block:
    """A block's texts, and the keys of all that they need of the model."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        value = lambda name: row.column(row.schema.get_field_index(name))[0]
        self.id, self.doc_id, self.lang = value("block").as_py(), value("doc_id").values, value("lang").values
        self.sizes = _read(value("sizes"), np.int32).astype(np.int64)
        words = np.cumsum(_read(value("words"), np.uint64), dtype=np.uint64)
        self.word = _read(value("numbers"), np.int32).astype(np.int64)
        # The history of a text's first word comes after all words.
        self.history = np.append(len(words), self.word)[:-1]
        self.history[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = len(words)
        histories = np.append(words, _START)
        self.pairs, self.pair = np.empty(0, np.uint64), self.word
        if len(self.word):
            self.pairs, _, self.pair = _distinct(_pair_keys(histories[self.history], words[self.word]))
        keys = mix(histories)
        self.order = np.argsort(keys)
        self.words = keys[self.order]

    def requests(self, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        """The keys that each bucket is asked for, in order."""
        cuts = np.arange(1, buckets, dtype=np.uint64) * _bucket_width(buckets)
        for first, keys in ((0, self.pairs), (buckets, self.words)):
            for bucket, some in enumerate(np.split(keys, np.searchsorted(keys, cuts)), first):
                if len(some):
                    yield bucket, some

    def logs(self, answers: np.ndarray, unknown: float) -> np.ndarray:
        """The logarithm of each word's probability; ``answers`` are the buckets' values of all keys in order."""
        pair, of_words = np.split(answers, [len(self.pairs)])
        values = np.empty((len(self.order), 3))
        values[self.order] = of_words.reshape(-1, 3)
        total, left, own = np.where(np.isnan(values), [1.0, 1.0, unknown], values).T
        return np.log(np.nan_to_num(pair)[self.pair] / total[self.history] + left[self.history] * own[self.word])


def _requests(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            block = _Block(batch.slice(at, 1))
            for bucket, keys in block.requests(buckets):
                yield pa.RecordBatch.from_arrays([pa.array([block.id]), pa.array([bucket], pa.int32()), pa.array([_steps(keys)], pa.binary())], ["block", "bucket", "keys"])


def _keys(value: pa.Scalar) -> np.ndarray:
    return np.cumsum(_read(value, np.uint64), dtype=np.uint64)


def _answer(requests: pa.Table, part: pa.Table, buckets: int) -> pa.Table:
    """What a bucket knows of each block's keys; NaN where it has nothing."""
    answers = []
    if len(requests):
        width = 1 if requests["bucket"][0].as_py() < buckets else 3
        known, values = np.empty(0, np.uint64), np.empty((0, width))
        if len(part):
            known, values = _keys(part["keys"][0]), _read(part["values"][0], np.float64).reshape(-1, width)
        # A last row for keys that aren't known.
        values = np.append(values, np.full((1, width), np.nan), axis=0)
        for request in requests["keys"]:
            keys = _keys(request)
            at = np.searchsorted(known, keys)
            at[np.append(known, np.uint64(0))[at] != keys] = len(known)
            answers.append(_packed(values[at].ravel()))
    return pa.table({"block": requests["block"], "bucket": requests["bucket"], "answers": pa.array(answers, pa.binary())})


def _perplexity(text: pa.Table, answers: pa.Table, unknown: float) -> pa.Table:
    block = _Block(text)
    logs = np.append(0, np.cumsum(block.logs(np.concatenate([_read(x, np.float64) for x in answers.sort_by("bucket")["answers"]]), unknown)))
    end = np.cumsum(block.sizes)
    perplexity = np.exp((logs[end - block.sizes] - logs[end]) / np.maximum(block.sizes, 1))
    return pa.table({"doc_id": block.doc_id, "lang": block.lang, "n_words": block.sizes, "perplexity": perplexity})


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang, n_words, perplexity) of every document."""
    buckets, unknown = model.buckets, model.unknown
    passes = min(PASSES, buckets - 1)

    def scored(number: int) -> DataFrame:
        mine = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == number)
        with temporary_copy(mine.mapInArrow(_encode, _TEXTS)) as texts:
            requests = texts.mapInArrow(lambda batches: _requests(batches, buckets), "block bigint, bucket int, keys binary")
            both = requests.groupBy("bucket").cogroup(model.parts.groupBy("bucket"))
            answers = both.applyInArrow(lambda asked, part: _answer(asked, part, buckets), "block bigint, bucket int, answers binary")
            rows = texts.groupBy("block").cogroup(answers.groupBy("block"))
            return checkpoint(rows.applyInArrow(lambda text, answer: _perplexity(text, answer, unknown), "doc_id bigint, lang string, n_words bigint, perplexity double"))

    return reduce(DataFrame.unionByName, map(scored, range(passes)))


def quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, n_words, perplexity, threshold, kept) for every document.

    ``docs`` has doc_id, text and lang; ``trusted`` has the doc_ids of texts
    known to be good. Half of them, by a hash of the id, are learnt from, the
    others set the thresholds. A language without such texts gets the threshold
    of all of them, and if there are none at all, everything is kept. Texts of
    fewer than LEAST_WORDS words, null texts among them, are kept. Repeated
    rows and null ids come back as they are.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    trusted = trusted.select(F.col("doc_id").cast("bigint").alias("doc_id")).filter("doc_id IS NOT NULL").distinct()
    learnt = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < 1 << 19
    buckets = 2 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    with _shuffles_removed(docs.sparkSession):
        # The ids are sent to the texts, which are some hundred times larger.
        scored = perplexities(docs, train(docs.join(F.broadcast(trusted.filter(learnt)), "doc_id", "left_semi"), buckets))
    others = scored.filter(F.col("n_words") >= LEAST_WORDS).join(trusted.filter(~learnt), "doc_id", "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * MARGIN).alias("own")
    overall = others.agg(limit).first()[0]
    return (
        scored.join(others.groupBy("lang").agg(limit).filter("lang IS NOT NULL"), "lang", "left")
        .withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
        .withColumn("kept", (F.col("n_words") < LEAST_WORDS) | F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
        .select("doc_id", "lang", "n_words", "perplexity", "threshold", "kept")
    )
