"""Phrases whose words stand together more often than chance, for each language.

A phrase of two to five words scores 1000 a n / (l r): a counts the phrase, l and
r the two parts at the cut that makes this least, and n all words of the language.
The search grows phrases word by word. A phrase that begins with a prefix seen l
times scores at most 1000 n / l, since a is at most r. So the most promising
prefixes are those of rare words, and once the best phrases found so far all
score more than a prefix can reach, that prefix is never grown. The same holds
for the word at the end. All prefixes that can still reach the list are grown in
one pass over the texts, because reading the texts costs more than growing them.

Texts are read in tasks that add up their phrases before the shuffle. What the
tasks need to know of earlier passes comes as a Bloom filter of fixed size. It
only saves work: whatever passes it is counted exactly, by the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import Sequences, blocks, column, mix, signed, split_words, text_bytes

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
NO_LANGUAGE = "und"

#: The filter has two to this power bits, 8 MB.
FILTER_BITS = 26
#: Text that a task adds up at a time.
BLOCK_BYTES = 1 << 21

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[_BREAK] = _LETTER[9] = 32

_PHRASES = "lang string, phrase string, key bigint, first bigint, last bigint, n bigint, before bigint, before2 bigint, after bigint, after2 bigint"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this, tasks get texts in batches of about one block.

    By default a batch has 10,000 texts, however long they are, and both Spark
    and Python hold it whole.
    """
    before = spark.conf.get(_BATCH_BYTES, None)
    # A batch ends after the text that reaches the limit, so a little less makes one block.
    spark.conf.set(_BATCH_BYTES, str(BLOCK_BYTES * 7 // 8))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, before)


class _Text:
    """The words of a block of texts, keyed by word and language."""

    def __init__(self, block: pa.RecordBatch):
        data, offsets = text_bytes(column(block, "text"))
        letters = _LETTER[data]
        words = split_words(letters, offsets)
        lengths = words.ends - words.starts
        # The words' letters lie one after the other when all else is left out.
        ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
        self.words = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters != 32])])
        langs = column(block, "lang").dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()]
        lang = langs.indices.to_numpy()[words.text_of] if len(lengths) else np.empty(0, np.int64)
        self.langs, self.lang = langs.dictionary, lang
        self.keys = mix(words.hashes + np.array(salts, np.uint64)[lang]) if len(lengths) else np.empty(0, np.uint64)
        # Words of one piece have the same number of breaks before them and lie in one text.
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)[words.starts]
        new = np.ones(len(lengths), bool)
        new[1:] = breaks[1:] != breaks[:-1]
        new[words.offsets[:-1][words.counts > 0]] = True
        self.piece = np.cumsum(new)
        self._sequences = Sequences(self.keys)

    def starts(self, size: int) -> np.ndarray:
        """The first words of all runs of ``size`` words within a piece."""
        if len(self.keys) < size:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.piece[: len(self.piece) - size + 1] == self.piece[size - 1 :])

    def runs(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Keys of runs of words; those of one word are the words' own."""
        return self.keys[starts] if size == 1 else self._sequences.hash(starts, starts + size)

    def beside(self, starts: np.ndarray, size: int, step: int) -> np.ndarray:
        """Keys of the words before (-1) or after (1) the runs, 0 where the piece ends."""
        at = starts + (size if step > 0 else -1)
        within = (at >= 0) & (at < len(self.keys))
        at = np.where(within, at, 0)
        return np.where(within & (self.piece[at] == self.piece[starts]), self.keys[at], np.uint64(0))


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _filter(keys: DataFrame) -> np.ndarray:
    """The Bloom filter of the column ``key``."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 AS int))")
    rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=BLOCK_BYTES):
        text = _Text(block)
        keys, at, counts = np.unique(text.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([text.langs.take(pa.array(text.lang[at])), text.words.take(pa.array(at)).cast(pa.string()), signed(keys), pa.array(counts)], ["lang", "phrase", "key", "n"])


def _pairs(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs of words that are both in the filter."""
    for block in blocks(batches, size=BLOCK_BYTES):
        text = _Text(block)
        frequent = _has(words, text.keys)
        starts = text.starts(2)
        starts = starts[frequent[starts] & frequent[starts + 1]]
        keys, counts = np.unique(text.runs(starts, 2), return_counts=True)
        yield pa.RecordBatch.from_arrays([signed(keys), pa.array(counts)], ["key", "n"])


def _grown(batches: Iterator[pa.RecordBatch], size: int, shorter: np.ndarray, hopeful: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases of ``size`` words and what stands beside them.

    The first or the last word must be hopeful, and the rest next to it frequent.
    For pairs, ``shorter`` has the pairs themselves.
    """
    for block in blocks(batches, size=BLOCK_BYTES):
        text = _Text(block)
        starts = text.starts(size)
        first, last = _has(hopeful, text.keys[starts]), _has(hopeful, text.keys[starts + size - 1])
        if size == 2:
            wanted = _has(shorter, text.runs(starts, 2))
        else:
            before, after = _has(shorter, text.runs(starts, size - 1)), _has(shorter, text.runs(starts + 1, size - 1))
            wanted = (first | last) & (before | ~first) & (after | ~last)
        starts = starts[wanted]
        keys = text.runs(starts, size)
        order = np.argsort(keys, kind="stable")
        starts, keys = starts[order], keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        at = starts[new]
        beside = []
        for step in (-1, 1):
            neighbours = text.beside(starts, size, step).view(np.int64)
            beside += [f.reduceat(neighbours, new) if len(new) else neighbours for f in (np.minimum, np.maximum)]
        phrase = text.words.take(pa.array(at))
        for k in range(1, size):
            phrase = pc.binary_join_element_wise(phrase, text.words.take(pa.array(at + k)), pa.scalar(" ", pa.large_string()))
        yield pa.RecordBatch.from_arrays(
            [
                text.langs.take(pa.array(text.lang[at])),
                phrase.cast(pa.string()),
                signed(keys[new]),
                signed(text.keys[at]),
                signed(text.keys[at + size - 1]),
                pa.array(np.diff(np.append(new, len(keys)))),
                *map(pa.array, beside),
            ],
            [part.split()[0] for part in _PHRASES.split(", ")],
        )


def _quotient(a: Column, b: Column) -> Column:
    """floor(a / b), exactly; Spark's ``div`` on decimals of 38 digits."""
    return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))


def _product(*factors: Column) -> Column:
    """Of counts below 10^16, exactly."""
    return reduce(lambda x, y: x * y, [f.cast("decimal(16,0)") for f in factors])


def _scored(phrases: DataFrame, counted: DataFrame, size: int) -> DataFrame:
    """``phrases`` with (n_words, score, l, r) of the lowest-scoring cut; phrases with parts that nobody counted go.

    They cannot reach the list: a part is only left out if neither end of the phrase is hopeful.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", "n_words", F.explode(F.sequence(F.lit(1), F.lit(size - 1))).alias("cut"))
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, size - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = _quotient(_product(F.col("a"), F.col("n_words")) * 1000, _product(F.col("l"), F.col("r")))
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    found = cuts.groupBy("lang", "phrase").agg(best.alias("best"), F.count("*").alias("cuts")).filter(F.col("cuts") == size - 1)
    return phrases.join(found, ["lang", "phrase"]).select(*phrases.columns, "best.l", "best.r", "best.score")


def _first(phrases: DataFrame, best: int) -> DataFrame:
    """The best phrases of each language with their rank, chosen in parts before all meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    few = phrases.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= best)


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``best`` phrases.

    ``docs`` has the columns text and lang; A-Z count as a-z. Phrases occur
    ``least`` times at least and don't cross ``.,;:!?`` or line breaks. One that
    always has the same word beside it is left out, as the longer phrase says it
    all, unless it has five words. Ties go to the more frequent phrase, then to
    the first by its bytes. Null texts count as empty, a null lang as ``und``,
    and repeated rows count each time. Without texts there are no phrases.
    """
    with _small_batches(docs.sparkSession):
        return _collocations(docs, best, least)


def _collocations(docs: DataFrame, best: int, least: int) -> DataFrame:
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    words = checkpoint(texts.mapInArrow(_words, "lang string, phrase string, key bigint, n bigint").groupBy("lang", "phrase").agg(F.max("key").alias("key"), F.sum("n").alias("n")))
    sizes = checkpoint(words.groupBy("lang").agg(F.sum("n").alias("n_words")))
    words = words.filter(F.col("n") >= least)
    frequent = _filter(words)
    pairs = texts.mapInArrow(lambda b: _pairs(b, frequent), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    shorter, hopeful = _filter(pairs.filter(F.col("n") >= least)), frequent

    counted, survivors = words.select("lang", "phrase", "n"), None
    for size in range(2, LONGEST + 1):
        grown = texts.mapInArrow(lambda b, k=size, s=shorter, h=hopeful: _grown(b, k, s, h), _PHRASES)
        grown = grown.groupBy("lang", "phrase").agg(
            F.sum("n").alias("a"), *[f(c).alias(c) for c, f in (("key", F.max), ("first", F.max), ("last", F.max), ("before", F.min), ("before2", F.max), ("after", F.min), ("after2", F.max))]
        )
        grown = checkpoint(grown.filter(F.col("a") >= least).join(sizes, "lang"))
        # A word that stands before every occurrence, or after it, makes a longer phrase as frequent.
        alone = lambda side: (F.col(side) != F.col(f"{side}2")) | (F.col(side) == 0)
        left = grown if size == LONGEST else grown.filter(alone("before") & alone("after"))
        left = _scored(left.select("lang", "phrase", "a", "n_words"), counted, size)
        survivors = checkpoint(_first(left if survivors is None else survivors.drop("rank").unionByName(left), best))
        if size == LONGEST:
            break
        # A word is hopeful if phrases that begin or end with it can reach the last place so far.
        last = survivors.filter(F.col("rank") == best).select("lang", "score")
        bound = _quotient(F.col("n_words").cast("decimal(20,0)") * 1000, F.col("n"))
        reach = words.join(sizes, "lang").join(last, "lang", "left").filter(F.col("score").isNull() | (bound >= F.col("score"))).select("key")
        hopeful, shorter = _filter(reach), _filter(grown)
        prefixes = grown.join(reach.withColumnRenamed("key", "first"), "first", "left_semi")
        if prefixes.isEmpty():
            break
        counted = counted.unionByName(grown.select("lang", "phrase", F.col("a").alias("n")))
    return survivors.select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
