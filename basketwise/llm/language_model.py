"""A Katz back-off language model over words, and the scores it gives to texts.

P(w | h) is the Good-Turing discounted share of w among the tokens after h when
the n-gram occurs in training. Otherwise it is a(h) P(w | shorter h), where a(h)
is what the n-grams after h leave over, divided by what their words leave over
in the shorter model. The probabilities after every history thus sum to one. A
word that training lacks is one more type, with the probability of all new words.

Counts cover all n-grams of all training texts. They grow with the corpus, so
they are never held in one place. Texts are encoded once, in blocks of some
megabytes. Each block sends its distinct n-grams, with their counts in it, to
buckets by the n-grams' hashes. The buckets answer with the counts in the whole
corpus, and the same exchange adds up what follows each history. A frequent
n-gram is thus one entry for each block, however often it occurs, and every
block ends up with just the part of the model that its own texts need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.config import checkpoint, temporary_copy
from basketwise.llm.words import blocks, column, mix, split_words, text_bytes

ORDER = 3
#: Counts up to this are discounted.
DISCOUNTED = 5
#: The token after the last word of a text; as many as a history is long stand before the first.
END = np.uint64(0x454E44)
#: Text bytes of a block (one text is never split), and n-grams that a bucket is meant to hold.
BLOCK_BYTES = 1 << 23
BUCKET_KEYS = 1 << 20
#: Parts of the blocks, and of the buckets of histories, that are taken one after the other to save disk.
PASSES = 3

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEXTS = "block bigint, doc_id array<bigint>, held_out array<boolean>, n bigint, sizes binary, words binary, tokens binary"
_REQUESTS = "block bigint, kind string, bucket int, keys binary, sums binary, asked binary"
_ANSWERS = "block bigint, kind string, bucket int, sums binary, chosen binary, totals array<bigint>"


@dataclass
class Model:
    """The few numbers of the model that all blocks need."""

    tokens: int
    types: int
    #: For each order from 1: Katz's factors d_0 to d_DISCOUNTED.
    factors: list[np.ndarray]
    #: What the discounted counts of words are divided by, and the probability of a new word.
    total: float
    new: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, and where each text begins."""
    words = split_words(*text_bytes(texts), lower=True)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def _keys(tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the n-grams that end at each token, for each order from 1, and of their histories, from 2.

    ``first`` has the place of each text's first token.
    """
    longer = lambda history, word: mix(history + np.uint64(1)) + word
    keys, histories, start = [tokens], [], np.array([END])
    for _ in range(2, order + 1):
        history = np.append(start, keys[-1][:-1])
        history[first] = start
        histories.append(history)
        keys.append(longer(history, tokens))
        start = longer(start, END)
    return keys, histories


def _discounts(of: dict[int, int]) -> np.ndarray:
    """Katz's factors d_0 to d_DISCOUNTED from the numbers of types seen r times.

    Texts that occur several times can raise some of these numbers so that a
    factor isn't between 0 and 1. They are then taken from a line through the
    logarithms, to which common numbers count more. The factors are 1 (no
    discount) if the numbers don't fall fast enough for any to be given up.
    """
    out = np.ones(DISCOUNTED + 1)
    k = DISCOUNTED

    def factors(number: dict[int, float]) -> list[float]:
        a = (k + 1) * number[k + 1] / number[1]
        return [((r + 1) * number[r + 1] / (r * number[r]) - a) / (1 - a) if a != 1 else 0.0 for r in range(1, k + 1)]

    seen = [r for r in range(1, k + 2) if of.get(r, 0)]
    if len(seen) == k + 1 and all(0 < d < 1 for d in factors(of)):
        out[1:] = factors(of)
    elif len(seen) > 1:
        logs = np.log([[r, of[r]] for r in seen])
        slope, _ = np.polyfit(*logs.T, 1, w=np.sqrt([of[r] for r in seen]))
        if slope < -1.01:
            out[1:] = factors({r: float(r) ** slope for r in range(1, k + 2)})
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and the number among them of every key."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def _packed(x: np.ndarray) -> bytes:
    """The array compressed.

    Integers have the first bytes of all numbers together, then the second
    ones and so on. Floats stay whole, because few different ones occur.
    """
    if x.dtype.kind == "f":
        return zstandard.compress(x.tobytes(), 3)
    return zstandard.compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), 1)


def _read(value: pa.Scalar, kind: type) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(value.as_buffer()), np.uint8)
    if np.dtype(kind).kind == "f":
        return data.view(kind)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of texts, with its distinct words and, for each token, the number of its word."""
    at_block = TaskContext.get().partitionId() << 32
    for block in blocks(batches, size=BLOCK_BYTES):
        parts = [_tokens(column(part, "text")) for part in blocks([block])]
        tokens = np.concatenate([part for part, _ in parts])
        words, _, number = _distinct(tokens)
        binary = [np.concatenate([np.diff(at) for _, at in parts]).astype(np.int32), np.diff(words, prepend=np.uint64(0)), number.astype(np.int32)]
        lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), column(block, name)) for name in ("doc_id", "held_out")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([at_block]), *lists, pa.array([len(tokens)]), *(pa.array([_packed(x)], pa.binary()) for x in binary)],
            ["block", "doc_id", "held_out", "n", "sizes", "words", "tokens"],
        )
        at_block += 1


class _Block:
    """A block's texts and, where the buckets have answered, what the model knows of their n-grams."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int, answers: pa.Table | None = None):
        value = lambda name: row.column(row.schema.get_field_index(name))[0]
        self.id, self.doc_id = value("block").as_py(), value("doc_id").values
        self.sizes = _read(value("sizes"), np.int32).astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.held_out = value("held_out").values
        #: Whether each token stands in a text to learn from.
        self.learnt = np.repeat(~self.held_out.to_numpy(zero_copy_only=False), self.sizes)
        words, number = np.cumsum(_read(value("words"), np.uint64)), _read(value("tokens"), np.int32).astype(np.int64)
        self.keys, self.histories = _keys(words[number], self.first, order)
        self.answers = answers
        place = np.empty(len(words), np.int64)
        place[number] = np.arange(len(number))
        #: Distinct n-grams by order. The words are stored in order, so only longer ones need a sort.
        self._grams = {1: (words, place, number)}

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if order not in self._grams:
            self._grams[order] = _distinct(self.keys[order - 1])
        return self._grams[order]

    def distinct_histories(self, order: int, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct histories of the ``needed`` tokens in order, and the number among them of each such token's.

        A history is the shorter n-gram one token before, and these are in order
        already. Only the one that all texts begin with has to be put among them.
        """
        shorter, _, number = self.grams(order - 1)
        begin = self.histories[order - 2][self.first[:1]]
        at = np.searchsorted(shorter, begin)
        number = np.roll(number, 1)
        number += number >= at
        number[self.first] = at
        used = np.zeros(len(shorter) + 1, bool)
        used[number[needed]] = True
        return np.insert(shorter, at, begin)[used], (np.cumsum(used) - 1)[number[needed]]

    def _answer(self, kind: str, name: str) -> list[pa.Scalar]:
        return list(self.answers.filter(pc.equal(self.answers["kind"], kind)).sort_by("bucket")[name])

    def sums(self, kind: str, rows: int) -> np.ndarray:
        """The corpus's sums for the block's distinct keys of that kind."""
        return np.concatenate([_read(x, np.float64).reshape(rows, -1) for x in self._answer(kind, "sums")], axis=1)

    def chosen(self, kind: str) -> np.ndarray:
        """Whether this is the one block that stands for a key."""
        return np.concatenate([_read(x, bool) for x in self._answer(kind, "chosen")])

    def counts(self, order: int) -> np.ndarray:
        """The count in training of the n-gram that ends at each token."""
        return self.sums(f"grams {order}", 2)[0][self.grams(order)[2]]

    def open_histories(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token's history, and whether it takes the n-grams after it to know more.

        A history is the shorter n-gram that ends one token before. If it is
        rare, so is all that follows, which is thus discounted. Its count then
        says enough, unless a text that wasn't learnt from may back off there.
        """
        count, other = self.sums(f"grams {order - 1}", 2)
        number = np.roll(self.grams(order - 1)[2], 1)
        needed = ((count > DISCOUNTED) | ((count > 0) & (other > 0)))[number]
        needed[self.first] = True
        return count[number], needed

    def probabilities(self, model: Model, order: int) -> np.ndarray:
        """The probability of each token after the ``order`` - 1 before it."""
        count = self.counts(1)
        p = np.where(count > 0, _discounted(count, model.factors[0]) / model.total, model.new)
        for k in range(2, order + 1):
            total, needed = self.open_histories(k)
            total, backoff = np.maximum(total + (model.factors[k - 1][1] == 1), 1), np.ones(len(total))
            total[needed], backoff[needed] = self.sums(f"histories {k}", 2)[:, self.distinct_histories(k, needed)[1]]
            count = self.counts(k)
            p = np.where(count > 0, _discounted(count, model.factors[k - 1]) / total, backoff * p)
        return p


def _discounted(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return count * np.where(count <= DISCOUNTED, factors[np.minimum(count, DISCOUNTED).astype(int)], 1.0)


def _requests(block: int, kind: str, keys: np.ndarray, sums: np.ndarray, asked: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Ask each bucket, a range of hashes, for its part of the ordered ``keys``."""
    cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets))
    for bucket, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)):
        if end > start:
            binary = [np.diff(keys[start:end], prepend=np.uint64(0)), sums[:, start:end], asked[start:end]]
            values = [pa.array([block]), pa.array([kind]), pa.array([bucket], pa.int32()), *(pa.array([_packed(x)], pa.binary()) for x in binary)]
            yield pa.RecordBatch.from_arrays(values, ["block", "kind", "bucket", "keys", "sums", "asked"])


def _gram_requests(batches: Iterator[pa.RecordBatch], order: int, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The counts of the blocks' n-grams and, for those that are histories too, whether other texts than the learnt ones have them."""
    for batch in batches:
        for at in range(batch.num_rows):
            block = _Block(batch.slice(at, 1), order)
            keys, _, number = block.grams(order)
            counts = np.bincount(number, block.learnt, len(keys))
            others = (np.bincount(number, ~block.learnt, len(keys)) > 0) * float(order < longest)
            yield from _requests(block.id, f"grams {order}", keys, np.stack([counts, others]), np.ones(len(keys), bool), buckets)


def _history_requests(block: _Block, model: Model, order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """What the n-grams that this block stands for add to their histories.

    These are their counts, their discounted counts, and the probabilities of
    their last words in the shorter model. Only texts that weren't learnt from
    ever back off, so the factor for that is asked for only where they have the
    history.
    """
    kind = f"grams {order}"
    count, place = block.sums(kind, 2)[0], block.grams(order)[1]
    _, needed = block.open_histories(order)
    keys, number = block.distinct_histories(order, needed)
    history = np.zeros(len(needed), np.int64)
    history[needed] = number
    own = block.chosen(kind) & (count > 0) & needed[place]
    count, place = count[own], place[own]
    parts = [count, _discounted(count, model.factors[order - 1]), block.probabilities(model, order - 1)[place]]
    sums = np.stack([np.bincount(history[place], part, len(keys)) for part in parts])
    asked = np.bincount(number, ~block.learnt[needed], len(keys)) > 0
    yield from _requests(block.id, f"histories {order}", keys, sums, asked, buckets)


def _left_over(n: np.ndarray, kept: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    # A history that leaves nothing to other words sets one count aside for them.
    total = np.where(n - kept < 1e-9 * n, n + 1, np.maximum(n, 1))
    return np.stack([total, np.where(n > 0, (1 - kept / total) / np.maximum(1 - shorter, 1e-12), 1.0)])


def _add_up(rows: pa.Table) -> pa.Table:
    """A bucket's answers: for each block's keys the sums over all blocks.

    For histories these become what discounted counts are divided by and, where
    asked, the back-off factor. One block is chosen to stand for each key. The first answer also has the
    number of keys with the sums 1 to DISCOUNTED + 1, of all with a sum, and
    their total.
    """
    keys = [np.cumsum(_read(x, np.uint64)) for x in rows["keys"]]
    ends = np.cumsum([len(x) for x in keys])
    distinct, place, number = _distinct(np.concatenate(keys))
    sums = np.concatenate([_read(x, np.float64).reshape(-1, len(k)) for x, k in zip(rows["sums"], keys, strict=True)], axis=1)
    sums = np.stack([np.bincount(number, x, len(distinct)) for x in sums])
    chosen = np.zeros(len(number), bool)
    chosen[place] = True
    of = np.bincount(np.minimum(sums[0], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)[1:]
    totals = [*of[:-1].tolist(), int(of.sum()), int(sums[0].sum())]
    sums = _left_over(*sums) if len(sums) == 3 else np.stack([sums[0], sums[1] > 0])
    answers = []
    for start, end, asked in zip([0, *ends[:-1]], ends, rows["asked"], strict=True):
        answer = sums[:, number[start:end]]
        answer[-1] *= _read(asked, bool)
        answers.append(_packed(answer))
    owners = [_packed(chosen[start:end]) for start, end in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table(
        {
            "block": rows["block"],
            "kind": rows["kind"],
            "bucket": rows["bucket"],
            "sums": pa.array(answers, pa.binary()),
            "chosen": pa.array(owners, pa.binary()),
            "totals": pa.array([totals] + [None] * (len(answers) - 1), pa.list_(pa.int64())),
        }
    )


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, each query's shuffle files are removed as soon as it ends."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _answered(requests: DataFrame) -> DataFrame:
    return checkpoint(requests.groupBy("kind", "bucket").applyInArrow(_add_up, _ANSWERS))


def _with_answers(texts: DataFrame, answers: DataFrame, order: int, function: Callable[[_Block], Iterator[pa.RecordBatch]], schema: str) -> list[DataFrame]:
    """The rows that ``function`` makes of each block with its answers, as one table for each pass.

    If the tables are stored one by one, only a pass's share of the texts and
    answers lies on disk a second time, in the shuffle.
    """

    def apply(text: pa.Table, answer: pa.Table) -> pa.Table:
        return pa.Table.from_batches(function(_Block(text, order, answer)))

    def rows(number: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("block"), F.lit(PASSES)) == number
        return texts.filter(mine).groupBy("block").cogroup(answers.filter(mine).groupBy("block")).applyInArrow(apply, schema)

    return [rows(number) for number in range(PASSES)]


def _model(answers: DataFrame, order: int) -> Model:
    sums = answers.select("kind", F.posexplode("totals").alias("at", "n")).groupBy("kind", "at").agg(F.sum("n").alias("n")).collect()
    n = {(row["kind"], row["at"]): row["n"] for row in sums}
    of = [{r: n.get((f"grams {k}", r - 1), 0) for r in range(1, DISCOUNTED + 2)} for k in range(1, order + 1)]
    types, tokens = (n.get(("grams 1", DISCOUNTED + at), 0) for at in (1, 2))
    factors = [_discounts(x) for x in of]
    given_up = sum(of[0][r] * r * (1 - factors[0][r]) for r in range(1, DISCOUNTED + 1))
    # If no type gives anything up, one count is set aside for new words.
    total = float(tokens if given_up else tokens + 1)
    return Model(tokens, types, factors, total, (given_up or 1) / total)


def _scores(block: _Block, model: Model, order: int, each: bool) -> Iterator[pa.RecordBatch]:
    count, logs = block.counts(1), np.log10(block.probabilities(model, order))
    text = lambda x: np.add.reduceat(x, block.first)
    out = {
        "doc_id": block.doc_id,
        "held_out": block.held_out,
        "n_tokens": pa.array(block.sizes),
        "n_known": pa.array(text((count > 0).astype(np.int64))),
        "train_tokens": pa.array(np.full(len(block.sizes), model.tokens)),
        "base_score": pa.array(text(np.log10((count + 1) / (model.tokens + model.types + 1)))),
        "score": pa.array(text(logs)),
    }
    if each:
        out["token_scores"] = pa.ListArray.from_arrays(pa.array(np.append(block.first, len(logs)), pa.int32()), pa.array(logs))
    yield pa.RecordBatch.from_pydict(out)


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER, each: bool = False) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from the rows where ``held_out`` is false and scores all.
    ``base_score`` is that of unigrams with one added to each count. ``each``
    adds ``token_scores``, the log10 probability of each token. Null texts
    count as empty: their only token is the end. A null ``held_out`` counts as
    true. Repeated rows give repeated rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    with _shuffles_removed(docs.sparkSession):
        texts = checkpoint(docs.mapInArrow(_encode, _TEXTS))
        buckets = 1 + (texts.agg(F.sum("n")).first()[0] or 0) // BUCKET_KEYS
        counted = [_answered(texts.mapInArrow(lambda batches, k=k: _gram_requests(batches, k, order, buckets), _REQUESTS)) for k in range(1, order + 1)]
        answers = reduce(DataFrame.unionByName, counted)
        model = _model(answers, order)
        answers = answers.drop("totals")
        for k in range(2, order + 1):
            passes = _with_answers(texts, answers, order, lambda block, k=k: _history_requests(block, model, k, buckets), _REQUESTS)
            with ExitStack() as copies:
                requests = reduce(DataFrame.unionByName, [copies.enter_context(temporary_copy(rows)) for rows in passes])
                answered = [_answered(requests.filter(F.col("bucket") % PASSES == number)) for number in range(PASSES)]
            histories = reduce(DataFrame.unionByName, answered).drop("totals", "chosen")
            answers = answers.unionByName(histories.withColumn("chosen", F.lit(None).cast("binary")))
        schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        scores = _with_answers(texts, answers, order, lambda block: _scores(block, model, order, each), schema + ", token_scores array<double>" * each)
        return reduce(DataFrame.unionByName, map(checkpoint, scores))
