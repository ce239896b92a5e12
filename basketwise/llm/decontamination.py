"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: words lose case and punctuation, and adjacent
numbers, names and units become one placeholder, so that "Paris" and "New York"
or "5 km" and "5km" take the same place. Runs of template words are
hash-joined between documents and benchmark. A match counts if the values
behind the placeholders are consistent: one value of the question always stands
for one value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import Sequences, _hash_words, blocks, column, signed, split_words, text_bytes

#: Template words in a run.
WINDOW = 8
#: Matching runs may be displaced by so many words against each other, where words were put in or left out.
NEAR = 4
#: Share of a question's runs that a document must hold.
COVERED = 0.5
#: Templates with fewer plain words than this say nothing without the values.
PLAIN = 5
#: Words that are units of measure or money when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds days weeks months years "
    "percent usd eur gbp dollars euros pounds cents meters metres kilometers kilometres miles grams kilograms liters litres degrees"
).split()
#: Bits of the filter that spares the join runs of no question.
FILTER_BITS = 24

_NUMBER, _NAME = np.uint64(1), np.uint64(2)


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the value behind each placeholder (0: a plain word), and where each text begins."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    # Capital letters of ASCII and of the Latin-1 letters, whose second byte tells the case.
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    capital = ((data - np.uint8(65)) < 26) | latin
    lower = np.where(capital, data + np.uint8(32), data)
    digit = (data - np.uint8(48)) < 10
    used = digit | ((lower - np.uint8(97)) < 26) | (data >= 0x80)
    # Words as they are without punctuation; those of punctuation alone vanish.
    inside = np.add.reduceat(used.astype(np.int64), words.starts) if len(words.starts) else np.empty(0, np.int64)
    some = inside > 0
    starts, ends = words.starts[some], words.ends[some]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    plain = _hash_words(lower[used], inside[some])
    number = np.add.reduceat(digit.astype(np.int64), starts) > 0
    first = capital[starts] | ((data[starts] == 0xC3) & capital[np.minimum(starts + 1, len(data) - 1)])
    # A capital letter tells a name only inside a sentence and where not all letters are capital.
    closed = np.isin(data[ends - 1], np.frombuffer(b".!?:", np.uint8))
    begins = np.append(True, closed[:-1])
    begins[1:] |= np.diff(np.searchsorted(np.flatnonzero(data == 10), starts)) > 0
    offsets = np.searchsorted(starts, offsets)
    begins[offsets[:-1][offsets[:-1] < len(begins)]] = True
    name = first & ~begins & ~number & (np.add.reduceat(capital.astype(np.int64), starts) == 1)
    unit = np.isin(plain, _UNIT_HASHES) & np.append(False, number[:-1])
    slot = number | name | unit
    joined = slot & np.append(False, slot[:-1])
    joined[offsets[:-1][offsets[:-1] < len(joined)]] = False
    start = np.flatnonzero(~joined)
    slot, number = slot[start], np.logical_or.reduceat(number, start)
    values = Sequences(plain).hash(start, np.append(start[1:], len(plain)))
    out = np.where(slot, np.where(number, _NUMBER, _NAME), plain[start])
    return out, np.where(slot, values, np.uint64(0)), np.searchsorted(start, offsets)


_UNIT_HASHES = _hash_words(np.frombuffer("".join(UNITS).encode(), np.uint8), np.array([len(u) for u in UNITS]))


def _runs(batches: Iterator[pa.RecordBatch], size: int, kinds: list[int] | None, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each run's place, kind and hash, and the values behind its placeholders.

    A run's kind is its number of template words, negative if its hash covers the
    values too. Without ``kinds``, texts give runs of ``size`` words, or if none
    of those has enough plain words, one run of their whole length.
    """
    least = min(PLAIN, size)
    for block in blocks(batches):
        words, values, offsets = template(column(block, "text"))
        counts = np.diff(offsets)
        text = np.repeat(np.arange(block.num_rows), counts)
        plain = np.append(0, np.cumsum(values == 0))
        by_template, by_value = Sequences(words), Sequences(np.where(values == 0, words, values))
        found = []
        for kind in kinds or [size]:
            start = np.arange(len(words))
            start = start[start + abs(kind) <= np.repeat(offsets[1:], counts)]
            if kind > 0:
                start = start[plain[start + kind] - plain[start] >= least]
            run = (by_template if kind > 0 else by_value).hash(start, start + abs(kind))
            if wanted is not None:
                slot = run >> np.uint64(64 - FILTER_BITS)
                keep = (wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                start, run = start[keep], run[keep]
            found.append((start, np.full(len(start), kind), run))
        if not kinds:
            whole = counts > 0
            whole[text[found[0][0]]] = False
            start, end = offsets[:-1][whole], offsets[1:][whole]
            few = plain[end] - plain[start] < least
            run = np.where(few, by_value.hash(start, end), by_template.hash(start, end))
            found.append((start, np.where(few, start - end, end - start), run))
        start, kind, run = (np.concatenate(x) for x in zip(*found, strict=True))
        length = np.abs(kind)
        at = np.append(0, np.cumsum(length))
        slots = values[np.repeat(start - at[:-1], length) + np.arange(at[-1])]
        yield pa.RecordBatch.from_arrays(
            [
                column(block, "id").take(pa.array(text[start])),
                pa.array(start - offsets[text[start]]),
                pa.array(kind),
                signed(run),
                pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), signed(slots)),
            ],
            ["id", "place", "kind", "run", "slots"],
        )


_KINDS = "id bigint, place bigint, kind bigint, run bigint, slots array<bigint>"


def _filter(runs: DataFrame) -> np.ndarray:
    """A bitmap of the runs' leading bits: 2 MB whatever the benchmark's size."""
    slot = F.shiftrightunsigned("run", 64 - FILTER_BITS)
    words = runs.groupBy(F.shiftright(slot, 5).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 32).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 5, "<u4")
    out[words["at"].to_numpy()] = words["bits"].to_numpy().astype("<u4")
    return out.view(np.uint8)


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, covered: float = COVERED) -> DataFrame:
    """(doc_id, item_id, n_runs, item_runs): the questions that documents hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A question is
    found if at least the share ``covered`` of its runs stands in a document at
    nearly equal distances and with consistent values. A question that is short or mostly numbers and names
    has to stand there as a whole, and with its own values if it has few other
    words. Questions without words, null texts and rows without an id are never
    found; repeated rows are reported once.
    """
    questions = benchmark.select(F.col("item_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text")).filter("id IS NOT NULL")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text")).filter("id IS NOT NULL")
    known = checkpoint(questions.distinct().mapInArrow(lambda b: _runs(b, size, None, None), _KINDS))
    wanted = _filter(known)
    kinds = [r["kind"] for r in known.select("kind").distinct().collect()] or [size]
    totals = known.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("place").alias("item_runs"))
    asked = known.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "kind", "run", F.col("slots").alias("item_slots"))
    matches = (
        texts.mapInArrow(lambda b: _runs(b, size, kinds, wanted), _KINDS)
        .join(asked, ["kind", "run"])
        .withColumn("shift", F.col("place") - F.col("item_place"))
        .withColumn("pairs", F.array_distinct(F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)))
    )
    union = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    found = (
        matches.groupBy("id", "item_id", "shift")
        .agg(F.collect_set("item_place").alias("places"), union("pairs"))
        .filter(consistent)
    )
    # Each shift counts by itself and together with those up to NEAR words on.
    near = found.withColumn("shift", F.explode(F.sequence(F.col("shift") - NEAR, F.col("shift"))))
    near = near.groupBy("id", "item_id", "shift").agg(union("places"), union("pairs")).filter(consistent)
    return (
        found.unionByName(near)
        .withColumn("n_runs", F.size("places").cast("bigint"))
        .join(totals, "item_id")
        .filter(F.col("n_runs") >= F.lit(covered) * F.col("item_runs"))
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.max("n_runs").alias("n_runs"), F.max("item_runs").alias("item_runs"))
    )
