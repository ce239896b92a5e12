"""Removal of long word sequences that an earlier document already holds.

The corpus is read as a de Bruijn graph: a window of ``size`` consecutive words
is an edge, and neighbouring windows of a text are neighbouring edges.
Consecutive edges that share the same least seed (the smallest hash of a short
word run inside the window) form a path. The seed depends on the window's words
alone, so equal edges of different documents always meet under one seed.

Paths are compacted through joins: equal paths become one row with the smallest
document that holds them, so a passage repeated in many documents costs a row
per path and not per word. Only where the graph branches (one seed, several
different paths) are the paths opened into single edges, read again from their
source coordinates, and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import Sequences, blocks, column, signed, split_words, text_bytes, windows

#: Words in a window.
WINDOW = 50
#: Words in a seed.
SEED = 10


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _paths(batches: Iterator[pa.RecordBatch], size: int, seed: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = split_words(*text_bytes(column(block, "text")))
        if len(words.hashes) < size:
            continue
        sequences = Sequences(words.hashes)
        at = np.arange(len(words.hashes) - seed + 1)
        seeds = _least(sequences.hash(at, at + seed), size - seed + 1)
        window = windows(words, size)
        if not len(window):
            continue
        seeds = seeds[window]
        new = np.ones(len(window), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (np.diff(window) != 1)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(window)))
        start = window[first]
        text = words.text_of[start]
        yield pa.RecordBatch.from_arrays(
            [
                column(block, "doc_id").take(pa.array(text)),
                column(block, "version").take(pa.array(text)),
                pa.array(start - words.offsets[text]),
                pa.array(length),
                signed(seeds[first]),
                signed(sequences.hash(start, start + length - 1 + size)),
            ],
            ["doc_id", "version", "start", "length", "seed", "path"],
        )


def _edges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the given paths, read from the text."""
    for block in blocks(batches):
        words = split_words(*text_bytes(column(block, "text")))
        spans = column(block, "spans")
        text = pa.compute.list_parent_indices(spans).to_numpy()
        start, length = (spans.flatten().field(k).to_numpy() for k in (0, 1))
        row = np.repeat(np.arange(len(start)), length)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        at = place + words.offsets[text[row]]
        yield pa.RecordBatch.from_arrays(
            [
                column(block, "doc_id").take(pa.array(text[row])),
                column(block, "version").take(pa.array(text[row])),
                pa.array(place),
                signed(Sequences(words.hashes).hash(at, at + size)),
            ],
            ["doc_id", "version", "start", "edge"],
        )


def _without(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Word counts and the kept words of each text."""
    for block in blocks(batches):
        out = []
        for text, spans in zip(column(block, "text").to_pylist(), column(block, "spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            total = len(words)
            if spans:
                gone = np.zeros(total + 1, np.int64)
                for span in spans:
                    gone[span["start"]] += 1
                    gone[span["start"] + span["length"] - 1 + size] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            out.append((total, total - len(words), b" ".join(words).decode()))
        yield pa.RecordBatch.from_arrays(
            [column(block, "doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True))],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


#: A row of documents is known by its id and a hash of its text, so that an id may come with several texts.
_ROW = ["doc_id", "version"]


def _rows(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.filter("doc_id IS NOT NULL").withColumn("version", F.xxhash64("text"))


def repeated_spans(docs: DataFrame, size: int = WINDOW, seed: int = SEED) -> DataFrame:
    """(doc_id, version, start, length): runs of windows that also start in a smaller doc_id.

    ``start`` is the word where the first window begins and ``length`` the
    number of consecutive windows; ``version`` is Spark's xxhash64 of the text.
    """
    texts = _rows(docs)
    paths = checkpoint(
        texts.mapInArrow(lambda b: _paths(b, size, seed), "doc_id bigint, version bigint, start bigint, length bigint, seed bigint, path bigint")
    )
    compact = checkpoint(paths.groupBy("seed", "path", "length").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    branching = compact.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed", F.lit(True).alias("branches"))
    # Paths of a single document that don't branch need no further look.
    shared = compact.join(branching, "seed", "left").filter("first < last OR branches")
    found = checkpoint(paths.join(shared, ["seed", "path", "length"]).select(*_ROW, "start", "length", "first", "branches"))
    whole = found.filter("doc_id > first").select(*_ROW, "start", "length")
    opened = found.filter("doc_id = first AND branches").groupBy(*_ROW).agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    edges = checkpoint(
        texts.join(opened, _ROW).mapInArrow(lambda b: _edges(b, size), "doc_id bigint, version bigint, start bigint, edge bigint")
    )
    earliest = edges.groupBy("edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    single = edges.join(earliest, "edge").filter("doc_id > first").select(*_ROW, "start", F.lit(1).cast("bigint").alias("length"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, size: int = WINDOW, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): each text without what an earlier document holds.

    A word goes if a window of ``size`` words that covers it also starts in a
    document with a smaller doc_id. Windows are judged on the given texts.
    Kept words are joined by one space. Null texts have no words. Rows without
    a doc_id have no place in the order and are left out; repeated rows give
    repeated rows.
    """
    spans = repeated_spans(docs, size, seed).groupBy(*_ROW).agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return (
        _rows(docs)
        .join(spans, _ROW, "left")
        .mapInArrow(lambda b: _without(b, size), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )
