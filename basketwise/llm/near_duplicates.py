"""Near-duplicate documents found with an LSH forest and confirmed on full shingle sets.

Every document gets a MinHash signature of its word shingles. A tree of the
forest is the list of all signatures, sorted by that tree's own part of the
values. Documents that agree on a long prefix stand side by side there, so a
document's candidates are its neighbours with the longest common prefix: in a
crowded region they agree on many values, in a sparse one on few. A crowded
region's centre is a candidate for all its members as well, because copies that
were each changed in their own way may resemble the original only. Trees are
sorted by ranges of the signature and the document's id, so that a group of any size is
spread over tasks.

Only components are asked for, not all pairs. Exact copies therefore meet in
one representative before the search, and a candidate whose two documents are
already known to be connected isn't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import Sequences, blocks, column, mix, signed, split_words, text_bytes, windows
from basketwise.operators.graph import connected_components

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 85
TREES = 10
#: MinHash values by which a tree is sorted.
DEPTH = 8
#: Shortest common prefix of neighbours.
LEAST_PREFIX = 2
#: Neighbours on either side that are taken as candidates.
NEIGHBOURS = 3
#: Sorted rows that a task looks at together, which bounds its memory (about 120 bytes a row).
GATHERED = 100_000
#: Candidates whose signatures differ more than this far below the similarity can't reach it (over five standard deviations from 0.8 on).
MARGIN = 0.23


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    A text of fewer than ``size`` words has one shingle, its whole sequence;
    one without words has none.
    """
    words = split_words(*text_bytes(texts), lower=True)
    n = words.counts
    short = np.flatnonzero((n > 0) & (n < size))
    first = windows(words, size)
    sequences = Sequences(words.hashes)
    hashes = np.concatenate([sequences.hash(first, first + size), sequences.hash(words.offsets[short], words.offsets[short + 1])])
    text = np.concatenate([words.text_of[first], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.searchsorted(text[keep], np.arange(len(n) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for block in blocks(batches):
        hashes, at = shingle_sets(column(block, "text"))
        some = np.flatnonzero(np.diff(at))
        first = at[some]
        values = np.zeros((block.num_rows, TREES * DEPTH), ">u4")
        digest = np.zeros((2, block.num_rows), np.uint64)
        if len(some):
            for i, factor in enumerate(factors):
                values[some, i] = np.minimum.reduceat(hashes * factor >> np.uint64(32), first)
            digest[0, some] = np.add.reduceat(mix(hashes), first)
            digest[1, some] = np.add.reduceat(mix(hashes ^ factors[0]), first)
        yield pa.RecordBatch.from_arrays(
            [column(block, "doc_id"), pa.array(np.diff(at)), signed(digest[0]), signed(digest[1]), pa.array([v.tobytes() for v in values], pa.binary())],
            ["doc_id", "n_shingles", "digest", "digest2", "signature"],
        )


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of each tree: its part of the signature, and the last byte of every value."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        values = np.frombuffer(b"".join(column(batch, "signature").to_pylist()), np.uint8).reshape(rows, TREES, DEPTH * 4)
        last = [v.tobytes() for v in values.reshape(rows, -1)[:, 3::4]]
        for tree in range(TREES):
            keys = [bytes([tree]) + v.tobytes() for v in values[:, tree]]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), column(batch, "doc_id"), pa.array(last, pa.binary())], ["key", "doc_id", "sketch"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, sketches and ids of about GATHERED rows at a time."""
    held, rows = [], 0

    def arrays() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = lambda name: np.frombuffer(b"".join(v for batch in held for v in column(batch, name).to_pylist()), np.uint8).reshape(rows, -1)
        return flat("key"), flat("sketch"), np.concatenate([column(batch, "doc_id").to_numpy() for batch in held])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= GATHERED:
            yield arrays()
            held, rows = [], 0
    if rows:
        yield arrays()


def _centres(keys: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (centre, member) of rows, for every crowded prefix of the sorted keys.

    The centre is the row that agrees best with the commonest signature values
    of the rows that share the prefix. Copies with changes of their own may
    each be similar to the centre alone.
    """
    centres, members = [], []
    deepest = np.zeros(len(keys), np.int64)
    change = keys[1:] != keys[:-1]
    deepest[1:] = np.where(change.any(axis=1), (change.argmax(axis=1) - 1) // 4, DEPTH)
    for depth in range(LEAST_PREFIX, DEPTH + 1, 2):
        first = np.flatnonzero(deepest < depth)
        for start, end in zip(first, np.append(first[1:], len(keys)), strict=True):
            if end - start <= 2 * NEIGHBOURS:
                continue
            run = sketch[start:end]
            values = np.arange(run.shape[1]) * 256 + run
            common = np.bincount(values.ravel(), minlength=run.shape[1] * 256).reshape(-1, 256).argmax(axis=1)
            centres.append(np.full(end - start, start + (run == common).sum(axis=1).argmax()))
            members.append(np.arange(start, end))
    if not centres:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = np.unique(np.concatenate(centres) * len(keys) + np.concatenate(members))
    return pairs // len(keys), pairs % len(keys)


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that stand near each other in a sorted partition, and of crowded regions' centres and members."""

    def alike(src: np.ndarray, dst: np.ndarray, central: bool) -> pa.RecordBatch:
        share = (sketch[src] == sketch[dst]).mean(axis=1)
        src, dst, share = (x[(share >= least) & (ids[src] != ids[dst])] for x in (src, dst, share))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[src]), pa.array(ids[dst]), pa.array(np.full(len(src), central)), pa.array(share)], ["src", "dst", "central", "alike"]
        )

    kept = None
    for keys, sketch, ids in _gathered(batches):
        yield alike(*_centres(keys, sketch), True)
        new = len(ids)
        if kept:
            keys, sketch, ids = (np.concatenate(x) for x in zip(kept, (keys, sketch, ids), strict=True))
        start = len(ids) - new
        for step in range(1, NEIGHBOURS + 1):
            right = np.arange(max(start, step), len(ids))
            left = right - step
            same = (keys[left, : 1 + 4 * LEAST_PREFIX] == keys[right, : 1 + 4 * LEAST_PREFIX]).all(axis=1)
            left, right = left[same], right[same]
            swap = ids[left] > ids[right]
            yield alike(np.where(swap, right, left), np.where(swap, left, right), False)
        kept = tuple(x[-NEIGHBOURS:] for x in (keys, sketch, ids))


def candidates(trees: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Distinct candidates (src, dst, central, alike) of all trees, from the rows of ``_trees``; ``alike`` is the share of equal signature values.

    ``central`` tells that src is the centre of a crowded region around dst.

    Neighbours that fall on two sides of a range bound meet in the other trees.
    """
    parts = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = similarity / 100 - MARGIN
    pairs = (
        trees.repartitionByRange(parts, "key", "doc_id")
        .sortWithinPartitions("key", "doc_id")
        .mapInArrow(lambda batches: _neighbours(batches, least), "src bigint, dst bigint, central boolean, alike double")
    )
    return pairs.groupBy("src", "dst").agg(F.max("central").alias("central"), F.max("alike").alias("alike"))


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(blocks(batches, "text"), "text2"):
        a, a_at = shingle_sets(column(block, "text"))
        b, b_at = shingle_sets(column(block, "text2"))
        row = np.concatenate([np.repeat(np.arange(block.num_rows), np.diff(at)) for at in (a_at, b_at)])
        hashes = np.concatenate([a, b])
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        twice = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        both = np.bincount(row[1:][twice], minlength=block.num_rows)
        either = np.diff(a_at) + np.diff(b_at) - both
        yield pa.RecordBatch.from_arrays(
            [column(block, "src"), column(block, "dst"), pa.array(100 * both >= similarity * either)], ["src", "dst", "linked"]
        )


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs whose whole texts reach the similarity."""
    texts = docs.select("doc_id", "text")
    both = pairs.select("src", "dst").join(texts.withColumnRenamed("doc_id", "src"), "src")
    both = both.join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("text2")), "dst")
    return (
        both.mapInArrow(lambda batches: _confirm(batches, similarity), "src bigint, dst bigint, linked boolean")
        .filter("linked")
        .select("src", "dst")
    )


def _between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that join different components."""
    label = lambda end: components.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
    return (
        pairs.join(label("src"), "src", "left")
        .join(label("dst"), "dst", "left")
        .filter(F.coalesce("src_label", "src") != F.coalesce("dst_label", "dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _with_hubs(trees: DataFrame, links: DataFrame) -> DataFrame:
    """(src, dst) of each crowded region's most linked document and its other members.

    A region has the rows of a tree that share the shortest prefix of neighbours.
    """
    rows = trees.select(F.substring("key", 1, 1 + 4 * LEAST_PREFIX).alias("region"), "doc_id")
    crowded = checkpoint(rows.groupBy("region").agg(F.count("*").alias("n")).filter(F.col("n") > 2 * NEIGHBOURS).select("region"))
    rows = checkpoint(rows.join(crowded, "region", "left_semi"))
    linked = links.select(F.explode(F.array("src", "dst")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    hubs = checkpoint(rows.join(linked, "doc_id").groupBy("region").agg(F.max_by("doc_id", F.struct("links", "doc_id")).alias("src")))
    return rows.join(hubs, "region").select("src", F.col("doc_id").alias("dst")).filter("src != dst").distinct()


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``docs`` has doc_id and text. ``component_id`` is the smallest doc_id
    reachable over links, ``kept`` tells whether it is the document's own.
    Texts without words and null texts link with nothing. Rows without a
    doc_id can't be linked and are left out; repeated rows give repeated rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id IS NOT NULL")
    signed_docs = checkpoint(
        docs.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, signature binary")
    )
    some = signed_docs.filter("n_shingles > 0")
    same = ["n_shingles", "digest", "digest2"]
    copies = some.groupBy(*same).agg(F.min("doc_id").alias("first"))
    first = checkpoint(
        some.groupBy(*same).agg(F.min(F.struct("doc_id", "signature")).alias("_m")).select("_m.*")
    )
    trees = checkpoint(first.mapInArrow(_trees, "key binary, doc_id bigint, sketch binary"))
    pairs = checkpoint(candidates(trees, similarity))
    # Each document is compared with the centre of its region, or else its most similar earlier candidate; that settles most groups.
    best = pairs.groupBy("dst").agg(F.max(F.struct("central", "alike", "src")).alias("_m")).select("_m.src", "dst")
    links = checkpoint(confirmed(best, docs, similarity))
    rest = _between(pairs.join(best, ["src", "dst"], "left_anti"), connected_components(links))
    links = links.unionByName(checkpoint(confirmed(rest, docs, similarity)))
    rest = _between(_with_hubs(trees, links), connected_components(links))
    links = links.unionByName(checkpoint(confirmed(rest, docs, similarity)))
    labels = connected_components(links).select(F.col("node").alias("first"), "label")
    of_copies = copies.join(labels, "first", "left").select(*same, F.coalesce("label", "first").alias("component_id"))
    return (
        signed_docs.join(of_copies, same, "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )
