"""Vectors as four one-byte codes, by product quantisation with whole-number arithmetic.

Each vector is cut into parts, and each part is replaced by the index of the
nearest entry in its place's codebook. Tasks put the distinct parts of a batch
in lexicographic order, in which a depth-first walk of their trie meets them.
Parts that begin with the same components share the distances gathered so far;
where the trie no longer branches, the rest of each part is added at once. Its
leaves take the nearest entry and add the part, times its copies, to that
entry's sum.

Only codebooks and their sums leave the tasks, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import column

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become whole multiples of one part in so many.
SCALE = 1024
#: Components beyond this are taken as this, so that distances fit in 64 bits.
LARGEST = 1 << 28

#: Distinct parts whose distances to all entries are held at a time.
_LEAVES = 4096
#: Below this all sums are exact in floating point, which is multiplied faster.
_EXACT = 1 << 20

Codebooks = list[np.ndarray]


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(column(batch, "embedding")), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector of that length, and their whole-number components."""
    lengths = _lengths(batch)
    values = column(batch, "embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(lengths)
    bad = np.append(0, np.cumsum(~np.isfinite(values)))
    rows = np.flatnonzero((lengths == size) & (bad[ends] == bad[ends - lengths]) & (size > 0))
    values = values[(ends - lengths)[rows, None] + np.arange(size)]
    return rows, np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _cut(size: int) -> list[slice]:
    """The places of the parts; the first ones are longer if the size doesn't divide evenly."""
    ends = np.cumsum([len(part) for part in np.array_split(np.arange(size), PARTS)])
    return [slice(start, end) for start, end in zip([0, *ends[:-1]], ends, strict=True)]


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of each row among them, and their copies."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.diff(np.append(np.flatnonzero(new), len(parts)))


def _nearest(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each distinct part, the first of equal ones, and the squared distance."""
    kind = np.float64 if max(np.abs(leaves).max(initial=0), np.abs(book).max(initial=0)) < _EXACT else np.int64
    book = book.astype(kind)
    entries, distances = [], []
    for at in range(0, len(leaves), _LEAVES):
        some = leaves[at : at + _LEAVES].astype(kind)
        node = np.zeros(len(some), np.int64)  # the trie's node above each leaf
        gathered = np.zeros((1, len(book)), kind)
        depth = 0
        while depth < some.shape[1]:
            branch = np.ones(len(some), bool)
            branch[1:] = (node[1:] != node[:-1]) | (some[1:, depth] != some[:-1, depth])
            first = np.flatnonzero(branch)
            if 2 * len(first) > len(some):
                break
            gathered = gathered[node[first]] + (some[first, depth, None] - book[None, :, depth]) ** 2
            node = np.cumsum(branch) - 1
            depth += 1
        rest, ends = some[:, depth:], book[:, depth:]
        total = gathered[node] + ((rest**2).sum(axis=1)[:, None] + (ends**2).sum(axis=1) - 2 * (rest @ ends.T))
        entry = total.argmin(axis=1)
        entries.append(entry)
        distances.append(total[np.arange(len(some)), entry].astype(np.int64))
    return np.concatenate(entries), np.concatenate(distances)


def _first_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable vectors with the smallest ids of each batch and length."""
    for batch in batches:
        for size in np.unique(_lengths(batch)):
            rows, values = _vectors(batch, size)
            ids = column(batch, "vec_id").take(pa.array(rows))
            known = np.flatnonzero(pc.is_valid(ids).to_numpy(zero_copy_only=False))
            known = known[np.argsort(ids.take(pa.array(known)).to_numpy(), kind="stable")[:ENTRIES]]
            vectors = pa.array(list(values[known]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(known)), vectors], ["vec_id", "vector"])


def _sums(batches: Iterator[pa.RecordBatch], size: int, books: Codebooks) -> Iterator[pa.RecordBatch]:
    """The number and the sum of the parts next to each entry, as (place, value) of one long row."""
    totals = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in books]
    for batch in batches:
        _, vectors = _vectors(batch, size)
        for total, book, part in zip(totals, books, _cut(size), strict=True):
            if len(vectors):
                leaves, _, copies = _distinct(vectors[:, part])
                entry, _ = _nearest(leaves, book)
                np.add.at(total, entry, np.column_stack([copies, leaves * copies[:, None]]))
    values = np.concatenate([total.ravel() for total in totals])
    places = np.flatnonzero(values)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values[places])], ["place", "value"])


def _codes(batches: Iterator[pa.RecordBatch], size: int, books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = _vectors(batch, size)
        codes = np.zeros((len(rows), PARTS), np.uint8)
        error = np.zeros(len(rows), np.int64)
        for k, (book, part) in enumerate(zip(books, _cut(size), strict=True)):
            if len(rows):
                leaves, place, _ = _distinct(vectors[:, part])
                entry, distance = _nearest(leaves, book)
                codes[:, k] = entry[place]
                error += distance[place]
        names = [row.tobytes().hex() for row in codes]
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays([column(batch, "vec_id").take(at), column(batch, "label").take(at), pa.array(names, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])


def train(vectors: DataFrame, rounds: int = ROUNDS) -> Codebooks:
    """The codebooks of the parts; no books if ``vectors`` has no usable one.

    They begin with the parts of the vectors with the smallest ids. An entry
    that no part is nearest to stays as it is.
    """
    first = vectors.mapInArrow(_first_vectors, "vec_id bigint, vector array<bigint>").orderBy("vec_id", "vector")
    smallest = first.first()
    if not smallest:
        return []
    size = len(smallest["vector"])
    start = np.array([row["vector"] for row in first.filter(F.size("vector") == size).limit(ENTRIES).collect()], np.int64)
    books = [start[:, part] for part in _cut(size)]
    for _ in range(rounds):
        rows = vectors.mapInArrow(lambda b, books=books: _sums(b, size, books), "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        totals = np.zeros(sum(len(book) * (1 + book.shape[1]) for book in books), np.int64)
        totals[rows["place"].to_numpy()] = rows["value"].to_numpy()
        new, at = [], 0
        for book in books:
            total = totals[at : at + len(book) * (1 + book.shape[1])].reshape(len(book), -1)
            at += total.size
            used = total[:, :1] > 0
            new.append(np.where(used, total[:, 1:] // np.maximum(total[:, :1], 1), book))
        books = new
    return books


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of the usable rows of (vec_id, embedding, label).

    A code has two hexadecimal digits for each part. ``error`` is the squared
    distance from the vector to its code's entries, ``label_error`` its sum over
    the label; null is a label. Left out are vectors that are null, empty, hold a
    null or non-finite component or have another length than the usable one with
    the smallest id. A row without an id is coded but never begins a codebook.
    Repeated rows count each time. If no id is known, there are no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label"))
    books = train(vectors, rounds)
    size = sum(book.shape[1] for book in books)
    if not books:
        vectors = vectors.limit(0)
    coded = checkpoint(vectors.mapInArrow(lambda b: _codes(b, size, books) if books else iter(()), "vec_id bigint, label int, code string, error bigint"))
    labels = checkpoint(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "label", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
