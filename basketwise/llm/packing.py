"""Packing of tokenised documents into sequences of a fixed length.

The lengths of all pieces are counted, and packing is decided on that histogram
alone: it has one entry per length, whatever the size of the corpus. Patterns
of up to three lengths that fill a sequence exactly are fitted to it by
non-negative least squares and rounded; what they leave over is packed by best
fit, many equal sequences at a time. Every piece then looks up its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import _hash_words, blocks, column, text_bytes

SEQUENCE = 1024
#: The id after the last token of a document.
END_ID = 2
#: Encoded text pieces a Python worker remembers.
REMEMBERED = 1_000_000
#: White space outside ASCII and special tokens: texts that hold them are encoded whole.
_WHOLE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|<\|endoftext\|>"


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Its split pattern never joins characters across the start of a word (with
    the space before it) or from a letter to a mark, so those parts can be
    encoded by themselves.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        #: For each piece's hash its row; for each row where its ids start. Row 0 is the end of a text.
        self._row: dict[int, int] = {}
        self._ids = np.array([END_ID], np.uint32)
        self._at = np.array([0, 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by END_ID, and where each text's begin."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            space = (data == 32) | ((data - np.uint8(9)) < 5)
            after = space[:-1]
            start = 1 + np.flatnonzero(after & ~space[1:])
            ends = 1 + np.flatnonzero(~after & space[1:])
            spaced = data[start - 1] == 32
            cut[start - spaced] = True
            # Other white space before a word: its last character stands alone.
            cut[start[~spaced] - 1] = True
            cut[ends] = True
            # A mark after a letter starts a new piece as well.
            letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
            mark = (data > 32) & (data < 128) & ~letter & ((data - np.uint8(48)) >= 10)
            cut[1:-1] |= letter[:-1] & mark[1:]
            whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _WHOLE), False).to_numpy(zero_copy_only=False))
            for row in whole:
                cut[offsets[row] : offsets[row + 1]] = False
        cut[offsets] = True
        at = np.flatnonzero(cut)
        pieces, first, inverse = np.unique(_hash_words(data, np.diff(at)), return_index=True, return_inverse=True)
        rows = np.array([self._row.get(p, -1) for p in pieces.tolist()], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            if len(self._at) > REMEMBERED:
                self._forget()
                rows, new = np.full(len(pieces), -1), np.arange(len(pieces))
            raw = data.tobytes()
            strings = [raw[a:b].decode() for a, b in zip(at[first[new]].tolist(), at[first[new] + 1].tolist(), strict=True)]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            rows[new] = len(self._at) - 1 + np.arange(len(new))
            self._row.update(zip(pieces[new].tolist(), rows[new].tolist(), strict=True))
            self._at = np.append(self._at, self._at[-1] + np.cumsum([len(i) for i in ids]))
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.uint32))
        # Each text's pieces, then its end.
        order = np.insert(rows[inverse], np.searchsorted(at, offsets[1:]), 0)
        text_at = np.searchsorted(at, offsets) + np.arange(len(offsets))
        begin = self._at[order]
        length = self._at[order + 1] - begin
        stop = np.cumsum(length)
        ids = self._ids[np.repeat(begin - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)]
        return ids, np.append(0, stop)[text_at]


@cache
def _encoder(path: str) -> Encoder:
    """The encoder that all tasks of a Python worker share."""
    return Encoder(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    seen = np.zeros(size + 1, np.int64)
    part = TaskContext.get().partitionId()
    for block in blocks(batches):
        ids, at = encoder.encode(column(block, "text"))
        total = np.diff(at)
        count = -(-total // size)
        row = np.repeat(np.arange(block.num_rows), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # A remainder stands first; all later pieces are full.
        end = total[row] - (count[row] - 1 - piece) * size
        start = np.maximum(end - size, 0)
        length = end - start
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        nth = np.empty(len(row), np.int64)
        nth[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
        seen += np.bincount(length, minlength=size + 1)
        content = [ids[a:b].astype("<u4") for a, b in zip(at[row] + start, at[row] + end, strict=True)]
        out = {
            "doc_id": column(block, "doc_id").take(pa.array(row)),
            "piece": pa.array(piece.astype(np.int32)),
            "start": pa.array(start),
            "length": pa.array(length),
            "ids_crc32": pa.array([zlib.crc32(c.tobytes()) for c in content], pa.int64()),
            "part": pa.array(np.full(len(row), part, np.int32)),
            "nth": pa.array(nth),
        }
        if with_ids:
            out["ids"] = pa.array(content, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict(out)


def fit_patterns(counts: np.ndarray, rounds: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Exactly filling patterns of two or three lengths and how often to use each.

    ``counts[n]`` is the number of pieces of length n. The result never uses
    more pieces than there are.
    """
    size = len(counts) - 1
    a, b = np.meshgrid(np.arange(size), np.arange(1, size), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = size - a - b
    keep = (a <= b) & (b <= c) & ((a == 0) | (counts[a] > 0)) & (counts[b] > 0) & (counts[np.maximum(c, 0)] > 0)
    patterns = np.stack([a[keep], b[keep], c[keep]], axis=1)
    if not len(patterns):
        return []
    wanted = counts.astype(float)
    wanted[0] = 0
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), size + 1) * (np.arange(size + 1) > 0)
    # Accelerated projected gradient on |used(x) - wanted|^2, its step from the largest row sum.
    step = 1 / (3 * used(np.ones(len(patterns))).max())
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * (used(ahead) - wanted)[patterns].sum(axis=1))
        t, was = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead = new + (was - 1) / t * (new - x)
        x = new
    left = counts.copy()
    out = []
    for i in np.argsort(-x, kind="stable")[: np.count_nonzero(x >= 0.5)].tolist():
        lengths = tuple(int(n) for n in patterns[i] if n)
        times = min(round(x[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            out.append((lengths, times))
            for n in lengths:
                left[n] -= times
    return out


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing of a histogram of lengths, longest first, equal sequences at a time."""
    size = len(counts) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for n in range(size, 0, -1):
        left = int(counts[n])
        while left:
            free = min((r for r, groups in room.items() if groups and r >= n), default=None)
            if free is None:
                each = size // n
                if left >= each:
                    room[size - each * n].append(((n,) * each, left // each))
                if left % each:
                    room[size - left % each * n].append(((n,) * (left % each), 1))
                break
            lengths, times = room[free].pop()
            each = min(free // n, -(-left // times))
            fit = min(times, left // each)
            if fit < times:
                room[free].append((lengths, times - fit))
            room[free - each * n].append((lengths + (n,) * each, fit))
            left -= fit * each
    return [group for groups in room.values() for group in groups]


def plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """For every length, ranges of ranks and the sequence and offset of their first piece."""
    patterns = fit_patterns(counts)
    left = counts.copy()
    left[0] = 0
    for lengths, times in patterns:
        for n in lengths:
            left[n] -= times
    rank = np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    for lengths, times in patterns + best_fit(left):
        offset = 0
        for n in lengths:
            rows.append((n << 44 | int(rank[n]), sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return {"key": table[:, 0], "sequence": table[:, 1], "offset": table[:, 2]}


def _placed(batches: Iterator[pa.RecordBatch], where: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = (column(batch, "length").to_numpy() << 44) + column(batch, "rank").to_numpy()
        at = np.searchsorted(where["key"], key, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(where["sequence"][at] + key - where["key"][at]), pa.array(where["offset"][at])],
            [*batch.schema.names[:-1], "sequence_id", "offset"],
        )


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece, and its ids if asked for.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every
    machine. Documents longer than ``size`` tokens are cut into pieces of that
    length, of which the first may be shorter. A null text counts as empty: it
    has only the end id. Each row is a document of its own, so repeated rows
    and null ids are packed as they are.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kinds = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint" + ", ids array<int>" * with_ids
    pieces = checkpoint(docs.mapInArrow(lambda b: _pieces(b, tokenizer, size, with_ids), kinds))
    each = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = each.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).select("part", "length", "earlier")
    counts = np.zeros(size + 1, np.int64)
    for row in each.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    where = plan(counts)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    ranked = pieces.join(earlier, ["part", "length"]).select(*columns, (F.col("earlier") + F.col("nth")).alias("rank"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema[:-1]) + ", sequence_id bigint, offset bigint"
    return ranked.mapInArrow(lambda b: _placed(b, where), kinds)
