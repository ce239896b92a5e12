"""Vector codes against distances to every entry, one vector at a time."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from basketwise.llm import vector_codes

KIND = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    parts = [[v[k * size : (k + 1) * size] for _, v, _ in kept] for k in range(4)]
    books = [part[:256] for part in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for k in range(4):
            chosen = [nearest(part, books[k])[1] for part in parts[k]]
            members = [[p for p, c in zip(parts[k], chosen, strict=True) if c == e] for e in range(len(books[k]))]
            books[k] = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else e for m, e in zip(members, books[k], strict=True)]
    found = [[nearest(part, books[k]) for part in parts[k]] for k in range(4)]
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{f[n][1]:02x}" for f in found), errors[n], by_label[label], digest) for n, (i, _, label) in enumerate(kept))


def coded(vectors):
    return sorted(tuple(r) for r in vector_codes.vector_codes(vectors).drop("label").collect())


@pytest.mark.parametrize("count", [30, 400])
def test_equal_plain_codes(spark, count):
    r = random.Random(count)
    # Few different components, so that parts share prefixes and distances tie.
    rows = [(i, [r.choice([-0.5, -0.01, 0.0, 0.25, 3.0]) if r.random() < 0.8 else r.gauss(0, 1) for _ in range(12)], r.choice([1, 2, None]), "x") for i in range(count)]
    rows += [(1000 + i, rows[3][1], 7, "x") for i in range(50)]
    rows += [(-5, None, 1, "x"), (-4, [None, *rows[0][1][1:]], 1, "x"), (-3, [math.nan, *rows[0][1][1:]], 1, "x"), (-2, [math.inf, *rows[0][1][1:]], 1, "x"), (-1, [], 1, "x")]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label, x) for i, v, label, x in rows]
    assert coded(spark.createDataFrame(rows, KIND).repartition(3)) == plain_codes(rows)


def test_odd_vectors(spark):
    rows = [(5, [1.0] * 6, 1, ""), (6, [2.0] * 4, 1, ""), (None, [1.0] * 6, None, ""), (7, [1e30] * 6, 1, ""), (5, [1.0] * 6, 1, "")]
    got = vector_codes.vector_codes(spark.createDataFrame(rows, KIND)).collect()
    assert Counter(r.vec_id for r in got) == {5: 2, None: 1, 7: 1}
    assert all(r.error == 0 for r in got if r.vec_id != 7)


def test_no_usable_vector(spark):
    assert vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, "")], KIND)).count() == 0
    assert vector_codes.vector_codes(spark.createDataFrame([], KIND)).count() == 0


def test_large_components_keep_distances_exact():
    r = np.random.default_rng(0)
    leaves, book = r.integers(-(1 << 27), 1 << 27, (50, 5)), r.integers(-(1 << 27), 1 << 27, (9, 5))
    distances = ((leaves[:, None] - book) ** 2).sum(axis=2)
    entry, distance = vector_codes._nearest(vector_codes._distinct(leaves)[0], book)
    ordered = distances[np.lexsort(leaves.T[::-1])]
    assert (entry == ordered.argmin(axis=1)).all() and (distance == ordered.min(axis=1)).all()
