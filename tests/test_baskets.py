import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from basketwise.operators import baskets as bk


def _brute_pairs(items):
    by_inv = {}
    for inv, code, desc in items:
        if code is not None:
            by_inv.setdefault(inv, set()).add((code, desc))
    out = Counter()
    for its in by_inv.values():
        for (c1, d1), (c2, d2) in itertools.permutations(its, 2):
            if c1 < c2:
                out[(c1, d1, c2, d2)] += 1
    return out


def test_blocked_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    items = set()
    # One basket far larger than the block size, plus small ones, NULL codes and renamed items.
    for k in range(700):
        items.add(("big", f"P{rnd.randrange(2000)}", rnd.choice(["a", "b", None])))
    for inv in range(60):
        for _ in range(rnd.randrange(1, 9)):
            items.add((f"i{inv}", rnd.choice(["9", "10", "A", "a", None, "B7"]), rnd.choice(["x", None])))
    df = spark.createDataFrame(sorted(items, key=str), "invoice string, stock_code string, description string")
    got = {
        (r[0], r[1], r[2], r[3]): r[4]
        for r in bk.pair_counts(df, block_size=64).collect()
    }
    assert got == dict(_brute_pairs(items))


def test_text_order_and_rank_ties(spark):
    df = spark.createDataFrame([("1", "9", "x"), ("1", "10", "y")], "invoice string, stock_code string, description string")
    row = bk.pair_counts(df).first()
    assert (row.product_1_code, row.product_2_code) == ("10", "9")
    counts = spark.createDataFrame(
        [("a", "x", "b", "x", 3), ("a", "x", "c", "x", 2), ("b", "x", "c", "x", 2), ("c", "x", "d", "x", 1)],
        "product_1_code string, product_1_description string, product_2_code string, product_2_description string, times_bought_together long",
    )
    ranks = sorted(r.pair_rank for r in bk.product_pairs(counts, max_rank=2).collect())
    assert ranks == [1, 2, 2]


def test_top_pairs_without_rare_items(spark):
    rnd = random.Random(3)
    # Low numbers are bought more often, as P0 in nearly every basket; some products have no description.
    items = sorted(
        {(f"i{i}", f"P{int(rnd.paretovariate(0.7))}", rnd.choice(["a", None])) for i in range(400) for _ in range(8)}, key=str
    )
    df = spark.createDataFrame(items, "invoice string, stock_code string, description string")
    counts = _brute_pairs(items)
    for rank in (1, 5, 20):
        least = sorted(counts.values(), reverse=True)[rank - 1]
        kept = bk.items_of_top_pairs(df, rank, leading=12)
        assert kept.count() < len(items)
        got = {tuple(r[:4]): r[4] for r in bk.product_pairs(bk.pair_counts(kept), rank).collect()}
        assert got == {pair: n for pair, n in counts.items() if n >= least}
    assert bk.items_of_top_pairs(df, 10**6).count() == len(items)


def test_frequent_itemsets_match_brute_force(spark, sf0001):
    from basketwise import jobs

    sales = jobs.sales(spark, sf0001)
    got = {tuple(r["items"]): r["support_invoices"] for r in bk.frequent_itemsets(sales).collect()}
    baskets = {}
    for r in bk.code_baskets(sales).collect():
        baskets.setdefault(r.invoice, set()).add(r.stock_code)
    total = len(baskets)
    min_count = 0.02 * total
    singles = Counter(c for b in baskets.values() for c in b)
    want = {}
    level = {(c,): n for c, n in singles.items() if n >= min_count}
    want.update(level)
    while level:
        cands = set()
        keys = sorted(level)
        for a, b in itertools.combinations(keys, 2):
            u = tuple(sorted(set(a) | set(b)))
            if len(u) == len(a) + 1:
                cands.add(u)
        level = {}
        for c in cands:
            n = sum(1 for b in baskets.values() if set(c) <= b)
            if n >= min_count:
                level[c] = n
        want.update(level)
    assert got == want


def test_itemsets_of_more_baskets_than_a_batch(spark):
    # Invoices hold 2, 3, 5 and 7 if they are divisible by them, so each set's count is known.
    n = 25_000
    sales = spark.range(1, n + 1).selectExpr("string(id) invoice", "explode(filter(array(2, 3, 5, 7), x -> id % x = 0)) code").selectExpr("invoice", "string(code) stock_code")
    got = {tuple(r["items"]): r.support_invoices for r in bk.frequent_itemsets(sales, 0.01).collect()}
    baskets = sum(any(i % p == 0 for p in (2, 3, 5, 7)) for i in range(1, n + 1))
    sets = [s for size in range(1, 5) for s in itertools.combinations((2, 3, 5, 7), size)]
    assert got == {tuple(map(str, s)): n // math.prod(s) for s in sets if n // math.prod(s) >= 0.01 * baskets}


def test_itemset_tasks_keep_bits_not_baskets():
    lists = pa.array([[0, 2], [2], [1, 0, 2]] * 1000, pa.list_(pa.int32()))
    (bits,) = bk._bitmaps([pa.RecordBatch.from_arrays([lists], ["items"])], 3)
    assert len(bits.column(0)[0].as_py()) == 3 * 47 * 8
    (counts,) = bk._holding([bits], 3, np.array([[0, 2], [0, 1], [1, 2]]))
    assert counts.column(1).to_pylist() == [2000, 1000, 1000]


def test_rules_of_equal_invoices_with_many_products(spark):
    # 10 invoices hold the same 700 products, more than a block; another product is on 9 of them.
    sales = spark.range(10).selectExpr("string(id) invoice", "explode(sequence(0, if(id < 9, 700, 699))) code").selectExpr("invoice", "string(code) stock_code")
    rules = bk.pair_association_rules(sales)
    assert rules.count() == 700 * 699 and rules.filter("antecedent_code = '700' OR together_invoices != 10 OR lift != 1").isEmpty()
