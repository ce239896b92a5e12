"""Baskets, co-purchase pairs, association rules and frequent itemsets.

Pairs are counted by ``operators.pairing``, which bounds what a task holds
and what is shuffled. No basket is cut or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.operators.pairing import count_pairs

DEFAULT_BLOCK_SIZE = 512


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code, description) items of valid-sales invoices."""
    return sales.select("invoice", "stock_code", "description").distinct()


def pair_counts(items: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Invoices holding both items, per (code 1, description 1, code 2, description 2).

    Items are distinct per invoice, so each invoice yields a pair once and a
    plain count is the distinct-invoice count.
    """
    keys = ("stock_code", "description")
    pairs = count_pairs(items.filter(F.col("stock_code").isNotNull()), "invoice", keys, block_size=block_size)
    return pairs.filter(F.col("stock_code_1") < F.col("stock_code_2")).select(
        F.col("stock_code_1").alias("product_1_code"),
        F.col("description_1").alias("product_1_description"),
        F.col("stock_code_2").alias("product_2_code"),
        F.col("description_2").alias("product_2_description"),
        F.col("together").alias("times_bought_together"),
    )


def items_of_top_pairs(items: DataFrame, max_rank: int = 100, leading: int = 200) -> DataFrame:
    """The items that can be part of the ``max_rank`` most frequent pairs, ties included.

    The pairs among the ``leading`` most frequent items are counted first.
    Their ``max_rank``-th largest count is one that the final ranking reaches
    as well, and a pair is never more frequent than either of its items, so
    rarer items are dropped before the other pairs are built.
    """
    items = checkpoint(items)
    keys = ("stock_code", "description")
    frequency = checkpoint(items.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))

    def only(some: DataFrame) -> DataFrame:
        a, b = items.alias("a"), some.alias("b")
        return a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left_semi")

    top = frequency.orderBy(F.col("_n").desc(), *keys).limit(leading)
    counts = pair_counts(only(F.broadcast(top))).orderBy(F.col("times_bought_together").desc()).limit(max_rank)
    pairs, least = counts.agg(F.count(F.lit(1)), F.min("times_bought_together")).first()
    return only(frequency.filter(F.col("_n") >= least)) if pairs == max_rank else items


def product_pairs(counts: DataFrame, max_rank: int = 100) -> DataFrame:
    """Pairs ranked by count with gaps, ties kept, up to ``max_rank``.

    The rank of a count is 1 + the number of pairs with a larger count. Only
    counts at or above the ``max_rank``-th largest count can qualify, and
    fewer than ``max_rank`` pairs lie strictly above it, so the histogram of
    qualifying counts has at most ``max_rank`` rows and is broadcast. The
    counts are written once, as they are read twice.
    """
    counts = checkpoint(counts)
    cutoff = (
        counts.select("times_bought_together")
        .orderBy(F.col("times_bought_together").desc())
        .limit(max_rank)
        .agg(F.min("times_bought_together").alias("_cutoff"))
    )
    candidates = counts.join(
        F.broadcast(cutoff), F.col("times_bought_together") >= F.col("_cutoff")
    ).drop("_cutoff")
    hist = candidates.groupBy("times_bought_together").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("times_bought_together").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        "times_bought_together",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long").alias("pair_rank"),
    ).filter(F.col("pair_rank") <= max_rank)
    return candidates.join(F.broadcast(ranks), "times_bought_together").select(
        "product_1_code",
        "product_1_description",
        "product_2_code",
        "product_2_description",
        "times_bought_together",
        "pair_rank",
    )


def code_baskets(sales: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code) of valid sales with a code; descriptions ignored."""
    return sales.filter(F.col("stock_code").isNotNull()).select("invoice", "stock_code").distinct()


def frequent_pair_counts(baskets: DataFrame, min_together: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Code pairs (code_1 < code_2) that share at least ``min_together`` invoices.

    A pair is never more frequent than either of its codes, so rarer codes are
    dropped before any pair is built.
    """
    frequent = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_together)
    kept = baskets.join(frequent.select("stock_code"), "stock_code", "left_semi")
    return count_pairs(kept, "invoice", ("stock_code",), min_together, block_size)


def pair_association_rules(sales: DataFrame, min_together: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Support, confidence and lift of both directions of frequently co-bought pairs."""
    baskets = checkpoint(code_baskets(sales))
    per_code = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.countDistinct("invoice").alias("total_invoices"))
    pairs = checkpoint(frequent_pair_counts(baskets, min_together, block_size))
    both = pairs.select(
        F.col("stock_code_1").alias("antecedent_code"),
        F.col("stock_code_2").alias("consequent_code"),
        "together",
    ).unionByName(
        pairs.select(
            F.col("stock_code_2").alias("antecedent_code"),
            F.col("stock_code_1").alias("consequent_code"),
            "together",
        )
    )
    ante = per_code.select(F.col("stock_code").alias("antecedent_code"), F.col("n").alias("antecedent_invoices"))
    cons = per_code.select(F.col("stock_code").alias("consequent_code"), F.col("n").alias("consequent_invoices"))
    rules = both.join(ante, "antecedent_code").join(cons, "consequent_code").crossJoin(F.broadcast(total))
    t = F.col("total_invoices").cast("double")
    conf = F.col("together").cast("double") / F.col("antecedent_invoices")
    return rules.select(
        "antecedent_code",
        "consequent_code",
        F.col("together").alias("together_invoices"),
        "antecedent_invoices",
        "consequent_invoices",
        "total_invoices",
        (F.col("together").cast("double") / t).alias("support"),
        conf.alias("confidence"),
        (conf * t / F.col("consequent_invoices")).alias("lift"),
    )


def _bitmaps(batches: Iterator[pa.RecordBatch], codes: int) -> Iterator[pa.RecordBatch]:
    """For each batch of baskets and each code one bit a basket: whether it holds the code."""
    for batch in batches:
        lists = batch.column(0)
        held = np.zeros((codes, -(-len(lists) // 64) * 64), bool)
        held[lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])


def _holding(batches: Iterator[pa.RecordBatch], codes: int, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many of a task's baskets hold all codes of each set."""
    n = np.zeros(len(sets), np.int64)
    for batch in batches:
        for bits in batch.column(0):
            held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(codes, -1)
            for at in range(0, len(sets), 256):
                some = sets[at : at + 256]
                all_held = held[some[:, 0]]
                for column in some.T[1:]:
                    all_held &= held[column]
                n[at : at + 256] += np.bitwise_count(all_held).sum(axis=1, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(n)], ["number", "n"])


def _one_longer(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more code, all of whose subsets of the size of ``sets`` are among them."""
    known, ends = set(sets), {}
    for *start, last in sets:
        ends.setdefault(tuple(start), []).append(last)
    longer = ((*start, *two) for start, last in ends.items() for two in combinations(sorted(last), 2))
    return [s for s in longer if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def frequent_itemsets(sales: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every set of codes bought together in at least ``min_support`` of invoices.

    Sets are counted by size, each size in one pass over all baskets: a set can
    only be frequent if its subsets are. Codes below the support threshold are
    removed first. At most (mean basket size / min_support) codes are left, and
    baskets become one bit for each of them, so a task holds some megabytes
    however many invoices there are. Counts are exact. The driver holds the
    frequent sets, which are the result, but no baskets.
    """
    spark = sales.sparkSession
    items = checkpoint(code_baskets(sales))
    total = items.agg(F.countDistinct("invoice").alias("n")).first()["n"]
    min_count = max(1, math.ceil(min_support * total))
    per_code = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count).collect()
    support = {row["stock_code"]: row["n"] for row in per_code}
    codes = sorted(support)
    schema = "items array<string>, size int, support_invoices bigint, support double"
    if not codes:
        return spark.createDataFrame([], schema)
    ids = spark.createDataFrame([(code, i) for i, code in enumerate(codes)], "stock_code string, id int")
    baskets = items.join(F.broadcast(ids), "stock_code").groupBy("invoice").agg(F.collect_list("id").alias("items")).select("items")
    bitmaps = checkpoint(baskets.mapInArrow(lambda batches: _bitmaps(batches, len(codes)), "bits binary"))
    level = {(i,): support[code] for i, code in enumerate(codes)}
    found = dict(level)
    while sets := _one_longer([*level]):
        table = np.array(sets, np.int32)
        counts = bitmaps.mapInArrow(lambda batches, table=table: _holding(batches, len(codes), table), "number bigint, n bigint")
        frequent = counts.groupBy("number").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).collect()
        level = {sets[row["number"]]: row["n"] for row in frequent}
        found |= level
    return spark.createDataFrame([([codes[i] for i in s], len(s), n, n / total) for s, n in found.items()], schema)
