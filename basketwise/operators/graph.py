"""Co-purchase graph analytics: connected clusters and hub-product ranks.

Both are iterative DataFrame jobs. Each round joins the edges, or for ranks
the baskets, with the current per-node values and aggregates by node; the
per-node table is checkpointed (reliably) every round, so lineage stays short
and a lost executor recomputes one round only.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.operators.baskets import DEFAULT_BLOCK_SIZE, code_baskets
from basketwise.operators.pairing import count_pairs_between, numbered, with_numbers
from basketwise.operators.ranking import with_global_position


def numbered_baskets(sales: DataFrame, min_invoices: int) -> tuple[DataFrame, DataFrame]:
    """The codes on ``min_invoices`` lines or more, numbered in binary order, and the invoices with several of them.

    Codes are (id, stock_code), baskets (basket, items, lead): ``items`` are the
    different ids of an invoice, and ``lead`` is the one with the most lines in all.
    Lines are shuffled once, with a number in place of their code.
    """
    lines = sales.filter(F.col("stock_code").isNotNull() & F.col("invoice").isNotNull()).select("invoice", "stock_code")
    frequent = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices)
    codes = checkpoint(with_global_position(frequent, [F.asc("stock_code")], "id").select("id", "stock_code", "n"))
    gathered = (
        lines.join(F.broadcast(codes), "stock_code")
        .groupBy(F.col("invoice").alias("basket"))
        .agg(F.collect_set("id").alias("items"), F.max(F.struct("n", "id"))["id"].alias("lead"))
    )
    return codes.select("id", "stock_code"), checkpoint(gathered.filter(F.size("items") > 1))


def leading_edges(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Edges that show when each basket's items are paired with its ``lead`` only.

    There are no more such pairs than items. A pair found in ``min_weight``
    baskets this way shares at least as many in all.
    """
    pairs = baskets.select(F.col("lead").alias("src"), F.explode("items").alias("dst")).filter(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")).filter(F.col("w") >= min_weight).select("src", "dst")


def weighted_edges(baskets: DataFrame, groups: np.ndarray, min_weight: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Undirected co-purchase edges between different groups, weighted by shared invoices."""
    return count_pairs_between(baskets, groups, min_weight, block_size).toDF("src", "dst", "w")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node (binary order) reachable from each node.

    Alternates two steps that keep what is connected and only ever shorten
    paths: every node hands its larger neighbours to its smallest neighbour,
    then its smaller neighbours. It ends when each component is a star around
    its smallest node, after a number of rounds that grows with the logarithm
    of the longest path. Both steps are a minimum by node, combined before
    the shuffle, and a join that can be split where a node has many edges.
    """
    links = checkpoint(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
        .distinct()
    )
    state = None
    while True:
        arcs = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = arcs.groupBy("node").agg(F.min("label").alias("_least"))
        large = (
            arcs.filter(F.col("label") > F.col("node"))
            .join(least, "node")
            .select(F.col("label").alias("node"), F.least("node", "_least").alias("label"))
            .distinct()
        )
        links = checkpoint(large)
        least = links.groupBy("node").agg(F.min("label").alias("_least"))
        small = (
            links.join(least, "node")
            .select(
                F.explode(F.array(F.struct("node", F.col("_least").alias("label")), F.struct(F.col("label").alias("node"), F.col("_least").alias("label")))).alias("_e")
            )
            .select("_e.*")
            .filter(F.col("node") != F.col("label"))
            .distinct()
        )
        links = checkpoint(small)
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if new == state:
            return links.unionByName(links.select(F.col("label").alias("node"), "label").distinct())
        state = new


def copurchase_components(sales: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Clusters of products linked by at least ``min_invoices`` shared invoices.

    Links within a cluster that is already known cannot change the result. So
    products are first linked with the most frequent one of each invoice, which
    joins most of them, and then all pairs are counted whose products are still
    apart. The driver and each task hold one number a product for that.
    """
    codes, baskets = numbered_baskets(sales, min_invoices)
    leading = checkpoint(leading_edges(baskets, min_invoices))
    groups = np.arange(codes.count())
    known = connected_components(leading).toArrow()
    groups[known["node"].to_numpy()] = known["label"].to_numpy()
    comp = connected_components(leading.unionByName(weighted_edges(baskets, groups, min_invoices).select("src", "dst")))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        comp.join(sizes, "label")
        .join(codes.toDF("node", "stock_code"), "node")
        .join(codes.toDF("label", "component_id"), "label")
        .select("stock_code", "component_id", "component_size")
    )


def weighted_pagerank(
    items: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-6,
) -> DataFrame:
    """(node, rank): fixed point of r = (1-d)/N + d * sum_u r(u) w(u,v) / W(u).

    ``items`` are the distinct (basket, node) rows. w(u, v) is the number of
    baskets with both nodes, and W(u) the sum of u's weights. The pairs, of which
    a basket has as many as its size squared, are never made. Each basket adds up
    r(u) / W(u) over its nodes and hands the sum to each of them, less the node's
    own part, which is the same flow.

    Every node shares a basket with another, so no rank mass leaks. Each round
    shrinks the L1 distance to the fixed point, 2 at most to begin with, by d,
    and every rank is at least (1 - d) / N. That gives the number of rounds
    after which each rank is within a tenth of ``relative_error`` of the fixed
    point. The loop ends sooner if the last change already proves that.
    """
    items = checkpoint(items.select("basket", "node"))
    names = numbered(items, ["node"])
    gathered = with_numbers(items, names, ["node"]).groupBy("basket").agg(F.collect_list("id").alias("ids")).filter(F.size("ids") > 1)
    baskets = checkpoint(gathered.select(F.monotonically_increasing_id().alias("basket"), "ids"))
    held = baskets.select(F.explode("ids").alias("id"), (F.size("ids") - 1).alias("others"))
    nodes = checkpoint(held.groupBy("id").agg(F.count(F.lit(1)).alias("baskets"), F.sum("others").alias("weight")))
    n = nodes.count()
    if n == 0:
        return names.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    base = (1.0 - damping) / n
    tolerance = 0.1 * relative_error * base * (1.0 - damping) / damping
    ranks = checkpoint(nodes.withColumn("rank", F.lit(1.0 / n)))
    rounds = math.ceil(math.log(0.1 * relative_error * base / 2) / math.log(damping))
    share = F.col("rank") / F.col("weight")
    for _ in range(rounds):
        shares = ranks.select("id", share.alias("share"))
        sums = baskets.select("basket", F.explode("ids").alias("id")).join(shares, "id").groupBy("basket").agg(F.sum("share").alias("sum"))
        flow = baskets.join(sums, "basket").select(F.explode("ids").alias("id"), "sum").groupBy("id").agg(F.sum("sum").alias("in"))
        rank = F.lit(base) + F.lit(damping) * (F.col("in") - F.col("baskets") * share)
        new = checkpoint(ranks.join(flow, "id").select("id", "baskets", "weight", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")))
        change = new.agg(F.sum("change")).first()[0]
        ranks = new.drop("change")
        if change < tolerance:
            break
    return ranks.join(names, "id").select("node", "rank")


def product_copurchase_rank(sales: DataFrame) -> DataFrame:
    """Centrality of each co-purchased product in the invoice-weighted graph."""
    ranks = weighted_pagerank(code_baskets(sales).toDF("basket", "node"))
    return ranks.select(F.col("node").alias("stock_code"), F.col("rank").alias("copurchase_rank"))
