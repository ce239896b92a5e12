"""Graph jobs equal a union-find and a dense power iteration over DuckDB's edge list."""
from itertools import combinations

import numpy as np

from basketwise import jobs
from basketwise.operators import graph
from tests.reference_sql import connect

EDGES_SQL = """
WITH b AS (SELECT DISTINCT invoice, stock_code FROM sales WHERE stock_code IS NOT NULL)
SELECT x.stock_code, y.stock_code, count(*) FROM b x JOIN b y
  ON x.invoice = y.invoice AND x.stock_code < y.stock_code GROUP BY 1, 2
"""


def _edges(data_dir):
    from tests.reference_sql import PACKAGE

    clean = (PACKAGE / "operators" / "clean_layer.sql").read_text().strip()
    body = EDGES_SQL.strip()[4:]
    return connect(data_dir).execute(f"WITH {clean},\n{body}").fetchall()


def test_components_match_union_find(spark, sf0001):
    edges = [(a, b) for a, b, w in _edges(sf0001) if w >= 20]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {}
    for group in members.values():
        for node in group:
            want[node] = (min(group), len(group))
    got = {r.stock_code: (r.component_id, r.component_size) for r in jobs.copurchase_components(spark, sf0001).collect()}
    assert got == want


def test_pagerank_matches_dense_iteration(spark, sf0001):
    edges = _edges(sf0001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    got = {row.stock_code: row.copurchase_rank for row in jobs.product_copurchase_rank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-6 * r[idx[n]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_on_small_graph(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y")], "src string, dst string")
    got = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "x"}


def test_components_of_a_long_chain(spark):
    # A path of 3,000 nodes in scattered order, and one separate pair.
    order = np.random.default_rng(3).permutation(3000).tolist()
    edges = [*zip(order, order[1:]), (5000, 4000)]
    got = {r.node: r.label for r in graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(3000), 0), 4000: 4000, 5000: 4000}


def test_ranks_of_a_basket_with_many_products(spark):
    # 30,000 products on one invoice make 450 million pairs; all are equally central.
    items = spark.range(30_000).selectExpr("'1' basket", "string(id) node")
    ranks = graph.weighted_pagerank(items).agg({"rank": "min", "*": "count"}).first()
    assert ranks["count(1)"] == 30_000 and abs(ranks["min(rank)"] * 30_000 - 1) < 1e-6


def test_components_need_enough_shared_invoices(spark):
    # Products 0 to 599 share 20 invoices, 600 and 601 only 19.
    shared = spark.range(20).selectExpr("string(id) invoice", "explode(sequence(0, 599)) code")
    rare = spark.range(100, 119).selectExpr("string(id) invoice", "explode(sequence(600, 601)) code")
    sales = shared.unionByName(rare).selectExpr("invoice", "string(code) stock_code")
    got = graph.copurchase_components(sales).collect()
    assert len(got) == 600 and {(r.component_id, r.component_size) for r in got} == {("0", 600)}


def test_components_of_invoices_with_many_products(spark):
    # 30,000 products on each of 20 invoices make 9 billion pairs; the links with one product join them all.
    sales = spark.range(20).selectExpr("string(id) invoice", "explode(sequence(10000, 39999)) code").selectExpr("invoice", "string(code) stock_code")
    got = graph.copurchase_components(sales).groupBy("component_id", "component_size").count().collect()
    assert [tuple(r) for r in got] == [("10000", 30_000, 30_000)]


def test_components_linked_by_products_that_lead_no_invoice(spark):
    # a and b share 20 invoices, each with another, more frequent product; those are linked with a partner each.
    rows = [(f"s{i}", code) for i in range(20) for code in ("a", "b", f"lead{i:02}")]
    rows += [(f"p{i}-{k}", code) for i in range(20) for k in range(25) for code in (f"lead{i:02}", f"partner{i:02}")]
    rows += [(None, "c"), (None, "d"), ("x", None)] * 30
    got = {tuple(r) for r in graph.copurchase_components(spark.createDataFrame(rows * 2, "invoice string, stock_code string")).collect()}
    assert got == {("a", "a", 2), ("b", "a", 2)} | {(f"{kind}{i:02}", f"lead{i:02}", 2) for i in range(20) for kind in ("lead", "partner")}


def test_components_without_sales(spark):
    assert graph.copurchase_components(spark.createDataFrame([], "invoice string, stock_code string")).collect() == []
