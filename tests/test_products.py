from decimal import Decimal

from pyspark.sql import functions as F

from basketwise.functions import pct_half_up, rank_label
from basketwise.operators import cleaning as cl
from basketwise.operators import products as pr
from basketwise.schema import RAW_SCHEMA
from tests.edge_rows import edge_frame


def test_return_share_of_edge_product(spark):
    clean = cl.clean_lines(edge_frame(spark))
    a1 = pr.product_return_share(clean).filter("stock_code = 'A1'").first()
    assert (a1.sales_quantity, a1.returned_quantity, a1.returned_value, a1.return_orders) == (2, 14, 5.0, 3)
    assert a1.return_share_pct == 87.5


def test_performance_multiplies_rows(spark):
    clean = cl.clean_lines(edge_frame(spark))
    rows = pr.product_performance(clean).filter("stock_code = 'A1'").collect()
    assert sorted(r.return_share_pct for r in rows) == [66.67, 83.33]


def test_kpi_revenue_excludes_null_codes(spark):
    clean = cl.clean_lines(edge_frame(spark))
    kpi = pr.kpi_summary(clean).first()
    assert kpi.total_revenue == 9.0


def test_kpi_empty_has_no_row(spark):
    clean = cl.clean_lines(spark.createDataFrame([], RAW_SCHEMA))
    assert pr.kpi_summary(clean).count() == 0


def test_risk_revenue_threshold_is_strict(spark):
    # 20 orders, 50 units and one returned unit each: revenue 500 is out, 500.0001 is in.
    rows = []
    for code, rev in (("P500", Decimal("500")), ("P501", Decimal("500.0001"))):
        for i in range(19):
            rows.append((f"{code}-{i}", code, code, 2, "1/5/24 10:00", Decimal("10"), "7", "X"))
        rows.append((f"{code}-19", code, code, 11, "1/5/24 10:00", Decimal("10"), "7", "X"))
        rows.append((f"{code}-19", code, code, 1, "1/5/24 10:00", rev - 490, "7", "X"))
        rows.append((f"C{code}", code, code, -1, "1/6/24 10:00", Decimal("10"), "7", "X"))
    clean = cl.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA))
    share = pr.product_return_share(clean, exact=True)
    rev = {r.stock_code: r.sales_revenue for r in share.collect()}
    assert rev == {"P500": Decimal("500.0000"), "P501": Decimal("500.0001")}
    codes = [r.stock_code for r in pr.product_return_risk(share).collect()]
    assert codes == ["P501"]


def test_products_to_share_boundary(spark):
    rows = [
        ("1", "A", "A", 1, "1/5/24 10:00", Decimal("50"), "7", "X"),
        ("2", "B", "B", 1, "1/5/24 10:00", Decimal("30"), "7", "X"),
        ("3", "C", "C", 1, "1/5/24 10:00", Decimal("20"), "7", "X"),
    ]
    clean = cl.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA))
    ranking = pr.revenue_ranking(pr.product_return_share(clean, exact=True), exact=True)
    assert pr.products_to_share(ranking).first()[0] == 2
    assert pr.top_n_revenue_share(pr.product_return_share(clean, exact=True)).first()[0] == 100.0


def test_percent_rounding_is_exact(spark):
    df = spark.createDataFrame([(1234496, 10000000), (1, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [12.34, None, 12.5]


def test_labels(spark):
    df = spark.createDataFrame(
        [(1, "A", None), (7, "20723F", "X" * 40), (1200, "B", "short")],
        "r long, c string, d string",
    )
    got = [r[0] for r in df.select(rank_label(F.col("r"), F.col("c"), F.col("d"))).collect()]
    assert got == ["001. A - Unknown product", "007. 20723F - " + "X" * 35, "1200. B - short"]
