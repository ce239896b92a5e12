"""Jobs on ten made-up invoice lines, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from basketwise import jobs
from basketwise.schema import RAW_SCHEMA
from tests.compare import assert_same_rows

LINES = [
    ("1", "A", " MUG ", 4, "1/5/24 10:00", Decimal("2.5"), "c1", "X"),
    ("1", "B", "BAG", 1, "1/5/24 10:00", Decimal("5"), "c1", "X"),
    ("2", "A", "MUG BLUE", 2, "2/6/24 9:00", Decimal("2.5"), "c1", "X"),
    ("3", "A", "MUG", 6, "2/7/24 9:00", Decimal("2.5"), "c2", "Y"),
    ("C4", "A", "MUG", -3, "2/8/24 9:00", Decimal("2.5"), "c1", "X"),
    ("5", "B", "BAG", 1, "4/1/24 9:00", Decimal("5"), "c2", "Y"),
    ("5", "B", "BAG", 1, "4/1/24 9:00", Decimal("5"), "c2", "Y"),
    ("C6", "C", "PEN", -2, "4/2/24 9:00", Decimal("1"), "c3", "Y"),
    ("7", None, "THING", 1, "4/3/24 9:00", Decimal("20"), "c2", "Y"),
    ("8", "A", None, -1, "4/4/24 9:00", Decimal("0"), None, "Y"),
]
JAN, FEB, APR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)

RESULTS = {
    "raw_row_count": [(10,)],
    "date_range": [(dt.date(2024, 1, 5), dt.date(2024, 4, 4))],
    "product_return_share": [("A", "MUG BLUE", 12, 30.0, 3, 4, 7.5, 2, 25.0), ("B", "BAG", 3, 15.0, 2, 0, 0.0, 0, 0.0)],
    # Each sales description meets each return description of the code.
    "product_performance": [
        ("A", "MUG", 10, 25.0, 2, 3, 7.5, 1, 23.08),
        ("A", "MUG", 10, 25.0, 2, 1, 0.0, 1, 9.09),
        ("A", "MUG BLUE", 2, 5.0, 1, 3, 7.5, 1, 60.0),
        ("A", "MUG BLUE", 2, 5.0, 1, 1, 0.0, 1, 33.33),
        ("B", "BAG", 3, 15.0, 2, 0, 0.0, 0, 0.0),
        (None, "THING", 1, 20.0, 1, 0, 0.0, 0, 0.0),
    ],
    "revenue_ranking": [("A", 30.0, 1, 45.0, 30.0), ("B", 15.0, 2, 45.0, 45.0)],
    "product_labels": [("A", 1, "001. A - MUG BLUE"), ("B", 2, "002. B - BAG")],
    "product_pareto": [
        (1, "001. A - MUG BLUE", "A", "MUG BLUE", 30.0, 12, 3, 4, 2, 25.0, 66.67, 66.67),
        (2, "002. B - BAG", "B", "BAG", 15.0, 3, 2, 0, 0, 0.0, 33.33, 100.0),
    ],
    "product_return_risk": [],
    "products_to_share": [(2,)],
    "top_n_revenue_share": [(100.0,)],
    "kpi_summary": [(2, 45.0, 2, 21.05, 2, 100.0)],
    "cohort_retention": [
        (JAN, "2024-01", 1, 1, 1, 100.0),
        (JAN, "2024-01", 2, 1, 1, 100.0),
        (FEB, "2024-02", 1, 1, 1, 100.0),
        (FEB, "2024-02", 3, 1, 1, 100.0),
    ],
    "segment_share": [("Lost", 50.0, 30.77), ("Hibernating", 50.0, 69.23)],
    "segment_cohort_retention": [
        ("Lost", JAN, 1, 1, 1, 100.0),
        ("Lost", JAN, 2, 1, 1, 100.0),
        ("Hibernating", FEB, 1, 1, 1, 100.0),
        ("Hibernating", FEB, 3, 1, 1, 100.0),
    ],
    "segment_monthly_revenue": [("Lost", JAN, 15.0, 1, 1), ("Lost", FEB, 5.0, 1, 1), ("Hibernating", FEB, 15.0, 1, 1), ("Hibernating", APR, 30.0, 2, 1)],
    "cohort_revenue": [(JAN, 1, 15.0, 1, 15.0, 15.0), (JAN, 2, 5.0, 1, 5.0, 20.0), (FEB, 1, 15.0, 1, 15.0, 15.0), (FEB, 3, 30.0, 1, 30.0, 45.0)],
    "new_vs_returning_revenue": [(JAN, 1, 0, 15.0, 0.0), (FEB, 1, 1, 15.0, 5.0), (APR, 0, 1, 0.0, 30.0)],
    # March has no sales, so April is compared with nothing.
    "month_over_month_growth": [(JAN, 15.0, None, None), (FEB, 20.0, 15.0, 33.33), (APR, 30.0, None, None)],
    "monthly_revenue_by_country": [(JAN, "X", 15.0, 1, 1), (FEB, "X", 5.0, 1, 1), (FEB, "Y", 15.0, 1, 1), (APR, "Y", 30.0, 2, 1)],
    "basket_size_profile": [(JAN, 1, 2.0, 2.0, 15.0, 2), (FEB, 2, 1.0, 1.0, 10.0, 1), (APR, 2, 1.5, 0.5, 15.0, 2)],
    "description_conflicts": [("A", "MUG", 3, dt.date(2024, 1, 5), dt.date(2024, 2, 8)), ("A", "MUG BLUE", 1, dt.date(2024, 2, 6), dt.date(2024, 2, 6))],
    "customer_return_summary": [("c1", 7, 20.0, 2, 3, 7.5, 1, 30.0), ("c2", 9, 45.0, 3, 0, 0.0, 0, 0.0), ("c3", 0, 0.0, 0, 2, 2.0, 1, 100.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shop")
    spark.createDataFrame(LINES, RAW_SCHEMA).write.parquet(str(path / "invoice_lines.parquet"))
    return str(path)


@pytest.mark.parametrize("name", RESULTS)
def test_result(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder).collect(), RESULTS[name], label=name)


def test_return_lines(spark, folder):
    assert sorted(r.invoice for r in jobs.return_lines(spark, folder).collect()) == ["8", "C4", "C6"]


def test_pair_rules(spark, tmp_path):
    line = lambda invoice, code: (str(invoice), code, "THING", 1, "1/5/24 10:00", Decimal("1"), "c1", "X")
    rows = [line(i, "P") for i in range(16)] + [line(i, "Q") for i in range(10)] + [line(i, "R") for i in range(9)] + [line(99, None)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    got = jobs.pair_association_rules(spark, str(tmp_path)).collect()
    assert_same_rows(got, [("P", "Q", 10, 16, 10, 16, 0.625, 0.625, 1.0), ("Q", "P", 10, 10, 16, 16, 0.625, 1.0, 1.0)])


def test_reconcile_load(spark, tmp_path):
    header = b"Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    lines = [header, b"1,A,MUG,2,1/5/24 10:00,2.5,7,X", b"2,A,MUG,12x,1/5/24 10:00,2.5,7,X", b"\r", b"3,A,MUG,1,1/5/24 10:00,2.5,7,X", b""]
    records = [("a.csv", i, bytearray(line)) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(records, "file_name string, line_no int, line binary").write.parquet(str(tmp_path / "csv_records.parquet"))
    assert_same_rows(jobs.reconcile_load(spark, str(tmp_path)).collect(), [(3, 2, 1, False)])
