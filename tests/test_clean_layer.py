import datetime as dt
from decimal import Decimal


from basketwise.operators import cleaning as cl
from basketwise.operators import quality as qa
from basketwise.schema import CLEAN_COLUMNS, RAW_SCHEMA
from tests.edge_rows import edge_frame


def test_clean_columns_and_flags(spark):
    clean = cl.clean_lines(edge_frame(spark))
    assert tuple(clean.columns) == CLEAN_COLUMNS
    rows = clean.collect()
    flags = [
        (r.is_cancelled_invoice, r.is_negative_quantity, r.is_zero_or_negative_price,
         r.is_missing_customer, r.is_valid_sales_row)
        for r in rows
    ]
    assert flags == [
        (0, 0, 0, 0, 1), (1, 1, 0, 0, 0), (1, 0, 0, 0, 0), (0, 1, 1, 1, 0), (0, 0, 0, 0, 1),
        (0, 0, 0, 1, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 1),
    ]
    assert rows[0].description == "MUG" and rows[0].customer_id == "7"
    assert rows[4].description is None
    assert rows[4].invoice_datetime == dt.datetime(1995, 1, 2, 8, 5)
    assert rows[0].invoice_month == dt.date(2010, 12, 1)
    assert rows[4].line_revenue == Decimal("0.0010")
    assert rows[7].line_revenue is None


def test_row_status_profile(spark):
    prof = qa.row_status_profile(cl.clean_lines(edge_frame(spark))).first()
    assert tuple(prof) == (10, 4, 2, 2, 2, 1)


def test_revenue_by_country_rounds_exact_sum(spark):
    sales = cl.valid_sales(cl.clean_lines(edge_frame(spark)))
    row = qa.revenue_by_country(sales).first()
    assert row.total_revenue == 13.0 and row.total_orders == 4


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "invoice_date_text string")
    return [r.invoice_datetime for r in cl.parse_invoice_time(df).collect()]


def test_two_digit_year_pivot_and_bad_dates(spark):
    got = _parse(
        spark,
        ["1/1/69 0:00", "1/1/70 0:00", "2/30/11 8:00", "13/1/24 1:00", "1/1/24 24:00",
         "1/1/24 1:60", "1/17/2024 11:45", " 1/1/24 1:00", "1/1/24 1:5", None, "not recorded"],
    )
    assert got[0] == dt.datetime(2069, 1, 1)
    assert got[1] == dt.datetime(1970, 1, 1)
    assert got[2:6] == [None] * 4
    assert got[6] == dt.datetime(2024, 1, 17, 11, 45)
    assert got[7:] == [None] * 4


def test_unparseable_reasons(spark):
    rows = [("1", "A", "x", 1, t, Decimal("1"), "7", "X") for t in ["2/30/24 8:00", "soon", "1/2/24 3:04", None]]
    out = cl.unparseable_date_rows(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted(r.reason for r in out) == ["format", "out_of_range"]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    rows = [("1", "A", " a\tb ", 1, None, Decimal("1"), "\t7 ", "X")]
    out = cl.normalize_text(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert out.description == "a\tb" and out.customer_id == "\t7"


def test_normalize_is_idempotent(spark):
    df = edge_frame(spark)
    once = cl.normalize_text(df)
    assert once.exceptAll(cl.normalize_text(once)).count() == 0


def test_duplicate_report_counts_null_rows(spark):
    rows = [(None,) * 8, (None,) * 8, ("1", "A", "x", 1, None, Decimal("1"), "7", "X")]
    out = cl.duplicate_line_report(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(out) == 1 and out[0].copies == 2


def test_entity_counts_empty_is_zero(spark):
    empty = cl.valid_sales(cl.clean_lines(spark.createDataFrame([], RAW_SCHEMA)))
    assert tuple(qa.entity_counts(empty).first()) == (0, 0, 0, 0)


def test_strict_parsing_fails_on_unreadable_text(spark):
    import pytest

    ok = spark.createDataFrame([("1/2/24 3:04",), (None,)], "invoice_date_text string")
    assert cl.parse_invoice_time(ok, on_error="fail").count() == 2
    bad = spark.createDataFrame([("2/30/11 8:00",)], "invoice_date_text string")
    with pytest.raises(Exception):
        cl.parse_invoice_time(bad, on_error="fail").collect()


def test_conform_raw_by_header_names(spark):
    from basketwise.schema import CSV_HEADER_TO_RAW

    df = spark.createDataFrame(
        [("7", "A", "x", "2", "1/2/24 3:04", "1.5", "9", "X", "web")],
        "`Customer ID` string, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "Price string, Invoice string, Country string, Channel string",
    )
    row = cl.conform_raw(df, column_map=CSV_HEADER_TO_RAW).first()
    assert tuple(row) == ("9", "A", "x", 2, "1/2/24 3:04", Decimal("1.5000"), "7", "X")


def test_invoice_time_ends_with_its_minute(spark):
    assert _parse(spark, ["1/2/24 8:00\n"])[0] is None
