import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketwise.operators import cleaning as cl
from basketwise.operators import cohorts as co
from basketwise.schema import RAW_SCHEMA


def _sales(spark, rows):
    return cl.valid_sales(cl.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))


def test_gap_month_numbers(spark):
    rows = [
        ("1", "A", "A", 1, "12/3/10 10:00", Decimal("1"), "7", "X"),
        ("2", "A", "A", 1, "2/3/11 10:00", Decimal("1"), "7", "X"),
    ]
    act = co.cohort_activity(co.customer_active_months(_sales(spark, rows)))
    assert sorted(r.cohort_month_number for r in act.collect()) == [1, 3]
    ret = co.cohort_retention(act).collect()
    assert {r.cohort_month_number: r.retention_rate_pct for r in ret} == {1: 100.0, 3: 100.0}
    assert ret[0].cohort_month == dt.date(2010, 12, 1)


def test_curve_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(2, 50.28, 1, 1), (2, 11.75, 1, 1)],
        "cohort_month_number int, retention_rate_pct double, retained_customers long, cohort_customers long",
    )
    assert co.retention_curve(df).first().avg_retention_rate_pct == 31.02


def test_undated_sales_form_null_month_number(spark):
    rows = [
        ("1", "A", "A", 1, "12/3/10 10:00", Decimal("1"), "7", "X"),
        ("2", "A", "A", 1, None, Decimal("1"), "7", "X"),
        ("3", "A", "A", 1, None, Decimal("1"), "8", "X"),
    ]
    act = co.cohort_activity(co.customer_active_months(_sales(spark, rows)))
    ret = co.cohort_retention(act)
    assert ret.filter(F.col("cohort_month_number").isNull()).count() == 1
    sizes = co.cohort_sizes(co.customer_cohorts(co.customer_active_months(_sales(spark, rows))))
    assert sizes.filter(F.col("cohort_month").isNull()).first().cohort_customers == 1
