"""Approximate queries stay within their stated error against exact answers."""

import numpy as np
from pyspark.sql import functions as F

from basketwise import jobs


def _key(month):
    return month if month is not None else "NULL"


def test_monthly_active_estimates_within_five_percent(spark, sf001):
    est = {_key(r.invoice_month): r for r in jobs.approx_monthly_active_customers(spark, sf001).collect()}
    sales = jobs.sales(spark, sf001)
    exact = sales.groupBy("invoice_month").agg(
        F.countDistinct("customer_id").alias("c"), F.countDistinct("invoice").alias("i")
    ).collect()
    assert set(est) == {_key(r.invoice_month) for r in exact}
    for r in exact:
        e = est[_key(r.invoice_month)]
        assert abs(e.active_customers_estimate - r.c) <= 0.05 * r.c
        assert abs(e.invoices_estimate - r.i) <= 0.05 * r.i


def test_basket_value_quantiles_rank_error(spark, sf001):
    got = {_key(r.invoice_month): r for r in jobs.basket_value_quantiles(spark, sf001).collect()}
    baskets = (
        jobs.sales(spark, sf001)
        .groupBy("invoice", "invoice_month")
        .agg(F.sum("line_revenue").cast("double").alias("v"))
        .toPandas()
    )
    for month, group in baskets.groupby(baskets.invoice_month.astype(object).where(baskets.invoice_month.notna(), "NULL")):
        row = got[month]
        values = np.sort(group.v.to_numpy())
        n = len(values)
        assert row.baskets == n
        for q, v in ((0.5, row.p50_value), (0.9, row.p90_value), (0.99, row.p99_value)):
            below = np.sum(values < v)
            at_most = np.sum(values <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
