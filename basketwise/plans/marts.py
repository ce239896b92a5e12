"""The dashboard marts, built from one clean layer, and their SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketwise.config import checkpoint
from basketwise.operators import baskets as bk
from basketwise.operators import cleaning as cl
from basketwise.operators import cohorts as co
from basketwise.operators import products as pr
from basketwise.operators import rfm
from basketwise.operators import trends as tr
from basketwise.sources.sinks import Export


def dashboard_marts(clean: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard mart, keyed by its view name ; building some of them runs jobs.

    What several marts are made from is stored, so that it's computed once.
    """
    sales = cl.valid_sales(clean)
    customers_exact = checkpoint(rfm.rfm_customers(sales, exact=True))
    customers = customers_exact.withColumn("monetary", customers_exact["monetary"].cast("double"))
    summary = rfm.rfm_segment_summary(customers_exact)
    retention = checkpoint(co.cohort_retention(co.cohort_activity(co.customer_active_months(sales))))
    share = checkpoint(pr.product_return_share(clean, exact=True))
    risk = pr.product_return_risk(share)
    return {
        "vw_dashboard1_rfm_customers": customers,
        "vw_dashboard1_rfm_segment_summary": summary,
        "vw_dashboard2_cohort_retention": retention,
        "vw_dashboard2_retention_curve": co.retention_curve(retention),
        "vw_dashboard3_product_performance": pr.product_performance(clean),
        "vw_dashboard3_monthly_revenue_returns": tr.monthly_revenue_returns(clean),
        "vw_dashboard3_product_pairs": bk.product_pairs(bk.pair_counts(bk.items_of_top_pairs(bk.basket_items(sales)))),
        "vw_dashboard3_product_pareto_top20": pr.product_pareto(share),
        "vw_dashboard3_product_return_risk_top20": risk,
        "vw_dashboard3_product_return_risk_top20_corrected": risk,
        "vw_dashboard3_kpi_summary": pr.kpi_summary(clean, share_exact=share),
    }


# The order of the rows in exported files; files of other marts are in no order.
EXPORT_ORDER = {
    "vw_dashboard1_rfm_segment_summary": ["customer_segment"],
    "vw_dashboard2_cohort_retention": ["cohort_month", "cohort_month_number"],
    "vw_dashboard2_retention_curve": ["cohort_month_number"],
    "vw_dashboard3_monthly_revenue_returns": ["invoice_month"],
    "vw_dashboard3_product_pareto_top20": ["pareto_rank"],
    "vw_dashboard3_product_return_risk_top20": ["return_risk_rank"],
    "vw_dashboard3_product_return_risk_top20_corrected": ["return_risk_rank"],
}


def exports_of(marts: dict[str, DataFrame]) -> list[Export]:
    return [Export(name, df, EXPORT_ORDER.get(name, ())) for name, df in marts.items()]


def register_views(tables: dict[str, DataFrame]) -> None:
    """Name the tables for SQL; registering again replaces the views."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
