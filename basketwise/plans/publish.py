"""Publish the raw lines and every mart to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketwise.operators import cleaning as cl
from basketwise.plans.marts import dashboard_marts
from basketwise.sources.jdbc import publish_tables, read_jdbc

# Database table name of each published mart.
MART_TABLES = {
    "rfm_customers": "vw_dashboard1_rfm_customers",
    "rfm_segment_summary": "vw_dashboard1_rfm_segment_summary",
    "cohort_retention": "vw_dashboard2_cohort_retention",
    "retention_curve": "vw_dashboard2_retention_curve",
    "product_performance": "vw_dashboard3_product_performance",
    "monthly_revenue_returns": "vw_dashboard3_monthly_revenue_returns",
    "product_pairs": "vw_dashboard3_product_pairs",
    "product_pareto": "vw_dashboard3_product_pareto_top20",
    "product_return_risk": "vw_dashboard3_product_return_risk_top20",
    "kpi_summary": "vw_dashboard3_kpi_summary",
}


def publish_marts_to_database(raw: DataFrame, url: str, properties=None) -> DataFrame:
    """Replace the raw table and each mart table in the database; report rows read back."""
    raw = cl.conform_raw(raw)
    marts = dashboard_marts(cl.clean_lines(raw))
    tables = {"raw": raw, **{table: marts[view] for table, view in MART_TABLES.items()}}
    return publish_tables(tables, url, properties)


def load_raw_from_database(spark, url: str, table: str = "raw", properties=None) -> DataFrame:
    """Read the raw invoice-line table back in parallel slices of quantity."""
    return cl.conform_raw(read_jdbc(spark, url, table, "quantity", properties=properties))
