"""Data-quality checks over the raw and clean layers.

Each check is one aggregation; distinct counts are exact (never the
approximate form) and run as partial aggregates before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions import round2


def _count_flag(flag: str, alias: str):
    return F.coalesce(F.sum(F.col(flag)), F.lit(0)).cast("long").alias(alias)


def raw_row_count(raw: DataFrame) -> DataFrame:
    """total_raw_rows: every raw row, repeats and all-NULL rows included."""
    return raw.agg(F.count(F.lit(1)).alias("total_raw_rows"))


def row_status_profile(clean: DataFrame) -> DataFrame:
    """Row total plus the number of rows under each flag (flags overlap)."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_flag("is_valid_sales_row", "valid_sales_rows"),
        _count_flag("is_missing_customer", "missing_customer_rows"),
        _count_flag("is_cancelled_invoice", "cancelled_invoice_rows"),
        _count_flag("is_negative_quantity", "negative_quantity_rows"),
        _count_flag("is_zero_or_negative_price", "zero_or_negative_price_rows"),
    )


def date_range(clean: DataFrame) -> DataFrame:
    """First and last invoice day over all clean rows, valid or not."""
    return clean.agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def entity_counts(sales: DataFrame) -> DataFrame:
    """Exact distinct customers, invoices, products and countries among valid sales.

    Each column is counted on its own, from its distinct values. One aggregate
    over all four would copy every line once for each column.
    """
    columns = {
        "customer_id": "unique_customers",
        "invoice": "unique_invoices",
        "stock_code": "unique_products",
        "country": "unique_countries",
    }
    return reduce(DataFrame.crossJoin, [sales.agg(F.countDistinct(c).alias(name)) for c, name in columns.items()])


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Revenue (rounded from the exact sum) and distinct orders per country."""
    return (
        sales.groupBy("country")
        .agg(
            round2(F.sum("line_revenue")).alias("total_revenue"),
            F.countDistinct("invoice").alias("total_orders"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def quality_report(clean: DataFrame) -> DataFrame:
    """All checks of the clean layer, returned as one row."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_raw_rows"),
        _count_flag("is_valid_sales_row", "valid_sales_rows"),
        _count_flag("is_missing_customer", "missing_customer_rows"),
        _count_flag("is_cancelled_invoice", "cancelled_invoice_rows"),
        _count_flag("is_negative_quantity", "negative_quantity_rows"),
        _count_flag("is_zero_or_negative_price", "zero_or_negative_price_rows"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    ).crossJoin(entity_counts(clean.filter("is_valid_sales_row = 1")))
