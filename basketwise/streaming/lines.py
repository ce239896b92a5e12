"""Streams of raw invoice lines: monthly sales and returns, new customers per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketwise.operators.cleaning import clean_lines, return_condition
from basketwise.streaming.ledger import BATCH, latest_per_key, read_ledger, run_available, write_batch

INVOICES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_month", T.DateType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("sales_sum", T.DecimalType(38, 4)),
        T.StructField("returns_sum", T.DecimalType(38, 4)),
        T.StructField("has_sale", T.BooleanType()),
        T.StructField("has_return", T.BooleanType()),
    ]
)
MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("invoice_month", T.DateType()),
        T.StructField("invoice_month_label", T.StringType()),
        T.StructField("sales_revenue", T.DoubleType()),
        T.StructField("sales_orders", T.LongType()),
        T.StructField("returned_value", T.DoubleType()),
        T.StructField("return_orders", T.LongType()),
    ]
)
FIRST_DAY_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("first_day", T.DateType())]
)


def _invoice_sums(clean: DataFrame) -> DataFrame:
    """Sales and returns of each invoice in each month."""
    valid, returned = F.col("is_valid_sales_row") == 1, return_condition()
    return clean.groupBy("invoice_month", "invoice").agg(
        F.sum(F.when(valid, F.col("line_revenue"))).cast("decimal(38,4)").alias("sales_sum"),
        F.sum(F.when(returned, F.col("line_revenue"))).cast("decimal(38,4)").alias("returns_sum"),
        F.coalesce(F.bool_or(valid), F.lit(False)).alias("has_sale"),
        F.coalesce(F.bool_or(returned), F.lit(False)).alias("has_return"),
    )


def _months(invoices: DataFrame) -> DataFrame:
    """Monthly sales and returns; an invoice that arrived in several batches counts once."""

    def orders(flag: str):
        return F.countDistinct(F.when(F.col(flag), F.col("invoice")))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0).cast("decimal(38,4)"))

    return invoices.groupBy("invoice_month").agg(
        F.date_format("invoice_month", "yyyy-MM").alias("invoice_month_label"),
        total("sales_sum").cast("double").alias("sales_revenue"),
        orders("has_sale").alias("sales_orders"),
        F.abs(total("returns_sum")).cast("double").alias("returned_value"),
        orders("has_return").alias("return_orders"),
    )


def run_monthly_revenue_returns(raw_stream: DataFrame, state_dir: str) -> None:
    """Add each batch's invoices to a ledger and publish the months they belong to.

    A month is published complete, from all its invoices so far, so the months
    ledger can be read after any batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = f"{state_dir}/invoices"
        write_batch(_invoice_sums(clean_lines(batch)), ledger, batch_id)
        seen = read_ledger(batch.sparkSession, ledger, INVOICES_SCHEMA).filter(F.col(BATCH) <= batch_id)
        # At most one row for each calendar month.
        changed = F.broadcast(seen.filter(F.col(BATCH) == batch_id).select("invoice_month").distinct())
        a, b = seen.alias("a"), changed.alias("b")
        of_changed = a.join(b, F.col("a.invoice_month").eqNullSafe(F.col("b.invoice_month")), "left_semi")
        write_batch(_months(of_changed), f"{state_dir}/months", batch_id)

    run_available(raw_stream, f"{state_dir}/checkpoint", handle, output_mode="append")


def monthly_revenue_returns_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each month as last published."""
    return latest_per_key(read_ledger(spark, f"{state_dir}/months", MONTHS_SCHEMA), ["invoice_month"])


def run_new_customers(raw_stream: DataFrame, state_dir: str) -> None:
    """Stateful first-purchase day per customer (valid, dated sales)."""
    clean = clean_lines(raw_stream)
    firsts = (
        clean.filter((F.col("is_valid_sales_row") == 1) & F.col("invoice_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_date").alias("first_day"))
    )
    run_available(firsts, f"{state_dir}/checkpoint", lambda df, bid: write_batch(df, f"{state_dir}/firsts", bid))


def new_customers_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """New customers per first-purchase day; a late, earlier line moves the customer."""
    firsts = read_ledger(spark, f"{state_dir}/firsts", FIRST_DAY_SCHEMA)
    per_customer = firsts.groupBy("customer_id").agg(F.min("first_day").alias("invoice_date"))
    return per_customer.groupBy("invoice_date").agg(F.count(F.lit(1)).alias("new_customers"))
