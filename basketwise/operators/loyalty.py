"""First purchases and the customers who come back soon after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.functions import to_double


def first_purchases(sales: DataFrame, days: int = 30) -> DataFrame:
    """(customer_id, invoice_date, returned, later_revenue) of each customer's first day.

    ``returned`` is 1 if they bought again within ``days`` days, and
    ``later_revenue`` what they spent then. Customers whose ``days`` days aren't
    over by the last day with a sale are left out.
    """
    # One row for each customer and day, so that a customer with very many lines is no burden.
    daily = checkpoint(sales.filter(F.col("invoice_date").isNotNull()).groupBy("customer_id", "invoice_date").agg(F.sum("line_revenue").alias("revenue")))
    latest = daily.agg(F.max("invoice_date").alias("latest"))
    since = F.datediff("invoice_date", "first_day")
    soon = since.between(1, days)
    return (
        daily.withColumn("first_day", F.min("invoice_date").over(Window.partitionBy("customer_id")))
        .groupBy("customer_id", "first_day")
        .agg(F.max(soon.cast("int")).alias("returned"), F.sum(F.when(soon, F.col("revenue"))).alias("later_revenue"))
        .crossJoin(F.broadcast(latest))
        .filter(F.datediff("latest", "first_day") >= days)
        .select("customer_id", F.col("first_day").alias("invoice_date"), "returned", "later_revenue")
    )


def first_purchase_loyalty(sales: DataFrame, days: int = 30) -> DataFrame:
    """Per product in first purchases: new customers, those who returned soon, and how many were to be expected.

    The expected number takes each customer's chance from all who first bought
    in the same month, so that a product of the Christmas season isn't praised
    for the season. ``lift`` is NULL where nobody was expected to return.
    """
    customers = checkpoint(first_purchases(sales, days).withColumn("month", F.trunc("invoice_date", "month")))
    shares = customers.groupBy("month").agg(F.avg("returned").alias("share"))
    bought = sales.filter(F.col("stock_code").isNotNull()).select("customer_id", "invoice_date", "stock_code").distinct()
    by_month = (
        bought.join(customers, ["customer_id", "invoice_date"])
        .groupBy("stock_code", "month")
        .agg(F.count("*").alias("new"), F.sum("returned").alias("returned"), F.sum("later_revenue").alias("later_revenue"))
    )
    totals = by_month.join(shares, "month").groupBy("stock_code").agg(
        F.sum("new").alias("new_customers"),
        F.sum("returned").alias("returned_customers"),
        F.coalesce(to_double(F.sum("later_revenue")), F.lit(0.0)).alias("later_revenue"),
        F.sum(F.col("new") * F.col("share")).alias("expected_returned"),
    )
    lift = F.when(F.col("expected_returned") > 0, F.col("returned_customers") / F.col("expected_returned"))
    return totals.withColumn("lift", lift)
