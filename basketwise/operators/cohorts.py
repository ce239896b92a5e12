"""Acquisition cohorts and retention.

Everything starts from the distinct (customer, month) pairs of valid sales,
which is at most one row per customer and calendar month however many lines
a customer has, so per-customer windows stay small even for the largest
customer. Revenue is aggregated to (customer, month) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions import mean_of_hundredths, pct_half_up, to_double


def _month_number(purchase, cohort):
    return (
        (F.year(purchase) - F.year(cohort)) * 12 + (F.month(purchase) - F.month(cohort)) + 1
    ).cast("int")


def customer_active_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, invoice_month) of valid sales; undated sales give NULL month."""
    return sales.select("customer_id", "invoice_month").distinct()


def customer_cohorts(active: DataFrame) -> DataFrame:
    """Each customer's cohort: the first month with a valid purchase (NULL if all undated)."""
    return active.groupBy("customer_id").agg(F.min("invoice_month").alias("cohort_month"))


def cohort_activity(active: DataFrame) -> DataFrame:
    """Active months tagged with the cohort month and month number (acquisition = 1).

    The cohort is a minimum over the customer's own active months, a window
    over at most one row per calendar month, so no join is needed.
    """
    cohort = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    return active.select(
        "customer_id",
        cohort.alias("cohort_month"),
        F.col("invoice_month").alias("purchase_month"),
    ).withColumn("cohort_month_number", _month_number(F.col("purchase_month"), F.col("cohort_month")))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Customers per cohort month, NULL cohort included."""
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))


def _retention_cells(activity: DataFrame, keys) -> DataFrame:
    # (customer, purchase_month) is unique in the activity table and the month
    # number is a function of the purchase month, so counting rows counts
    # distinct customers.
    return activity.groupBy(*keys, "cohort_month", "cohort_month_number").agg(
        F.count(F.lit(1)).alias("retained_customers")
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Share of each monthly cohort active in each month number (2 places).

    Every customer is active in their cohort month, so a cohort's size is
    its month-number-1 cell; no second pass over the activity is needed.
    The size table has one row per calendar month and is broadcast.
    """
    cells = _retention_cells(activity.filter(F.col("cohort_month").isNotNull()), [])
    sizes = cells.filter(F.col("cohort_month_number") == 1).select(
        "cohort_month", F.col("retained_customers").alias("cohort_customers")
    )
    return cells.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month_label"),
        "cohort_month_number",
        "cohort_customers",
        "retained_customers",
        pct_half_up(F.col("retained_customers"), F.col("cohort_customers")).alias(
            "retention_rate_pct"
        ),
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded rates per month number, rounded again.

    Rates are carried as whole hundredths so the mean and its rounding are exact.
    """
    hundredths = F.round(F.col("retention_rate_pct") * 100).cast("long")
    return retention.groupBy("cohort_month_number").agg(
        mean_of_hundredths(F.sum(hundredths), F.count(hundredths)).alias("avg_retention_rate_pct"),
        F.sum("retained_customers").alias("total_retained_customers"),
        F.sum("cohort_customers").alias("total_cohort_customers"),
    )


def segment_cohort_retention(activity: DataFrame, segments: DataFrame) -> DataFrame:
    """Cohort retention split by each customer's RFM segment.

    ``segments`` has one row per customer (customer_id, customer_segment); it
    is joined to the activity table, which has at most one row per customer
    and month, on customer_id.
    """
    tagged = activity.filter(
        F.col("cohort_month").isNotNull()
    ).join(segments.select("customer_id", "customer_segment"), "customer_id")
    cells = _retention_cells(
        tagged.filter(F.col("cohort_month_number").isNotNull()), ["customer_segment"]
    )
    sizes = cells.filter(F.col("cohort_month_number") == 1).select(
        "customer_segment", "cohort_month", F.col("retained_customers").alias("cohort_customers")
    )
    return cells.join(sizes, ["customer_segment", "cohort_month"]).select(
        "customer_segment",
        "cohort_month",
        "cohort_month_number",
        "cohort_customers",
        "retained_customers",
        pct_half_up(F.col("retained_customers"), F.col("cohort_customers")).alias(
            "retention_rate_pct"
        ),
    )


def customer_month_revenue(sales: DataFrame) -> DataFrame:
    """Valid-sales revenue per (customer, month): the pre-aggregate joins build on."""
    return sales.groupBy("customer_id", "invoice_month").agg(
        F.sum("line_revenue").alias("revenue")
    )


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per cohort and month number, per cohort customer and cumulatively.

    Lines are first summed per (customer, month); the cohort is the minimum
    dated month of the same customer, a window over that small table. The
    cumulative figure is a window per cohort over its month numbers.
    """
    cm = customer_month_revenue(sales)
    cohort = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("cohort_month", cohort).filter(F.col("cohort_month").isNotNull())
    sizes = (
        tagged.select("customer_id", "cohort_month")
        .distinct()
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_customers"))
    )
    cells = (
        tagged.filter(F.col("invoice_month").isNotNull())
        .withColumn("cohort_month_number", _month_number(F.col("invoice_month"), F.col("cohort_month")))
        .groupBy("cohort_month", "cohort_month_number")
        .agg(F.sum("revenue").alias("revenue"))
    )
    running = Window.partitionBy("cohort_month").orderBy("cohort_month_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = cells.join(F.broadcast(sizes), "cohort_month")
    return joined.select(
        "cohort_month",
        "cohort_month_number",
        to_double(F.col("revenue")).alias("revenue"),
        "cohort_customers",
        (F.col("revenue").cast("double") / F.col("cohort_customers")).alias("revenue_per_customer"),
        (F.sum("revenue").over(running).cast("double") / F.col("cohort_customers")).alias(
            "cumulative_revenue_per_customer"
        ),
    )


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    """Per month: customers and revenue of first-month buyers versus returning buyers."""
    cm = customer_month_revenue(sales)
    cohort = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("cohort_month", cohort).filter(F.col("invoice_month").isNotNull())
    is_new = F.col("cohort_month") == F.col("invoice_month")
    is_ret = F.col("cohort_month") < F.col("invoice_month")
    zero = F.lit(0).cast("decimal(38,4)")
    return tagged.groupBy("invoice_month").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(is_ret, F.lit(1))).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast("double").alias(
            "new_customer_revenue"
        ),
        F.coalesce(F.sum(F.when(is_ret, F.col("revenue"))), zero).cast("double").alias(
            "returning_customer_revenue"
        ),
    )



def second_purchase_curve(sales: DataFrame) -> DataFrame:
    """Share of each cohort that has bought again within so many days of the first purchase day.

    Customers without a second purchase day count as at risk for as long as they
    could be observed, up to the latest sale of all (the Kaplan-Meier estimate).
    A day is a row if someone in the cohort waited that long.
    """
    days = sales.filter(F.col("invoice_date").isNotNull()).select("customer_id", "invoice_date").distinct()
    # At most one row a customer and calendar day.
    per_customer = Window.partitionBy("customer_id").orderBy("invoice_date")
    first = days.select(
        F.col("invoice_date").alias("first_day"),
        F.lead("invoice_date").over(per_customer).alias("second_day"),
        F.row_number().over(per_customer).alias("n"),
    ).filter("n = 1")
    latest = sales.agg(F.max("invoice_date").alias("latest"))
    waits = first.crossJoin(F.broadcast(latest)).select(
        F.trunc("first_day", "month").alias("cohort_month"),
        F.datediff(F.coalesce("second_day", "latest"), "first_day").alias("days_since_first"),
        F.col("second_day").isNotNull().cast("long").alias("bought"),
    )
    per_day = waits.groupBy("cohort_month", "days_since_first").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("bought").alias("second_buyers")
    )
    by_day = Window.partitionBy("cohort_month").orderBy("days_since_first")
    at_risk = F.sum("customers").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = per_day.withColumn("customers_at_risk", at_risk).filter(F.col("second_buyers") > 0)
    still_waiting = F.product(1 - F.col("second_buyers") / F.col("customers_at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(
        "cohort_month",
        "days_since_first",
        "customers_at_risk",
        "second_buyers",
        (1 - still_waiting).alias("repurchased_share"),
    )
