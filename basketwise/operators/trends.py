"""Monthly trends, basket profiles and per-customer return summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions import half_up_ratio, pct_half_up, to_double
from basketwise.operators.cleaning import return_condition

def _zero_money():
    return F.lit(0).cast("decimal(38,4)")


def monthly_revenue_returns(clean: DataFrame, exact: bool = False) -> DataFrame:
    """Per invoice month (NULL month included): sales and returns in one pass.

    Lines are first summed per (month, invoice), then per month, so the two
    distinct-invoice counts need no row expansion.
    """
    valid = F.col("is_valid_sales_row") == 1
    ret = return_condition()
    per_invoice = clean.groupBy("invoice_month", "invoice").agg(
        F.sum(F.when(valid, F.col("line_revenue"))).alias("_sr"),
        F.count(F.when(valid, F.lit(1))).alias("_sl"),
        F.sum(F.when(ret, F.col("line_revenue"))).alias("_rv"),
        F.count(F.when(ret, F.lit(1))).alias("_rl"),
    )
    has_invoice = F.col("invoice").isNotNull()
    out = per_invoice.groupBy("invoice_month").agg(
        F.coalesce(F.sum("_sr"), _zero_money()).alias("sales_revenue"),
        F.count(F.when(has_invoice & (F.col("_sl") > 0), F.lit(1))).alias("sales_orders"),
        F.abs(F.coalesce(F.sum("_rv"), _zero_money())).alias("returned_value"),
        F.count(F.when(has_invoice & (F.col("_rl") > 0), F.lit(1))).alias("return_orders"),
    )
    money = (lambda c: F.col(c)) if exact else (lambda c: to_double(F.col(c)).alias(c))
    return out.select(
        "invoice_month",
        F.date_format("invoice_month", "yyyy-MM").alias("invoice_month_label"),
        money("sales_revenue"),
        "sales_orders",
        money("returned_value"),
        "return_orders",
    )


def month_over_month_growth(monthly_exact: DataFrame) -> DataFrame:
    """Each month's revenue next to the previous calendar month's, with growth in percent.

    The monthly table has one row per calendar month, so the self-join is tiny.
    """
    cur = monthly_exact.filter(F.col("invoice_month").isNotNull()).select(
        "invoice_month", "sales_revenue"
    )
    prev = cur.select(
        F.add_months(F.col("invoice_month"), 1).alias("invoice_month"),
        F.col("sales_revenue").alias("previous_month_revenue"),
    )
    joined = cur.join(prev, "invoice_month", "left")
    return joined.select(
        "invoice_month",
        to_double(F.col("sales_revenue")).alias("sales_revenue"),
        to_double(F.col("previous_month_revenue")).alias("previous_month_revenue"),
        pct_half_up(
            F.col("sales_revenue") - F.col("previous_month_revenue"), F.col("previous_month_revenue")
        ).alias("revenue_growth_pct"),
    )


def monthly_revenue_by_country(sales: DataFrame) -> DataFrame:
    """Valid-sales revenue, distinct orders and distinct customers per (month, country)."""
    return sales.groupBy("invoice_month", "country").agg(
        to_double(F.sum("line_revenue")).alias("sales_revenue"),
        F.countDistinct("invoice").alias("sales_orders"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def segment_monthly_revenue(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Valid-sales revenue, orders and customers per (RFM segment, month).

    Lines are summed to (customer, month, invoice) before the join to the
    one-row-per-customer segment table.
    """
    per_invoice = sales.groupBy("customer_id", "invoice_month", "invoice").agg(
        F.sum("line_revenue").alias("revenue")
    )
    tagged = per_invoice.join(segments.select("customer_id", "customer_segment"), "customer_id")
    return tagged.groupBy("customer_segment", "invoice_month").agg(
        to_double(F.sum("revenue")).alias("sales_revenue"),
        F.countDistinct("invoice").alias("sales_orders"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def _baskets(sales: DataFrame) -> DataFrame:
    """One row per basket (invoice, month): lines, distinct codes and value."""
    return sales.groupBy("invoice", "invoice_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("stock_code").alias("products"),
        F.sum("line_revenue").alias("value"),
    )


def basket_size_profile(sales: DataFrame) -> DataFrame:
    """Per month: baskets, mean lines, mean distinct products, mean value, largest basket."""
    b = _baskets(sales)
    n = F.count(F.lit(1))
    return b.groupBy("invoice_month").agg(
        n.alias("baskets"),
        F.avg("lines").alias("avg_lines"),
        F.avg("products").alias("avg_distinct_products"),
        (F.sum("value").cast("double") / n).alias("avg_basket_value"),
        F.max("lines").cast("long").alias("max_lines"),
    )


def basket_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact basket count and approximate p50, p90, p99 of basket value.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so no month's baskets are gathered in one place.
    """
    b = _baskets(sales).withColumn("value", F.col("value").cast("double"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        b.groupBy("invoice_month")
        .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
        .select(
            "invoice_month",
            "baskets",
            F.col("_q")[0].alias("p50_value"),
            F.col("_q")[1].alias("p90_value"),
            F.col("_q")[2].alias("p99_value"),
        )
    )


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog estimates of distinct customers and invoices."""
    return sales.groupBy("invoice_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate"),
        F.approx_count_distinct("invoice", rsd).cast("double").alias("invoices_estimate"),
    )


def customer_return_summary(clean: DataFrame) -> DataFrame:
    """Per customer: valid sales, returns and the return share of units.

    One conditional aggregation over the clean layer; a line is never both a
    valid sale and a return, and partial aggregation absorbs large customers.
    """
    valid = F.col("is_valid_sales_row") == 1
    ret = return_condition()
    qty = F.col("quantity").cast("long")
    per_invoice = (
        clean.filter(F.col("customer_id").isNotNull() & (valid | ret))
        .groupBy("customer_id", "invoice")
        .agg(
            F.sum(F.when(valid, qty)).alias("_sq"),
            F.sum(F.when(valid, F.col("line_revenue"))).alias("_sr"),
            F.count(F.when(valid, F.lit(1))).alias("_sl"),
            F.sum(F.when(ret, F.abs(qty))).alias("_rq"),
            F.sum(F.when(ret, F.col("line_revenue"))).alias("_rv"),
            F.count(F.when(ret, F.lit(1))).alias("_rl"),
        )
    )
    has_invoice = F.col("invoice").isNotNull()
    agg = per_invoice.groupBy("customer_id").agg(
        F.coalesce(F.sum("_sq"), F.lit(0).cast("long")).alias("sales_quantity"),
        F.coalesce(F.sum("_sr"), _zero_money()).alias("_sr"),
        F.count(F.when(has_invoice & (F.col("_sl") > 0), F.lit(1))).alias("sales_orders"),
        F.sum("_rl").alias("_ret_lines"),
        F.sum("_rq").alias("_rq"),
        F.sum("_rv").alias("_rv"),
        F.count(F.when(has_invoice & (F.col("_rl") > 0), F.lit(1))).alias("return_orders"),
    )
    has_ret = F.col("_ret_lines") > 0
    rq = F.when(has_ret, F.col("_rq")).otherwise(F.lit(0).cast("long"))
    rv = F.when(has_ret, F.abs(F.col("_rv"))).otherwise(_zero_money())
    return agg.select(
        "customer_id",
        "sales_quantity",
        to_double(F.col("_sr")).alias("sales_revenue"),
        "sales_orders",
        rq.alias("returned_quantity"),
        to_double(rv).alias("returned_value"),
        "return_orders",
        pct_half_up(rq, F.col("sales_quantity") + rq).alias("return_share_pct"),
    )


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each product's change in revenue from one month to the next, by what caused it.

    Months without sales in the calendar month before are left out. For products
    sold in both months, ``volume_effect`` is the change in units at the earlier
    month's average price and ``price_effect`` the rest; otherwise the whole
    change is the ``range_effect``. The three add up to the change exactly.
    """
    dated = sales.filter(F.col("invoice_month").isNotNull())
    sold = dated.groupBy("invoice_month", "stock_code").agg(
        F.sum("quantity").alias("q"), F.sum("line_revenue").cast("decimal(30,4)").alias("r")
    )
    none = F.lit(0)
    both = F.explode(
        F.array(
            F.struct("invoice_month", F.lit(True).alias("now"), "q", "r"),
            F.struct(F.add_months("invoice_month", 1).alias("invoice_month"), F.lit(False).alias("now"), "q", "r"),
        )
    )

    def part(column, now):
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), none)

    # A month stays if it and the one before have sales.
    months = sold.select("invoice_month").distinct()
    follows = F.broadcast(
        months.join(months.select(F.add_months("invoice_month", 1).alias("invoice_month")), "invoice_month", "left_semi")
    )
    changes = (
        sold.select("stock_code", both.alias("m"))
        .select("stock_code", "m.*")
        .join(follows, "invoice_month", "left_semi")
        .groupBy("invoice_month", "stock_code")
        .agg(part("q", False).alias("q0"), part("r", False).alias("r0"), part("q", True).alias("q1"), part("r", True).alias("r1"))
    )
    change = (F.col("r1") - F.col("r0")).cast("decimal(31,4)")
    in_both = (F.col("q0") > 0) & (F.col("q1") > 0)
    # Prices have four decimals, so a hundredth is a hundred units of the scaled revenue.
    scaled = (F.col("r0") * 10_000).cast("decimal(26,0)")
    hundredths = half_up_ratio((F.col("q1") - F.col("q0")).cast("decimal(12,0)") * scaled, F.col("q0").cast("decimal(18,0)") * 100)
    volume = F.when(in_both, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(31,4)")).otherwise(none)
    return changes.select(
        "invoice_month",
        "stock_code",
        to_double(change).alias("revenue_change"),
        to_double(volume).alias("volume_effect"),
        to_double(F.when(in_both, change - volume).otherwise(none)).alias("price_effect"),
        to_double(F.when(in_both, none).otherwise(change)).alias("range_effect"),
    )
