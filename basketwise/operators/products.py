"""Product revenue, returns, concentration and return risk.

Sales and returns of a product come from one conditional aggregation over
the clean layer (a line is never both a valid sale and a return), so the
per-product table costs one scan and one shuffle on stock_code. Top-n marts
take their n rows with a distributed top-k before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.functions import pct_half_up, rank_label, round2, to_double
from basketwise.operators.cleaning import return_condition
from basketwise.operators.ranking import with_running_sum

def _zero_money():
    return F.lit(0).cast("decimal(38,4)")


def _abs_quantity():
    return F.abs(F.col("quantity").cast("long"))


def greatest_description(lines: DataFrame) -> DataFrame:
    """(stock_code, product_description): the greatest non-NULL description per code.

    Spark cannot hash-aggregate a string maximum (it would sort every line),
    so the lines are first reduced to distinct (code, description) pairs by a
    hash aggregation; the maximum is then taken over those few pairs, with
    partial aggregation before the shuffle on the code.
    """
    pairs = (
        lines.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Referring to the count keeps the optimiser from folding the pair
    # aggregation into the maximum.
    return pairs.groupBy("stock_code").agg(
        F.max(F.when(F.col("_n") > 0, F.col("description"))).alias("product_description")
    )


def product_sales(sales: DataFrame, exact: bool = False) -> DataFrame:
    """Per non-NULL stock_code: greatest description, units, revenue, distinct orders."""
    numbers = (
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("sales_quantity"),
            F.sum("line_revenue").alias("sales_revenue"),
            F.countDistinct("invoice").alias("sales_orders"),
        )
    )
    out = numbers.join(greatest_description(sales), "stock_code", "left").select(
        "stock_code", "product_description", "sales_quantity", "sales_revenue", "sales_orders"
    )
    return out if exact else out.withColumn("sales_revenue", to_double(F.col("sales_revenue")))


def product_returns(returns: DataFrame, exact: bool = False) -> DataFrame:
    """Per non-NULL stock_code: units returned, net returned value, return orders."""
    out = (
        returns.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.sum(_abs_quantity()).alias("returned_quantity"),
            F.abs(F.sum("line_revenue")).alias("returned_value"),
            F.countDistinct("invoice").alias("return_orders"),
        )
    )
    return out if exact else out.withColumn("returned_value", to_double(F.col("returned_value")))


def product_return_share(clean: DataFrame, exact: bool = False) -> DataFrame:
    """One row per validly sold product with its sales, returns and return share.

    One pass: valid sales and return lines of non-NULL codes are aggregated
    together with conditional sums, then codes without a valid sale drop out.
    """
    valid = F.col("is_valid_sales_row") == 1
    ret = return_condition()
    # Two levels instead of two conditional distinct counts: first per
    # (code, invoice), then per code, where an invoice counts as an order of
    # the kind it holds lines of. This avoids Spark's Expand, which would copy
    # every line once per distinct aggregate.
    per_invoice = (
        clean.filter(F.col("stock_code").isNotNull() & (valid | ret))
        .groupBy("stock_code", "invoice")
        .agg(
            F.sum(F.when(valid, F.col("quantity").cast("long"))).alias("_sq"),
            F.sum(F.when(valid, F.col("line_revenue"))).alias("_sr"),
            F.count(F.when(valid, F.lit(1))).alias("_sl"),
            F.sum(F.when(ret, _abs_quantity())).alias("_rq"),
            F.sum(F.when(ret, F.col("line_revenue"))).alias("_rv"),
            F.count(F.when(ret, F.lit(1))).alias("_rl"),
        )
    )
    has_invoice = F.col("invoice").isNotNull()
    agg = (
        per_invoice.groupBy("stock_code")
        .agg(
            F.sum("_sq").alias("sales_quantity"),
            F.sum("_sr").alias("sales_revenue"),
            F.count(F.when(has_invoice & (F.col("_sl") > 0), F.lit(1))).alias("sales_orders"),
            F.sum("_sl").alias("_sale_lines"),
            F.sum("_rq").alias("_rq"),
            F.sum("_rv").alias("_rv"),
            F.count(F.when(has_invoice & (F.col("_rl") > 0), F.lit(1))).alias("return_orders"),
        )
        .filter(F.col("_sale_lines") > 0)
        .join(greatest_description(clean.filter(valid)), "stock_code", "left")
    )
    rq = F.coalesce(F.col("_rq"), F.lit(0).cast("long"))
    rv = F.coalesce(F.abs(F.col("_rv")), _zero_money())
    out = agg.select(
        "stock_code",
        "product_description",
        "sales_quantity",
        "sales_revenue",
        "sales_orders",
        rq.alias("returned_quantity"),
        rv.alias("returned_value"),
        "return_orders",
        pct_half_up(rq, F.col("sales_quantity") + rq).alias("return_share_pct"),
    )
    if exact:
        return out
    return out.withColumn("sales_revenue", to_double(F.col("sales_revenue"))).withColumn(
        "returned_value", to_double(F.col("returned_value"))
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Sales groups by (code, description) joined to return groups on code alone.

    A code with a sales and b return descriptions yields a x max(b, 1) rows;
    that multiplication is what the dashboard mart shows. Both sides are
    aggregated before the join, so it joins small per-product tables.
    """
    sales = (
        clean.filter(F.col("is_valid_sales_row") == 1)
        .groupBy("stock_code", "description")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("sales_quantity"),
            F.sum("line_revenue").alias("sales_revenue"),
            F.countDistinct("invoice").alias("sales_orders"),
        )
    )
    returns = (
        clean.filter(return_condition() & F.col("stock_code").isNotNull())
        .groupBy(F.col("stock_code").alias("r_code"), F.col("description").alias("r_desc"))
        .agg(
            F.sum(_abs_quantity()).alias("r_qty"),
            F.abs(F.sum("line_revenue")).alias("r_val"),
            F.countDistinct("invoice").alias("r_orders"),
        )
    )
    joined = sales.join(returns, sales["stock_code"] == returns["r_code"], "left")
    rq = F.coalesce(F.col("r_qty"), F.lit(0).cast("long"))
    return joined.select(
        "stock_code",
        "description",
        "sales_quantity",
        to_double(F.col("sales_revenue")).alias("sales_revenue"),
        "sales_orders",
        rq.alias("returned_quantity"),
        to_double(F.coalesce(F.col("r_val"), _zero_money())).alias("returned_value"),
        F.coalesce(F.col("r_orders"), F.lit(0).cast("long")).alias("return_orders"),
        pct_half_up(rq, F.col("sales_quantity") + rq).alias("return_share_pct"),
    )


def revenue_order():
    """Revenue descending, then stock_code ascending (binary): a total order."""
    return [F.col("sales_revenue").desc(), F.col("stock_code").asc()]


def revenue_ranking(share: DataFrame, exact: bool = False, keep=(), stored: bool = False) -> DataFrame:
    """Rank products with revenue > 0; add running and grand revenue totals.

    ``share`` must carry exact revenue. The ranking is distributed (range
    partitions plus per-partition offsets); the input is checkpointed first so
    the sampled range bounds are stable, unless ``stored`` says it is already
    read from storage.
    """
    base = share.filter(F.col("sales_revenue") > 0).select("stock_code", "sales_revenue", *keep)
    if not stored:
        base = checkpoint(base)
    ranked = with_running_sum(
        base,
        revenue_order(),
        "sales_revenue",
        "cumulative_revenue",
        position_col="_pos",
        total_col="total_revenue_all_products",
    )
    money = (lambda c: F.col(c)) if exact else (lambda c: to_double(F.col(c)).alias(c))
    return ranked.select(
        "stock_code",
        money("sales_revenue"),
        (F.col("_pos") + 1).cast("long").alias("revenue_rank"),
        money("total_revenue_all_products"),
        money("cumulative_revenue"),
        *keep,
    )


def product_labels(share: DataFrame) -> DataFrame:
    """'rank. code - description' labels for every revenue-ranked product."""
    ranked = revenue_ranking(share, exact=True, keep=("product_description",))
    return ranked.select(
        "stock_code",
        "revenue_rank",
        rank_label(F.col("revenue_rank"), F.col("stock_code"), F.col("product_description")).alias(
            "product_label"
        ),
    )


def _top_n(df: DataFrame, order, n: int, rank_col: str) -> DataFrame:
    """First n rows of a total order with their 1-based position.

    ``orderBy().limit(n)`` plans as a distributed top-k (each task keeps n
    rows), so the window afterwards runs on n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def product_pareto(share: DataFrame, n: int = 20) -> DataFrame:
    """Top n products by revenue with revenue share and cumulative share of all products.

    The per-product table is stored first: both the total and the top n read it.
    """
    positive = checkpoint(share.filter(F.col("sales_revenue") > 0))
    total = positive.agg(F.sum("sales_revenue").alias("_total"))
    top = _top_n(positive, revenue_order(), n, "pareto_rank")
    running = Window.orderBy("pareto_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = top.withColumn("_cum", F.sum("sales_revenue").over(running)).crossJoin(F.broadcast(total))
    return top.select(
        "pareto_rank",
        rank_label(F.col("pareto_rank"), F.col("stock_code"), F.col("product_description")).alias(
            "product_label"
        ),
        "stock_code",
        "product_description",
        to_double(F.col("sales_revenue")).alias("sales_revenue"),
        "sales_quantity",
        "sales_orders",
        "returned_quantity",
        "return_orders",
        "return_share_pct",
        pct_half_up(F.col("sales_revenue"), F.col("_total")).alias("revenue_share_pct"),
        pct_half_up(F.col("_cum"), F.col("_total")).alias("cumulative_revenue_pct"),
    ).orderBy("pareto_rank")


def product_return_risk(
    share: DataFrame,
    n: int = 20,
    min_orders: int = 20,
    min_quantity: int = 50,
    revenue_above: float = 500,
) -> DataFrame:
    """Top n established products by (rounded) return share of units.

    Thresholds apply before ranking; ties break on returned units, revenue,
    then stock_code so the order is total.
    """
    eligible = share.filter(
        (F.col("sales_orders") >= min_orders)
        & (F.col("sales_quantity") >= min_quantity)
        & (F.col("sales_revenue") > F.lit(revenue_above).cast("decimal(38,4)"))
        & (F.col("returned_quantity") > 0)
    )
    order = [
        F.col("return_share_pct").desc(),
        F.col("returned_quantity").desc(),
        F.col("sales_revenue").desc(),
        F.col("stock_code").asc(),
    ]
    top = _top_n(eligible, order, n, "return_risk_rank")
    return top.select(
        "return_risk_rank",
        rank_label(F.col("return_risk_rank"), F.col("stock_code"), F.col("product_description")).alias(
            "product_label"
        ),
        "stock_code",
        "product_description",
        "sales_quantity",
        to_double(F.col("sales_revenue")).alias("sales_revenue"),
        "sales_orders",
        "returned_quantity",
        to_double(F.col("returned_value")).alias("returned_value"),
        "return_orders",
        "return_share_pct",
    ).orderBy("return_risk_rank")


def products_to_share(ranking: DataFrame, share: float = 0.80) -> DataFrame:
    """Smallest rank whose exact cumulative revenue reaches ``share`` of the total.

    ``ranking`` must carry exact revenue (``revenue_ranking(..., exact=True)``).
    """
    threshold = F.col("total_revenue_all_products") * F.lit(str(share)).cast("decimal(10,4)")
    return ranking.filter(F.col("cumulative_revenue") >= threshold).agg(
        F.min("revenue_rank").cast("long").alias("products_needed_for_80pct_revenue")
    )


def top_n_revenue_share(share: DataFrame, n: int = 20) -> DataFrame:
    """Percent of all product revenue earned by the top n products (2 places)."""
    positive = share.filter(F.col("sales_revenue") > 0)
    total = positive.agg(F.sum("sales_revenue").alias("_total"))
    top = positive.orderBy(*revenue_order()).limit(n).agg(F.sum("sales_revenue").alias("_top"))
    return top.crossJoin(total).select(
        pct_half_up(F.col("_top"), F.col("_total")).alias("top20_revenue_share_pct")
    )


def kpi_summary(clean: DataFrame, share_exact: DataFrame | None = None) -> DataFrame:
    """Headline row: products, revenue, countries, weighted return share, 80% count, top-20 share.

    Every part is a one-row aggregate; they are combined by joins of single
    rows. No row when no product was validly sold. The per-product table
    feeds four of them, so it is written once and read back.
    """
    share = share_exact if share_exact is not None else product_return_share(clean, exact=True)
    share = checkpoint(share)
    positive = share.filter(F.col("sales_revenue") > 0)
    base = positive.agg(
        F.count(F.lit(1)).alias("active_products"),
        round2(F.sum("sales_revenue")).alias("total_revenue"),
        pct_half_up(
            F.sum("returned_quantity"), F.sum(F.col("sales_quantity") + F.col("returned_quantity"))
        ).alias("weighted_return_share_pct"),
    )
    countries = clean.filter(F.col("is_valid_sales_row") == 1).agg(
        F.countDistinct("country").alias("total_countries")
    )
    p80 = products_to_share(revenue_ranking(share, exact=True, stored=True))
    t20 = top_n_revenue_share(share)
    row = base.crossJoin(countries).crossJoin(p80).crossJoin(t20)
    return row.filter(F.col("active_products") > 0).select(
        "active_products",
        "total_revenue",
        "total_countries",
        "weighted_return_share_pct",
        "products_needed_for_80pct_revenue",
        "top20_revenue_share_pct",
    )
