"""RFM (recency, frequency, monetary) scores and segments.

Per-customer metrics are one aggregation over valid sales. The three scores
are equal-count tiles over global orders, computed by range partitioning
(see ``ranking``) rather than by a window over a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.functions import pct_half_up, to_double
from basketwise.operators.ranking import tile_of_position, with_global_position

# Segment rules, first match wins. Each bound is (lowest, highest) score, inclusive.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (3, 5)),
    ("Potential Loyalists", (4, 5), (2, 3), (1, 5)),
    ("New Customers", (5, 5), (1, 1), (1, 5)),
    ("Cannot Lose Them", (1, 2), (4, 5), (4, 5)),
    ("At Risk", (1, 2), (3, 5), (1, 5)),
    ("Lost", (1, 1), (1, 2), (1, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 5)),
)
DEFAULT_SEGMENT = "Needs Attention"


def snapshot_date(sales: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row: analysis_date = latest valid sale day plus one day (never the clock)."""
    return sales.agg(F.date_add(F.max("invoice_date"), offset_days).alias("analysis_date"))


def customer_metrics(sales: DataFrame, exact: bool = False) -> DataFrame:
    """Per customer: last purchase day, distinct invoices, gross revenue, recency.

    The analysis date (latest sale day plus one) is the latest last-purchase
    day plus one, attached by a broadcast join of exactly one row. The
    per-customer table is stored first, so the lines are read once.
    Customer skew is absorbed by partial aggregation: the distinct-invoice
    count first shuffles on (customer, invoice).
    """
    metrics = checkpoint(
        sales.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase_date"),
            F.countDistinct("invoice").alias("frequency"),
            F.sum("line_revenue").alias("monetary"),
        )
    )
    snap = F.broadcast(
        metrics.agg(F.date_add(F.max("last_purchase_date"), 1).alias("analysis_date"))
    )
    out = metrics.crossJoin(snap).select(
        "customer_id",
        "last_purchase_date",
        "frequency",
        F.col("monetary") if exact else to_double(F.col("monetary")).alias("monetary"),
        F.datediff("analysis_date", "last_purchase_date").alias("recency_days"),
    )
    return out


def _tile_keys(metrics: DataFrame, values: Sequence[Column], tiles: int) -> DataFrame:
    """One row: the sorted (metric, value, customer_id) keys at which tiles 2, 3, ... of each metric begin."""
    keys = metrics.select("customer_id", F.posexplode(F.array(*values)).alias("metric", "value"))
    ranked = with_global_position(keys, [F.col(c).asc() for c in ("metric", "value", "customer_id")], "_pos", "_total")
    # Every metric has a row for each customer.
    customers = (F.col("_total") / len(values)).cast("long")
    place = F.col("_pos") - F.col("metric") * customers

    def tile(position: Column) -> Column:
        return tile_of_position(position, customers, tiles)

    first = ranked.filter((place > 0) & (tile(place) != tile(place - 1)))
    return first.agg(F.sort_array(F.collect_list(F.struct("metric", "value", "customer_id"))).alias("_keys"))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Add recency_score, frequency_score and monetary_score (5 is best).

    Orders: recency descending with NULL first, frequency ascending, exact
    monetary ascending; ties always broken by customer_id in binary order.
    One sort of all three metrics gives the keys at which each tile begins,
    ``tiles`` - 1 for each metric. Those are broadcast, and a customer's score
    is one more than the number of keys it has reached, so nothing is joined
    by customer.
    """
    base = checkpoint(metrics)
    kind = base.schema["monetary"].dataType
    # Negated, the longest absence comes first, after NULL.
    values = [c.cast(kind) for c in (-F.col("recency_days"), F.col("frequency"), F.col("monetary"))]

    def score(metric: int) -> Column:
        own = F.struct(F.lit(metric).alias("metric"), values[metric].alias("value"), "customer_id")
        return F.size(F.filter("_keys", lambda key: (key["metric"] == metric) & (key <= own))) + 1

    return base.crossJoin(F.broadcast(_tile_keys(base, values, tiles))).select(
        *base.columns,
        score(0).alias("recency_score"),
        score(1).alias("frequency_score"),
        score(2).alias("monetary_score"),
    )


def _in(col: Column, bounds) -> Column:
    lo, hi = bounds
    return col.between(lo, hi)


def segment_of(r: Column, f: Column, m: Column, rules=SEGMENT_RULES, default=DEFAULT_SEGMENT) -> Column:
    """Name of the first rule whose score bounds hold."""
    expr = None
    for name, rb, fb, mb in rules:
        cond = _in(r, rb) & _in(f, fb) & _in(m, mb)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def rfm_customers(sales: DataFrame, tiles: int = 5, rules=SEGMENT_RULES, exact: bool = False) -> DataFrame:
    """Per customer metrics, scores, the 'RFM' digit code and the named segment."""
    scored = rfm_scores(customer_metrics(sales, exact=True), tiles)
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.select(
        "customer_id",
        "last_purchase_date",
        "recency_days",
        "frequency",
        F.col("monetary") if exact else to_double(F.col("monetary")).alias("monetary"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        F.concat_ws("", r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment_of(r, f, m, rules).alias("customer_segment"),
    )


def rfm_segment_summary(customers: DataFrame, exact: bool = False) -> DataFrame:
    """Per segment: customers, total revenue and unrounded mean R, F and M.

    ``customers`` must carry exact (decimal) monetary values.
    """
    total = F.sum("monetary")
    n = F.count(F.lit(1))
    out = customers.groupBy("customer_segment").agg(
        n.alias("customer_count"),
        total.alias("_total"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        (total.cast("double") / n).alias("avg_monetary_value"),
    )
    return out.select(
        "customer_segment",
        "customer_count",
        (F.col("_total") if exact else to_double(F.col("_total"))).alias("total_revenue"),
        "avg_recency_days",
        "avg_frequency",
        "avg_monetary_value",
    )


def segment_share(summary: DataFrame) -> DataFrame:
    """Each segment's share of customers and of revenue, in percent (2 places).

    The summary has one row per segment (at most nine), so the totals are a
    window over that tiny table.
    """
    everyone = Window.partitionBy()
    return summary.select(
        "customer_segment",
        pct_half_up(F.col("customer_count"), F.sum("customer_count").over(everyone)).alias(
            "customer_share_pct"
        ),
        pct_half_up(F.col("total_revenue"), F.sum("total_revenue").over(everyone)).alias(
            "revenue_share_pct"
        ),
    )


def approx_rfm_scores(metrics: DataFrame, tiles: int = 5, relative_error: float = 0.001) -> DataFrame:
    """RFM scores from approximate tile boundaries (one pass, no global sort).

    Boundaries are approximate quantiles of each metric (``percentile_approx``
    with a rank error of ``relative_error``); a customer's score is the
    number of boundaries at or below its value in the metric's order, plus
    one. Recency is scored on its negation so that larger is better; a NULL
    recency becomes minus infinity, first in that order.
    """
    fractions = [i / tiles for i in range(1, tiles)]
    accuracy = int(1 / relative_error)
    m = metrics.select(
        "customer_id",
        F.coalesce(-F.col("recency_days").cast("double"), F.lit(float("-inf"))).alias("_r"),
        F.col("frequency").cast("double").alias("_f"),
        F.col("monetary").cast("double").alias("_m"),
    )
    bounds = m.agg(
        *[
            F.percentile_approx(c, fractions, accuracy).alias(f"{c}_b")
            for c in ("_r", "_f", "_m")
        ]
    )

    def score(c: str) -> Column:
        b = F.col(f"{c}_b")
        below = F.aggregate(
            b, F.lit(0), lambda acc, x: acc + F.when(F.col(c) > x, 1).otherwise(0)
        )
        return (below + 1).cast("int")

    return m.crossJoin(F.broadcast(bounds)).select(
        "customer_id",
        score("_r").alias("recency_score"),
        score("_f").alias("frequency_score"),
        score("_m").alias("monetary_score"),
    )
