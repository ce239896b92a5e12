"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.operators.ranking import tile_of_position, with_global_position
from basketwise.operators.rfm import segment_of

_METRICS = ("recency", "frequency", "monetary")


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """(invoice_month, customer_id, recency, frequency, monetary) at the end of every month with sales.

    Each customer has a row for all such months from their first one on. Totals
    are carried forward over months in which they bought nothing. ``recency`` is
    the day number of the last purchase, which orders customers as the days since
    then do, from the longest absence.
    """
    dated = sales.filter(F.col("invoice_date").isNotNull())
    # An invoice counts in the first month that it has a sale in.
    per_invoice = dated.groupBy("customer_id", "invoice", "invoice_month").agg(F.max("invoice_date").alias("last"), F.sum("line_revenue").alias("revenue"))
    first = Window.partitionBy("customer_id", "invoice").orderBy("invoice_month")
    active = checkpoint(
        per_invoice.withColumn("new", (F.row_number().over(first) == 1).cast("long"))
        .groupBy("customer_id", "invoice_month")
        .agg(F.max("last").alias("last"), F.sum("new").alias("new"), F.sum("revenue").alias("revenue"))
    )
    # One row: the months, as many as the calendar has.
    months = active.agg(F.sort_array(F.collect_set("invoice_month")).alias("months"))
    until = F.lead("invoice_month").over(Window.partitionBy("customer_id").orderBy("invoice_month"))
    so_far = Window.partitionBy("customer_id").orderBy("invoice_month")
    totals = active.select(
        "customer_id",
        "invoice_month",
        until.alias("until"),
        F.unix_date(F.max("last").over(so_far)).alias("recency"),
        F.sum("new").over(so_far).alias("frequency"),
        F.sum("revenue").over(so_far).alias("monetary"),
    )
    covered = F.filter("months", lambda m: (m >= F.col("invoice_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return totals.crossJoin(F.broadcast(months)).select(F.explode(covered).alias("invoice_month"), "customer_id", *_METRICS)


def monthly_segments(sales: DataFrame, tiles: int = 5) -> DataFrame:
    """(invoice_month, customer_id, customer_segment) at the end of every month with sales.

    One distributed sort of all months and metrics finds the keys at which each
    month's tiles begin, ``tiles`` - 1 for each metric. A customer's score is one
    more than the number of keys it has reached.
    """
    metrics = checkpoint(monthly_metrics(sales))
    kind = metrics.schema["monetary"].dataType
    values = [F.col(c).cast(kind) for c in _METRICS]
    keys = metrics.select("invoice_month", F.posexplode(F.array(*values)).alias("metric", "value"), "customer_id")
    order = ("invoice_month", "metric", "value", "customer_id")
    ranked = with_global_position(keys, [F.asc(c) for c in order], "position")
    # One row for each month: its customers, and the keys of the months before it.
    earlier = Window.orderBy("invoice_month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = metrics.groupBy("invoice_month").agg(F.count("*").alias("customers"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("customers").over(earlier), F.lit(0)) * len(_METRICS))
    place = F.col("position") - F.col("before") - F.col("metric") * F.col("customers")

    def tile(at):
        return tile_of_position(at, F.col("customers"), tiles)

    begins = ranked.join(F.broadcast(sizes), "invoice_month").filter((place > 0) & (tile(place) != tile(place - 1)))
    borders = begins.groupBy("invoice_month").agg(F.collect_list(F.struct("metric", "value", "customer_id")).alias("borders"))

    def score(metric):
        own = F.struct(F.lit(metric).alias("metric"), values[metric].alias("value"), "customer_id")
        return F.coalesce(F.size(F.filter("borders", lambda b: (b["metric"] == metric) & (b <= own))), F.lit(0)) + 1

    scored = metrics.join(F.broadcast(borders), "invoice_month", "left")
    scored = scored.withColumn("borders", F.coalesce("borders", F.array().cast(borders.schema["borders"].dataType)))
    return scored.select("invoice_month", "customer_id", segment_of(*map(score, range(3))).alias("customer_segment"))


def segment_migration(sales: DataFrame) -> DataFrame:
    """Customers by month, segment at the end of the month before that has sales, and segment at its end.

    The earlier segment is NULL for customers whose first sale is in that month.
    """
    before = F.lag("customer_segment").over(Window.partitionBy("customer_id").orderBy("invoice_month"))
    return (
        monthly_segments(sales)
        .select("invoice_month", before.alias("previous_segment"), "customer_segment")
        .groupBy("invoice_month", "previous_segment", "customer_segment")
        .agg(F.count("*").alias("customers"))
    )
