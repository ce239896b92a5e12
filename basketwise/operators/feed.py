"""Daily delivery files: current versions and version-to-version differences.

A delivery is one version of a file; the latest delivered_at (then the
greatest delivery_id) supersedes earlier versions of the same file_name.
Winners are chosen on the small table of deliveries (one row per delivery),
never by sorting the lines of a file together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.functions import to_double
from basketwise.operators.cleaning import valid_sale_condition
from basketwise.schema import RAW_COLUMNS

FEED_OUTPUT = ("file_name", "delivery_id", "line_no", *RAW_COLUMNS)


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: file_name, delivery_id, delivered_at, lines."""
    return feed.groupBy("file_name", "delivery_id", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines")
    )


def current_versions(feed: DataFrame) -> DataFrame:
    """delivery_id of the current version of each file_name."""
    best = F.max(F.struct("delivered_at", "delivery_id"))
    return (
        deliveries(feed)
        .groupBy("file_name")
        .agg(best.alias("_best"))
        .select("file_name", F.col("_best.delivery_id").alias("delivery_id"))
    )


def merge_feed_deliveries(feed: DataFrame, keep_delivered_at: bool = False) -> DataFrame:
    """Rows of each file's current version, unchanged; earlier versions ignored.

    The result depends only on the set of deliveries, so applying them in any
    order, or one of them twice, gives the same table.
    """
    winners = current_versions(feed).select("delivery_id")
    cols = (*FEED_OUTPUT, "delivered_at") if keep_delivered_at else FEED_OUTPUT
    return feed.join(winners, "delivery_id", "left_semi").select(*cols)


def newer_deliveries(stored: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Rows of the arriving deliveries that replace a stored version or start a new file.

    Deliveries that are stored already, or older than the stored version of
    their file, have no such rows. Only the tables of deliveries are compared.
    """
    rows = merge_feed_deliveries(arriving, keep_delivered_at=True)
    if stored is None:
        return rows
    best = F.max(F.struct("delivered_at", "delivery_id"))
    new = deliveries(rows).groupBy("file_name").agg(best.alias("_new"))
    old = deliveries(stored).groupBy("file_name").agg(best.alias("_old"))
    changed = new.join(old, "file_name", "left").filter(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    return rows.join(changed.select("_new.delivery_id"), "delivery_id", "left_semi").select(*FEED_OUTPUT, "delivered_at")


def version_pairs(feed: DataFrame) -> DataFrame:
    """Each delivery with the previous version of the same file, if any.

    Versions are ordered by delivered_at then delivery_id; the window runs
    over the deliveries of one file (its versions), not over its lines.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    return (
        deliveries(feed)
        .withColumn("previous_delivery_id", F.lag("delivery_id").over(w))
        .filter(F.col("previous_delivery_id").isNotNull())
    )


def feed_version_diff(feed: DataFrame) -> DataFrame:
    """Lines added and removed by each re-delivery relative to its previous version.

    Rows compare as multisets of the eight raw columns (NULL equal to NULL,
    line_no ignored). Each version's rows are first counted per distinct raw
    row, so a file's lines never meet in one task.
    """
    pairs = checkpoint(version_pairs(feed).select("file_name", "delivery_id", "previous_delivery_id", "lines"))
    # Most files are delivered once; their lines are not counted.
    paired = pairs.select(F.explode(F.array("delivery_id", "previous_delivery_id")).alias("delivery_id"))
    counts = feed.join(paired, "delivery_id", "left_semi").groupBy("delivery_id", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    cur = counts.join(pairs.select("delivery_id"), "delivery_id").select(
        F.col("delivery_id").alias("pair_id"), *RAW_COLUMNS, F.col("n").alias("n_cur")
    )
    links = pairs.select(
        F.col("delivery_id").alias("pair_id"), F.col("previous_delivery_id").alias("delivery_id")
    )
    prev = counts.join(links, "delivery_id").select(
        "pair_id", *RAW_COLUMNS, F.col("n").alias("n_prev")
    )
    a = cur.alias("a")
    b = prev.alias("b")
    cond = F.col("a.pair_id") == F.col("b.pair_id")
    for c in RAW_COLUMNS:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    joined = a.join(b, cond, "full_outer").select(
        F.coalesce(F.col("a.pair_id"), F.col("b.pair_id")).alias("delivery_id"),
        F.coalesce(F.col("a.n_cur"), F.lit(0)).alias("n_cur"),
        F.coalesce(F.col("b.n_prev"), F.lit(0)).alias("n_prev"),
    )
    diff = joined.groupBy("delivery_id").agg(
        F.sum(F.greatest(F.col("n_cur") - F.col("n_prev"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(F.col("n_prev") - F.col("n_cur"), F.lit(0))).alias("lines_removed"),
    )
    return pairs.join(diff, "delivery_id", "left").select(
        "file_name",
        "delivery_id",
        "previous_delivery_id",
        "lines",
        F.coalesce(F.col("lines_added"), F.lit(0)).cast("long").alias("lines_added"),
        F.coalesce(F.col("lines_removed"), F.lit(0)).cast("long").alias("lines_removed"),
    )


def version_periods(feed: DataFrame) -> DataFrame:
    """(delivery_id, from_day, to_day): the days on which each delivery was its file's latest at the end.

    ``to_day`` is the day that a later version replaced it, NULL for current
    ones. Deliveries replaced on their own day have no such days.
    """
    of_file = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    day = F.col("delivered_at").cast("date")
    periods = deliveries(feed).select("delivery_id", day.alias("from_day"), F.lead(day).over(of_file).alias("to_day"))
    return periods.filter(F.col("to_day").isNull() | (F.col("from_day") < F.col("to_day")))


def monthly_revenue_as_known(clean_feed: DataFrame) -> DataFrame:
    """Monthly sales as a report made at the end of each delivery day would have shown them.

    ``clean_feed`` has the clean columns and those of the delivery. Lines are added
    up for each delivery, month and invoice; totals then change only on the days
    on which a version begins or stops to count. An invoice that several files
    hold counts from the first to the last of them.
    """
    sums = clean_feed.filter(valid_sale_condition()).groupBy("delivery_id", "invoice_month", "invoice").agg(F.sum("line_revenue").alias("revenue"))
    starts_and_stops = F.explode(F.array(F.struct(F.col("from_day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("sign"))))
    moves = (
        sums.join(version_periods(clean_feed), "delivery_id")
        .select("invoice_month", "invoice", "revenue", starts_and_stops.alias("at"))
        .filter("at.day IS NOT NULL")
        .groupBy("invoice_month", "invoice", F.col("at.day").alias("day"))
        .agg(F.sum(F.col("revenue") * F.col("at.sign")).alias("revenue"), F.sum("at.sign").alias("versions"))
    )
    of_invoice = Window.partitionBy("invoice_month", "invoice").orderBy("day")
    held = F.sum("versions").over(of_invoice)
    known = (held > 0).cast("long")
    before = ((held - F.col("versions")) > 0).cast("long")
    changes = checkpoint(
        moves.select("invoice_month", "day", "revenue", (known - before).alias("orders"))
        .groupBy("invoice_month", "day")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    # From here on there is a row for each month and day of the calendar at most.
    of_month = Window.partitionBy("invoice_month").orderBy("day")
    totals = changes.select(
        "invoice_month",
        "day",
        F.lead("day").over(of_month).alias("until"),
        F.sum("revenue").over(of_month).alias("revenue"),
        F.sum("orders").over(of_month).alias("orders"),
    )
    days = clean_feed.agg(F.sort_array(F.collect_set(F.col("delivered_at").cast("date"))).alias("days"))
    covered = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (
        totals.filter(F.col("orders") > 0)
        .crossJoin(F.broadcast(days))
        .select(F.explode(covered).alias("known_on"), "invoice_month", to_double(F.col("revenue")).alias("sales_revenue"), F.col("orders").alias("sales_orders"))
    )
