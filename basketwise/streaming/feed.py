"""Streams of feed deliveries: current-version table, delivery profiles and
daily sales with a lateness cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketwise.config import checkpoint
from basketwise.functions import is_cancelled, parse_invoice_datetime
from basketwise.operators.cleaning import clean_lines, normalize_text, valid_sale_condition
from basketwise.operators.feed import FEED_OUTPUT, merge_feed_deliveries
from basketwise.operators.ranking import with_running_max_before
from basketwise.streaming.ledger import (
    latest_per_key,
    ledger_before,
    read_ledger,
    run_available,
    write_batch,
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date_text", T.StringType()),
        T.StructField("price", T.DecimalType(12, 4)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
CURRENT_SCHEMA = T.StructType([FEED_SCHEMA[c] for c in FEED_OUTPUT] + [FEED_SCHEMA["delivered_at"]])


# ------------------------------------------------------------ current table


def run_feed_to_raw(feed_stream: DataFrame, state_dir: str) -> None:
    """Keep, per batch, the rows of each file's newest version in that batch.

    A delivery's rows are written in one batch partition or not at all; the
    current table is the newest version per file across the ledger.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = merge_feed_deliveries(batch, keep_delivered_at=True)
        write_batch(current.select(*CURRENT_SCHEMA.fieldNames()), f"{state_dir}/current", batch_id)

    run_available(feed_stream, f"{state_dir}/checkpoint", handle, output_mode="append")


def feed_to_raw_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table: of the stored deliveries, the newest version of each file."""
    return merge_feed_deliveries(read_ledger(spark, f"{state_dir}/current", CURRENT_SCHEMA))


# --------------------------------------------------------- delivery profile


def run_delivery_quality(feed_stream: DataFrame, state_dir: str) -> None:
    """Stateful per-delivery profile; update mode keeps running totals per delivery."""
    run_available(
        _profile(feed_stream),
        f"{state_dir}/checkpoint",
        lambda df, bid: write_batch(df, f"{state_dir}/profiles", bid),
    )


def _profile(feed: DataFrame) -> DataFrame:
    feed = normalize_text(feed, ("customer_id",))
    text = F.col("invoice_date_text")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return feed.groupBy("delivery_id", "file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("rows"),
        n(valid_sale_condition()).alias("valid_sales_rows"),
        n(F.col("customer_id").isNull()).alias("missing_customer_rows"),
        n(is_cancelled(F.col("invoice"))).alias("cancelled_invoice_rows"),
        n(F.col("quantity") < 0).alias("negative_quantity_rows"),
        n(F.col("price") <= 0).alias("zero_or_negative_price_rows"),
        n(text.isNotNull() & parse_invoice_datetime(text).isNull()).alias("unparseable_date_rows"),
    )


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
    + [
        T.StructField(c, T.LongType())
        for c in (
            "rows",
            "valid_sales_rows",
            "missing_customer_rows",
            "cancelled_invoice_rows",
            "negative_quantity_rows",
            "zero_or_negative_price_rows",
            "unparseable_date_rows",
        )
    ]
)


def delivery_quality_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_per_key(read_ledger(spark, f"{state_dir}/profiles", PROFILE_SCHEMA), ["delivery_id"])


# ----------------------------------------------------- daily sales, cut-off

USED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("max_event", T.TimestampNTZType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("invoice_date", T.DateType()),
        T.StructField("revenue", T.DecimalType(38, 4)),
        T.StructField("late_lines", T.LongType()),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [T.StructField("invoice_date", T.DateType()), T.StructField("invoice", T.StringType())]
)


def cutoff_batch(
    batch: DataFrame, used_before: DataFrame, allowed_lateness_days: int = 3
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one batch of deliveries in (delivered_at, delivery_id) order.

    ``used_before`` lists deliveries used by earlier batches with their
    greatest event time. Returns (deliveries used now, daily partial sums,
    distinct (day, invoice) of kept lines). The mark before a delivery is the
    greatest event time of all earlier used deliveries; a line more than the
    allowed lateness behind it is dropped and counted as late.
    """
    # Stored once, as the marks and both results are computed from it.
    clean = checkpoint(
        clean_lines(batch, keep=("delivery_id", "file_name", "delivered_at")).select(
            "delivery_id", "file_name", "delivered_at", "invoice", "invoice_datetime", "invoice_date", "line_revenue", "is_valid_sales_row"
        )
    )
    per_delivery = clean.groupBy("file_name", "delivery_id", "delivered_at").agg(
        F.max("invoice_datetime").alias("max_event")
    )
    fresh = per_delivery.join(used_before.select("file_name"), "file_name", "left_anti")
    first = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    used_now = fresh.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")
    prior_mark = used_before.agg(F.max("max_event").alias("_prior"))
    order = [F.col("delivered_at").asc(), F.col("delivery_id").asc()]
    marks = (
        with_running_max_before(used_now, order, "max_event", "_run")
        .crossJoin(F.broadcast(prior_mark))
        .select("delivery_id", F.greatest("_run", "_prior").alias("mark"))
    )
    lines = clean.join(marks, "delivery_id").filter(
        (F.col("is_valid_sales_row") == 1) & F.col("invoice_date").isNotNull()
    )
    late = F.col("mark").isNotNull() & (
        F.col("invoice_datetime") < F.col("mark") - F.expr(f"INTERVAL {allowed_lateness_days} DAYS")
    )
    lines = lines.withColumn("_late", late)
    daily = lines.groupBy("invoice_date").agg(
        F.sum(F.when(~F.col("_late"), F.col("line_revenue"))).cast("decimal(38,4)").alias("revenue"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_lines"),
    )
    orders = lines.filter(~F.col("_late")).select("invoice_date", "invoice").distinct()
    return used_now.select(*USED_SCHEMA.fieldNames()), daily, orders


def run_daily_sales_with_cutoff(feed_stream: DataFrame, state_dir: str, allowed_lateness_days: int = 3) -> None:
    """Apply each micro-batch against the state left by all earlier batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        used_before = ledger_before(spark, f"{state_dir}/used", USED_SCHEMA, batch_id)
        used, daily, orders = cutoff_batch(batch, used_before, allowed_lateness_days)
        write_batch(used, f"{state_dir}/used", batch_id)
        write_batch(daily, f"{state_dir}/daily", batch_id)
        write_batch(orders, f"{state_dir}/orders", batch_id)

    run_available(feed_stream, f"{state_dir}/checkpoint", handle, output_mode="append")


def daily_sales_with_cutoff_result(spark: SparkSession, state_dir: str) -> DataFrame:
    daily = read_ledger(spark, f"{state_dir}/daily", DAILY_SCHEMA).groupBy("invoice_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("late_lines").alias("late_lines")
    )
    orders = read_ledger(spark, f"{state_dir}/orders", ORDERS_SCHEMA).groupBy("invoice_date").agg(
        F.countDistinct("invoice").alias("sales_orders")
    )
    joined = daily.join(orders, "invoice_date", "left")
    return joined.select(
        "invoice_date",
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,4)")).cast("double").alias("sales_revenue"),
        F.coalesce(F.col("sales_orders"), F.lit(0)).cast("long").alias("sales_orders"),
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
    )
