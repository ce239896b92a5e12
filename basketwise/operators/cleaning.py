"""The clean layer: a row-for-row projection of the raw invoice lines.

Nothing here shuffles except the two diagnostics at the end; bad rows are
flagged, never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions import (
    invoice_time_matches,
    is_cancelled,
    parse_invoice_datetime,
    trim_spaces_to_null,
)
from basketwise.schema import CLEAN_COLUMNS, LINE_COLUMNS, RAW_COLUMNS


def conform_raw(df: DataFrame, keep=(), column_map=None) -> DataFrame:
    """Select and type the eight raw columns in their fixed order.

    ``column_map`` renames source columns to raw names first (for example
    ``schema.CSV_HEADER_TO_RAW``); other columns are dropped. ``keep`` names
    extra columns (such as delivery metadata) carried along after them. A
    missing column raises an AnalysisException, as a load should.
    """
    if column_map:
        df = df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in column_map.items()], *keep)
    return df.select(
        F.col("invoice").cast("string"),
        F.col("stock_code").cast("string"),
        F.col("description").cast("string"),
        F.col("quantity").cast("int"),
        F.col("invoice_date_text").cast("string"),
        F.col("price").cast("decimal(12,4)"),
        F.col("customer_id").cast("string"),
        F.col("country").cast("string"),
        *keep,
    )


def normalize_text(df: DataFrame, cols=("description", "customer_id")) -> DataFrame:
    """Trim U+0020 spaces from the given columns; empty results become NULL."""
    return df.select(
        *[trim_spaces_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def parse_invoice_time(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Add invoice_datetime (no zone), invoice_date and invoice_month (first day).

    Unreadable text gives NULL (``on_error="null"``, the default) or fails the
    job when it is evaluated (``on_error="fail"``); NULL text is always NULL.
    """
    text = F.col("invoice_date_text")
    ts = parse_invoice_datetime(text)
    if on_error == "fail":
        ts = F.when(
            text.isNotNull() & ts.isNull(),
            F.raise_error(F.concat(F.lit("unreadable invoice time: "), text)).cast("timestamp_ntz"),
        ).otherwise(ts)
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    return (
        df.withColumn("invoice_datetime", ts)
        .withColumn("invoice_date", F.col("invoice_datetime").cast("date"))
        .withColumn("invoice_month", F.trunc(F.col("invoice_date"), "month"))
    )


def line_revenue(df: DataFrame) -> DataFrame:
    """Add the signed, unrounded line revenue quantity x price, decimal(23,4)."""
    return df.withColumn("line_revenue", F.col("quantity") * F.col("price"))


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def quality_flags(df: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Add the four 0/1 problem flags; a NULL tested value gives 0."""
    return (
        df.withColumn("is_cancelled_invoice", _flag(is_cancelled(F.col("invoice"), cancel_prefix)))
        .withColumn("is_negative_quantity", _flag(F.col("quantity") < 0))
        .withColumn("is_zero_or_negative_price", _flag(F.col("price") <= 0))
        .withColumn(
            "is_missing_customer", _flag(trim_spaces_to_null(F.col("customer_id")).isNull())
        )
    )


def valid_sale_condition() -> F.Column:
    """Validity predicate over clean columns; computed directly, not from the flags,
    so that NULL invoice, quantity or price (which raise no flag) still invalidate.
    """
    return (
        F.col("invoice").isNotNull()
        & ~is_cancelled(F.col("invoice"))
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & F.col("customer_id").isNotNull()
    )


def return_condition() -> F.Column:
    """Return or cancellation line: negative quantity or a cancelled invoice."""
    return (F.col("quantity") < 0) | is_cancelled(F.col("invoice"))


def clean_lines(raw: DataFrame, keep=()) -> DataFrame:
    """The 17-column clean layer: trimmed text, parsed times, revenue and flags.

    ``keep`` names extra input columns appended unchanged after the 17.
    """
    df = conform_raw(raw, keep)
    df = normalize_text(df)
    df = parse_invoice_time(df)
    df = line_revenue(df)
    df = quality_flags(df)
    df = df.withColumn("is_valid_sales_row", _flag(valid_sale_condition()))
    return df.select(*CLEAN_COLUMNS, *keep)


def valid_sales(clean: DataFrame) -> DataFrame:
    """Clean rows that count as valid sales (repeats kept).

    Filters on the validity predicate itself rather than on the stored flag,
    so its simple conjuncts (invoice present, quantity > 0, price > 0) reach
    the Parquet scan as pushed filters.
    """
    return clean.filter(valid_sale_condition()).select(*LINE_COLUMNS)


def return_lines(clean: DataFrame) -> DataFrame:
    """Clean rows that count as returns or cancellations, whatever customer or price."""
    return clean.filter(return_condition()).select(*LINE_COLUMNS)


def unparseable_date_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is present but unreadable, with the reason.

    reason is 'format' when the text does not have the accepted shape and
    'out_of_range' when it does but names a day or time that does not exist.
    """
    text = F.col("invoice_date_text")
    return (
        conform_raw(raw)
        .filter(text.isNotNull() & parse_invoice_datetime(text).isNull())
        .withColumn(
            "reason",
            F.when(invoice_time_matches(text), F.lit("out_of_range")).otherwise(F.lit("format")),
        )
    )


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of copies.

    Grouping keys compare NULL equal to NULL, so all-NULL duplicates are found.
    The aggregation is partial per task, so heavy repeats shuffle one row each.
    """
    return (
        conform_raw(raw)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def description_conflicts(clean: DataFrame) -> DataFrame:
    """(code, description) rows of codes sold or returned under several descriptions.

    Lines are counted per (code, description); the number of descriptions per
    code comes from a second aggregation joined back on the code. A join
    (unlike a window) can be split by adaptive skew handling when one code
    has very many descriptions.
    """
    per_desc = (
        clean.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_seen_date"),
            F.max("invoice_date").alias("last_seen_date"),
        )
    )
    split = (
        per_desc.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select("stock_code")
    )
    return per_desc.join(split, "stock_code", "left_semi").select(
        "stock_code", "description", "lines", "first_seen_date", "last_seen_date"
    )
