"""Column names and types of the raw, clean and feed layers."""

from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date_text",
    "price",
    "customer_id",
    "country",
)

MONEY = T.DecimalType(12, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date_text", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Header names of the shop's CSV exports, mapped to raw column names.
CSV_HEADER_TO_RAW = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date_text",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

CLEAN_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date_text",
    "invoice_datetime",
    "invoice_date",
    "invoice_month",
    "price",
    "customer_id",
    "country",
    "line_revenue",
    "is_cancelled_invoice",
    "is_negative_quantity",
    "is_zero_or_negative_price",
    "is_missing_customer",
    "is_valid_sales_row",
)

# Columns that valid_sales and return_lines keep from the clean layer.
LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_month",
    "price",
    "customer_id",
    "country",
    "line_revenue",
)

FEED_META_COLUMNS = ("delivery_id", "file_name", "delivered_at", "line_no")
