"""Small hand-built invoice lines with known answers (all values made up for the tests)."""

from decimal import Decimal

from basketwise.schema import RAW_SCHEMA

# Columns: invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country
EDGE_ROWS = [
    ("1001", "A1", " MUG ", 2, "12/1/10 8:26", Decimal("2.5"), " 7 ", "X"),
    ("C1002", "A1", "MUG", -1, "12/5/10 10:00", Decimal("2.5"), "7", "X"),
    ("c1003", "A1", "MUG", 3, "1/4/11 9:05", Decimal("2.5"), "7", "X"),
    ("1004", "A1", "damaged", -10, "1/4/11 9:30", Decimal("0"), None, "X"),
    ("1005", "B2", "  ", 1, "01/02/95 08:05", Decimal("0.001"), "8", "X"),
    ("1006", "B2", "BAG", 1, "2/1/11 12:00", Decimal("4"), "  ", "X"),
    (None, "B2", "BAG", 1, "2/1/11 12:00", Decimal("4"), "8", "X"),
    ("1008", "B2", "BAG", 1, "2/1/11 12:00", None, "8", "X"),
    ("1009", None, "BAG", 1, "2/1/11 12:00", Decimal("4"), "8", "X"),
    ("1010", "B2", "BAG", 1, None, Decimal("4"), "9", "X"),
]


def edge_frame(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, RAW_SCHEMA)
