"""Which purchases a customer's returns reverse, latest purchase first.

A return doesn't name its purchase. Each one takes units from the customer's
latest purchases of the product that earlier returns left over, like a stack.
Lines are added up to purchases and returns first, and purchases of products
that the customer never returned are left out before anything is sorted. The
tasks then run through each customer's product in order of time and remember
only the purchases that still have units.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.functions import to_double
from basketwise.operators.cleaning import return_condition, valid_sale_condition

_KEY = ("customer_id", "stock_code")
_MATCHES = "customer_id string, stock_code string, return_invoice string, returned_at timestamp_ntz, purchase_invoice string, purchased_at timestamp_ntz, units bigint, purchase_units bigint, revenue decimal(38,4)"


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of rows that come sorted by customer, product, time, purchases first, and invoice."""
    schema = pa.schema([(name, kind) for name, kind in zip([p.split()[0] for p in _MATCHES.split(", ")], [pa.string(), pa.string(), pa.string(), pa.timestamp("us"), pa.string(), pa.timestamp("us"), pa.int64(), pa.int64(), pa.decimal128(38, 4)], strict=True)])
    key, open_purchases = None, []  # (row, units left)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["customer_id"], row["stock_code"]) != key:
                key, open_purchases = (row["customer_id"], row["stock_code"]), []
            if not row["returned"]:
                open_purchases.append([row, row["units"]])
                continue
            left = row["units"]
            while left:
                purchase, units = open_purchases[-1] if open_purchases else (None, left)
                taken = min(left, units)
                left -= taken
                if purchase:
                    open_purchases[-1][1] -= taken
                    if not open_purchases[-1][1]:
                        open_purchases.pop()
                about = (purchase["invoice"], purchase["invoice_datetime"], taken, purchase["units"], purchase["revenue"]) if purchase else (None, None, taken, None, None)
                out.append((*key, row["invoice"], row["invoice_datetime"], *about))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def returns_to_purchases(clean: DataFrame) -> DataFrame:
    """A row for each return and purchase that it takes units from.

    Units that no purchase covers get a row without a purchase, so the rows of a
    return add up to its units. ``purchase_value`` is the units' share of what
    the purchase cost, ``days_to_return`` the calendar days between the two.
    """
    lines = clean.filter(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_datetime").isNotNull())
    events = checkpoint(
        lines.filter(valid_sale_condition() | F.coalesce(return_condition(), F.lit(False)))
        .groupBy(*_KEY, "invoice", "invoice_datetime", F.coalesce(return_condition(), F.lit(False)).alias("returned"))
        .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"), F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"))
        .filter(F.col("units") > 0)
    )
    returned = events.filter("returned").select(*_KEY).distinct()
    matches = (
        events.join(returned, list(_KEY), "left_semi")
        .repartition(*_KEY)
        .sortWithinPartitions(*_KEY, "invoice_datetime", "returned", F.asc_nulls_first("invoice"))
        .mapInArrow(_settle, _MATCHES)
    )
    return matches.select(
        *_KEY,
        "return_invoice",
        "returned_at",
        "purchase_invoice",
        "purchased_at",
        "units",
        (F.col("units") * to_double(F.col("revenue")) / F.col("purchase_units")).alias("purchase_value"),
        F.datediff("returned_at", "purchased_at").alias("days_to_return"),
    )
