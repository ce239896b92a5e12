"""Column expressions shared by the operators (all JVM-side built-ins)."""

from basketwise.functions.dates import (
    INVOICE_TIME_PATTERN,
    invoice_time_matches,
    parse_invoice_datetime,
)
from basketwise.functions.labels import rank_label
from basketwise.functions.numeric import (
    half_up_ratio,
    mean_of_hundredths,
    pct_half_up,
    pct_hundredths,
    round2,
    to_double,
)
from basketwise.functions.text import is_cancelled, trim_spaces_to_null

__all__ = [
    "INVOICE_TIME_PATTERN",
    "invoice_time_matches",
    "parse_invoice_datetime",
    "rank_label",
    "half_up_ratio",
    "mean_of_hundredths",
    "pct_half_up",
    "pct_hundredths",
    "round2",
    "to_double",
    "is_cancelled",
    "trim_spaces_to_null",
]
