"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces_to_null(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces; an empty result becomes NULL.

    Spark's ``trim`` removes only the space character, so tabs, no-break spaces
    and inner spaces survive, as the clean layer requires.
    """
    trimmed = F.trim(col)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


# Invoice numbers of cancellations start with this letter, in either case.
CANCEL_PREFIX = "C"


def is_cancelled(invoice: Column, prefix: str = CANCEL_PREFIX) -> Column:
    """True when the invoice number starts with the cancellation prefix, in either case."""
    if len(prefix) == 1:
        return F.substring(invoice, 1, 1).isin(prefix.upper(), prefix.lower())
    return F.lower(F.substring(invoice, 1, len(prefix))) == F.lit(prefix.lower())
