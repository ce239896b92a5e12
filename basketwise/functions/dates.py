"""Parsing of the shop's invoice time text, ``M/D/YY H:MM``.

Accepted text is exactly month/day/year, one space, hour:minute, with 1-2
digit month, day and hour, a 2 digit minute and a 2 or 4 digit year. Two-digit
years 70-99 mean 1970-1999 and 00-69 mean 2000-2069. Anything else, and
dates or times that do not exist, parse to NULL; the row itself is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})\z"

# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 70


def invoice_time_matches(text: Column) -> Column:
    """True when the text has the accepted shape (whether or not the date exists)."""
    return text.rlike(INVOICE_TIME_PATTERN)


def parse_invoice_datetime(text: Column) -> Column:
    """Timestamp without zone for the invoice text, NULL when unreadable.

    One regular-expression test checks the shape; the fields are then cut
    out with plain substring operations, which is several times cheaper than
    extracting each field with its own regular expression.
    """
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    rest = F.substring_index(text, "/", -1)
    year_text = F.substring_index(rest, " ", 1)
    clock = F.substring_index(rest, " ", -1)
    hour = F.substring_index(clock, ":", 1)
    minute = F.substring_index(clock, ":", -1)
    year_num = year_text.cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num >= CENTURY_PIVOT, year_num + 1900)
        .otherwise(year_num + 2000)
    )
    ts = F.try_make_timestamp_ntz(
        year, month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"), F.lit(0)
    )
    return F.when(invoice_time_matches(text), ts)
