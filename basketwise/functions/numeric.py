"""Exact rounding for money and percentages.

Spark keeps at most six fractional digits when it divides two wide decimals,
which can round a percentage twice. Percentages are therefore computed in
integer arithmetic: values are scaled by 10^4 (money has at most four
decimals) and hundredths of a percent come from one exact integral division,
which rounds half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _scaled(col: Column) -> Column:
    """Value times 10^4 as a wide integer decimal (exact for up to 4 decimals)."""
    return (col.cast("decimal(38,4)") * F.lit(10000)).cast(_WIDE)


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative wide integers, exact."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def half_up_ratio(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for wide integers; NULL when den is 0."""
    sign = F.signum(num) * F.signum(den)
    an = F.abs(num)
    ad = F.abs(den)
    q = _int_div((an * F.lit(2) + ad).cast(_WIDE), (ad * F.lit(2)).cast(_WIDE))
    return F.when(ad != 0, (q * sign.cast(_WIDE)).cast("long"))


def pct_hundredths(numerator: Column, denominator: Column) -> Column:
    """round(100 * n / d, 2) expressed in hundredths of a percent, as a long."""
    n = _scaled(numerator)
    d = _scaled(denominator)
    return half_up_ratio((n * F.lit(10000)).cast(_WIDE), d)


def pct_half_up(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half away from zero to 2 places, as a double.

    NULL when the denominator is 0 or either side is NULL.
    """
    return pct_hundredths(numerator, denominator).cast("double") / F.lit(100.0)


def mean_of_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Mean of values given in hundredths, rounded half away from zero to 2 places."""
    return half_up_ratio(
        total_hundredths.cast(_WIDE), count.cast(_WIDE)
    ).cast("double") / F.lit(100.0)


def round2(col: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places, as a double."""
    return F.round(col.cast("decimal(38,4)"), 2).cast("double")


def to_double(col: Column) -> Column:
    """Finished money value as a double (exact decimal cast once at the end)."""
    return col.cast("double")
