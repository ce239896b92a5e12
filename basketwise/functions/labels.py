"""Display labels for ranked products."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_PRODUCT = "Unknown product"
LABEL_RANK_WIDTH = 3
LABEL_DESCRIPTION_CHARS = 35


def rank_label(
    rank: Column,
    code: Column,
    description: Column,
    width: int = LABEL_RANK_WIDTH,
    max_chars: int = LABEL_DESCRIPTION_CHARS,
) -> Column:
    """'007. 20723F - DESCRIPTION': zero-padded rank, code and a cut description.

    The rank is padded to ``width`` digits and never cut (1234 stays 1234);
    the description keeps its first ``max_chars`` characters, or reads
    'Unknown product'.
    """
    digits = rank.cast("string")
    padded = F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0")
    desc = F.substring(F.coalesce(description, F.lit(UNKNOWN_PRODUCT)), 1, max_chars)
    return F.concat(padded, F.lit(". "), code, F.lit(" - "), desc)
