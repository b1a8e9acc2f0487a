"""Text normalisation for lookups and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultledger.functions.rounding import round_half_even

# All Unicode whitespace characters; the ideographic space, U+3000, has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def fold(text: Column | str) -> Column:
    """Lowercase the text and trim Unicode whitespace. Internal whitespace and accents are preserved."""
    return F.btrim(F.lower(text), F.lit(WHITESPACE))


def format_decimal(value: Column, places: int) -> Column:
    """Format a number with thousands separators and fixed decimal places, such as ``1,234.5``."""
    return F.format_number(round_half_even(value, places), places)


def percent_label(share: Column, places: int = 0) -> Column:
    """Format a fraction as a percentage, such as ``12%``. Returns null for null input."""
    return F.concat(
        format_decimal(round_half_even(share, places + 2) * 100, places), F.lit("%")
    )
