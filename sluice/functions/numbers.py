"""Number parsing and rounding with the semantics the jobs promise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import strip_space

# An optional sign, digits, and optionally a '.' followed by digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_decimal(col: Column) -> Column:
    """Double from text such as '3.0', '-125000' or ' 4 '; NULL for anything else.

    Never fails: text like 'two', '12,500', '5%', 'NaN' or '' becomes NULL.
    """
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round the double to ``digits`` decimals, halves to even on the scaled value."""
    if digits == 0:
        return F.rint(col)
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, lower: Column, upper: Column) -> Column:
    """Clip to [lower, upper]; a NULL value stays NULL."""
    return (F.when(col.isNull(), col)
            .when(col < lower, lower)
            .when(col > upper, upper)
            .otherwise(col))
