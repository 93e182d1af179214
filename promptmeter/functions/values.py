"""Typed readings of attribute text, and exact rounding.

Telemetry carries every value as text. Counts may arrive as ``12.7``, blank,
``NaN`` or junk; costs as float text such as ``5e-05``. These helpers read them
once, with NULL for anything unreadable, so junk never turns into zeros.

Rounding is half away from zero on exact decimal values: sums and ratios are
computed as decimals and only the rounded result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_TYPE = "decimal(28,12)"
COST_SUM_TYPE = "decimal(38,12)"


def count_value(text: Column) -> Column:
    """A 64-bit count from attribute text: trimmed, decimals truncated toward zero, junk NULL."""
    t = F.trim(text)
    as_long = t.try_cast("bigint")
    # The fraction is cut from the text: a cast to a decimal of fixed scale could round it up.
    whole = F.when(t.rlike(r"^[+-]?\d+\.\d*$"), F.substring_index(t, ".", 1)).when(t.rlike(r"^[+-]?\.\d+$"), F.lit("0"))
    exponent = F.when(whole.isNull(), t.try_cast("decimal(38,6)"))
    return F.coalesce(as_long, whole.try_cast("bigint"), exponent.try_cast("bigint"))


def cost_value(text: Column) -> Column:
    """A cost in dollars from float text, exponent form allowed; NULL when unreadable."""
    return text.try_cast(COST_TYPE)


def ieq(text: Column, value: str) -> Column:
    """Case-insensitive text equality (``lower(text) = value``)."""
    return F.lower(text) == F.lit(value.lower())


def ratio(num: Column, den: Column, num_type: str = "decimal(26,0)") -> Column:
    """Exact decimal ``num / den``; NULL when ``den`` is 0 or NULL.

    Integral numerators are carried as decimal(26,0) over a decimal(18,0)
    denominator, which leaves twelve fractional digits in Spark's decimal
    division; pass ``num_type=COST_SUM_TYPE`` for sums of costs.
    """
    return F.try_divide(num.cast(num_type), den.cast("decimal(18,0)"))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero and return a double (exact for decimal input)."""
    return F.round(value, places).cast("double")


def rounded_ratio(num: Column, den: Column, places: int, num_type: str = "decimal(26,0)") -> Column:
    """``round(num / den, places)`` computed exactly, as a double; NULL when den is 0."""
    return round_half_up(ratio(num, den, num_type), places)
