"""Exact ratios and sums. All rounding is half away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"
CREDITS_TYPE = "decimal(38,6)"


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, times: int = 1
) -> Column:
    """Return `times * numerator / denominator` as a double rounded to `scale` decimals, or null for a zero divisor.

    Decimal division already rounds, so rounding its result would turn 1.0049996 into 1.005000 and then
    1.01. Integer division avoids this double rounding by truncating the quotient at one extra digit.
    Inputs may have up to six decimal places.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = as_column(numerator).cast(CREDITS_TYPE) * (times * scale_factor)
    truncated = F.call_function(
        "div", scaled, F.nullifzero(as_column(denominator).cast(CREDITS_TYPE))
    )
    return F.round(truncated, -1) / scale_factor


def percent(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    return ratio(part, total, scale, times=100)


def whole(value: ColumnOrName, unit: int = 1) -> Column:
    """Round `value / unit` to the nearest integer."""
    return F.round(as_column(value).cast("decimal(28,6)") / unit).cast("bigint")


def money_sum(value: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(value)).cast(MONEY_TYPE)


def credit_sum(value: ColumnOrName) -> Column:
    """Sum credits, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(value)).cast(CREDITS_TYPE)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), as_column(value))
