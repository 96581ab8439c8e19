"""Arithmetic column expressions, mainly exact integer division.

Published figures are rounded half away from zero, and floating point gets such ties wrong:
201 / 200 must give 1.01. These expressions use integers and decimals until the final cast.
A null operand or a zero divisor returns null, so one empty row cannot fail a large job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillshift.functions.columns import ColumnOrName, as_column

# Values up to this size can be multiplied by 200 without overflowing a 64-bit integer.
_MAX_SAFE_LONG_OPERAND = 4 * 10**16


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to a 38-digit decimal so that its products and differences do not overflow."""
    return as_column(value).cast("decimal(38,0)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a decimal rounded to two places."""
    return _rounded_quotient(as_column(numerator), as_column(denominator), steps=100)


def rounded_integer_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient rounded to the nearest bigint."""
    return _rounded_quotient(
        as_column(numerator), as_column(denominator), steps=1
    ).cast("bigint")


def truncated_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a bigint, truncated towards zero."""
    return F.call_function("div", numerator, F.nullifzero(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return ratio(to_wide_decimal(part) * 100, total).cast("double")


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from `old` to `new`, rounded to two decimal places."""
    return percent(to_wide_decimal(new) - as_column(old), old)


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp the value to [-limit, limit], preserving nulls."""
    value_col = as_column(value)
    return (
        F.when(value_col > limit, limit)
        .when(value_col < -limit, -limit)
        .otherwise(value_col)
    )


def _rounded_quotient(numerator: Column, denominator: Column, steps: int) -> Column:
    """Return the quotient rounded to a multiple of 1 / `steps`.

    Decimal division costs about ten times as much as 64-bit division, so it is used only for
    rows whose operands would overflow 64 bits.
    """

    def divide_and_round(dividend: Column, divisor: Column) -> Column:
        # trunc(2x) - trunc(x) rounds x half away from zero.
        doubled_quotient = F.call_function("div", dividend * (2 * steps), divisor)
        quotient = F.call_function("div", dividend * steps, divisor)
        return (doubled_quotient - quotient) * F.lit(Decimal(1) / steps)

    fits_in_long = numerator.between(
        -_MAX_SAFE_LONG_OPERAND, _MAX_SAFE_LONG_OPERAND
    ) & denominator.between(-_MAX_SAFE_LONG_OPERAND, _MAX_SAFE_LONG_OPERAND)
    remainder = to_wide_decimal(numerator) % denominator
    integer_part = ((numerator - remainder) / denominator).cast("decimal(30,0)")
    return (
        F.when(denominator == 0, None)
        .when(
            fits_in_long,
            divide_and_round(numerator.cast("bigint"), denominator.cast("bigint")),
        )
        .otherwise(integer_part + divide_and_round(remainder, denominator))
    )
