"""Number parsing and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent ('1e-05').
# Junk such as 'abc', '1,5', '< 0.5', 'NaN' or '' does not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double, or NULL when the space-trimmed text is not a decimal number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Text to an integer type, or NULL when it is not a whole number or overflows."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round a double half up to ``scale`` places as a decimal; NULL when too large.

    Spark converts a double to decimal through its shortest text form, so 1.005
    becomes 1.01 rather than 1.00.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def round_half_up_steps(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` in whole units of 10**-scale, rounded half up, exactly.

    Both arguments must be non-negative integer columns.  Rounding is done in
    integer arithmetic, floor((2 * unit * n + d) / (2 * d)), so neither a binary
    fraction nor an intermediate decimal scale can tip a value lying just under
    a half.  A zero or NULL denominator gives NULL.
    """
    unit = 10**scale
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    top = num * F.lit(2 * unit) + den
    bottom = den * F.lit(2)
    # top - (top mod bottom) is a multiple of bottom, so this quotient is exact.
    return F.when(den > 0, ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)"))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, as a double."""
    return round_half_up_steps(numerator, denominator, scale).cast("double") / F.lit(float(10**scale))
