"""Exact decimal rates and means, rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int, decimal_type: str) -> Column:
    """Round a decimal half away from zero and give it the stated type."""
    return F.round(col, places).cast(decimal_type)


def pct_half_up(num: Column, den: Column, places: int = 2,
                decimal_type: str = "decimal(5,2)") -> Column:
    """``round(100 * num / den, places)`` computed in decimal arithmetic.

    Null when the denominator is zero or null.  The quotient is exact to at
    least 14 places before rounding, so halves round the same way as exact
    arithmetic would.
    """
    ratio = F.try_divide(num.cast("decimal(20,0)") * F.lit(100), den.cast("decimal(20,0)"))
    return F.round(ratio, places).cast(decimal_type)


def avg_half_up(total: Column, count: Column, places: int = 2,
                decimal_type: str = "decimal(15,2)") -> Column:
    """Mean of a decimal column as ``round(sum / count, places)``.

    Spark's own ``avg`` on decimals stops at 6 places before a later round,
    which can round a value twice; dividing the exact sum avoids that.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), places).cast(decimal_type)
