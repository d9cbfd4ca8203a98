"""Exact integer arithmetic that avoids the precision loss of floating-point division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round down, like Python's ``//``. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round up. The divisor must be positive."""
    return floor_div(dividend + divisor - 1, divisor)


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
