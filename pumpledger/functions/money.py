"""Price arithmetic. Sums use decimals so that results are independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, try_divide

from pumpledger.schemas import POUNDS


def pence_to_pounds(pence: Column) -> Column:
    """Convert pence to pounds, rounding half away from zero to two decimal places.

    Accepts any decimal expression, including aggregates.
    """
    return (pence * lit(Decimal("0.01"))).cast(POUNDS)


def decimal_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` with enough decimal places to round once downstream, or null if ``count`` is 0."""
    return try_divide(total.cast("decimal(22,3)"), count.cast("decimal(15,0)"))


def double_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0."""
    return try_divide(total.cast("double"), count)


def clamp(value: Column, low: float, high: float) -> Column:
    """Cast ``value`` to double and clamp it to ``[low, high]``."""
    return least(greatest(value.cast("double"), lit(float(low))), lit(float(high)))
