"""Column expressions for per-bar price calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, try_divide, when

OVERBOUGHT_ABOVE, OVERSOLD_BELOW = 70, 30

# Two values are treated as equal if they differ by at most this fraction of their magnitude.
RELATIVE_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def simple_return(price: Column | str, base: Column | str) -> Column:
    """Return the fractional change from ``base`` to ``price``, or null if either is null or ``base`` is zero."""
    return try_divide(price, base) - 1


def percent_change(price: Column | str, base: Column | str) -> Column:
    """Return :func:`simple_return` as a percentage."""
    return simple_return(price, base) * 100


def gain(change: Column) -> Column:
    """Return the change if it is positive, otherwise zero."""
    return when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of the change if it is negative, otherwise zero."""
    return when(change < 0, -change).otherwise(0.0)


def relative_strength(gains: Column, losses: Column) -> Column:
    """Compute the relative strength index (RSI), from 0 to 100. A window with no losses yields 100."""
    return when(losses == 0, 100.0).otherwise(100 * try_divide(gains, gains + losses))


def rsi_zone(rsi: Column) -> Column:
    """Classify an RSI value as ``overbought`` or ``oversold``, or return null if it is neither."""
    return when(rsi > OVERBOUGHT_ABOVE, "overbought").when(
        rsi < OVERSOLD_BELOW, "oversold"
    )


def position_vs_average(price: Column, average: Column) -> Column:
    """Classify a price as ``above`` or ``below`` its average, or return null if within floating-point tolerance."""
    tolerance = RELATIVE_TOLERANCE * F.abs(average)
    return when(price - average > tolerance, "above").when(
        average - price > tolerance, "below"
    )


def nearly_equal(left: Column, right: Column) -> Column:
    """Check whether two values are both null or equal within floating-point tolerance."""
    is_close = F.abs(left - right) <= RELATIVE_TOLERANCE * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(is_close, left.eqNullSafe(right))


def bar_range() -> Column:
    """Return a bar's high price minus its low price."""
    return col("high_price") - col("low_price")
