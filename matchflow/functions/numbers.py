"""Numeric helpers for missing values, exact monetary amounts and binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 2)


def present(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.expr(f"nanvl(double(`{column}`), NULL)")


def percentage(part: Column, total: Column, places: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even if ``places`` is given.

    Both are counts or monetary amounts. Using a single division of whole numbers keeps
    floating-point error from hiding exact rounding ties.
    """
    ratio = F.try_divide((part * 100).cast("double"), total.cast("double"))
    return ratio if places is None else F.bround(ratio, places)


def round_mean_of_ratios(mean: Column, places: int) -> Column:
    """Round half to even after removing the floating-point error accumulated by summing ratios."""
    return F.bround(F.round(mean, 14), places)


def bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the value's zero-based equal-width bin index; ``high`` falls in the last bin."""
    if low == high:
        return F.when(value.isNotNull(), 0)
    index = F.floor(num_bins * (value - low) / (high - low))
    return F.when(index >= num_bins, num_bins - 1).otherwise(index).cast("int")
