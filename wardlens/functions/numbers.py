"""Numeric expressions that safely handle null, NaN, infinity and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT32_MAX = 3.4028235e38


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates skip it and it does not compare as the largest."""
    return F.nanvl(value, F.lit(None).cast("double"))


def nan_to_num(value: Column) -> Column:
    """Replace null and NaN with 0, and infinities with ``FLOAT32_MAX`` of the same sign."""
    filled = F.coalesce(nan_to_null(value), F.lit(0.0))
    return F.when(
        F.abs(value) == float("inf"), F.signum(value) * FLOAT32_MAX
    ).otherwise(filled)


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def positive_class_weight(positives: Column, negatives: Column) -> Column:
    """Return the class weight that balances a label's positive examples against its negatives."""
    return negatives / (positives + 1e-6)


def format_metric(value: Column, digits: int, percent: bool = False) -> Column:
    """Round a metric half to even for display, or format it as a percentage such as ``7.3%``."""
    if percent:
        return F.when(value.isNotNull(), F.format_string(f"%.{digits}f%%", value * 100))
    return F.bround(value, digits)
