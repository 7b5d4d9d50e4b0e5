"""Arithmetic for feature formulas. An undefined result is null, never NaN, infinity or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.0


def replace_non_finite(value: Column, otherwise: float | None = None) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinite values with ``otherwise``."""
    double_value = value.cast("double")
    return F.when(F.abs(double_value) < float("inf"), double_value).otherwise(otherwise)


def sentinel_as_null(value: Column, sentinel: float) -> Column:
    """Replace a sentinel value meaning "not applicable" with null."""
    return F.when(value != sentinel, value)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def missing_flag(value: Column) -> Column:
    """Return 1 if ``value`` is null, otherwise 0."""
    return value.isNull().cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero or the result is not finite."""
    return replace_non_finite(F.try_divide(numerator, denominator))


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, which is still defined when the denominator is zero."""
    return ratio(numerator, denominator + 1.0)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``ln(1 + smoothed_ratio)`` to compress the long tail of ratios between amounts."""
    return F.log1p(smoothed_ratio(numerator, denominator))


def square_root(value: Column) -> Column:
    """Return the square root, or null for a negative value."""
    return F.when(value >= 0, F.sqrt(value))


def clip(
    value: Column, lowest: float = float("-inf"), highest: float = float("inf")
) -> Column:
    """Clip ``value`` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return (
        F.when(value <= lowest, lowest).when(value >= highest, highest).otherwise(value)
    )


def years_ago(day_offset: Column) -> Column:
    """Convert a negative day offset to a positive number of years."""
    return (0.0 - day_offset) / DAYS_PER_YEAR
