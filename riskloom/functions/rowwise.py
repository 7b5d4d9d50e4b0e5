"""Row-wise statistics across columns. Nulls are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.scalar import missing_flag, ratio


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum pairwise to keep the expression tree shallow, even with many terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:])


def row_missing(values: Sequence[Column]) -> Column:
    """Count the null values in each row."""
    return _pairwise_sum([missing_flag(value) for value in values])


def row_count(values: Sequence[Column]) -> Column:
    """Count the non-null values in each row."""
    return len(values) - row_missing(values)


def row_sum(values: Sequence[Column]) -> Column:
    """Return the row-wise sum, or 0 if all values are null."""
    return _pairwise_sum([F.coalesce(value, F.lit(0.0)) for value in values])


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, or null if all values are null."""
    return ratio(row_sum(values), row_count(values))


def row_std(values: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation, or null if fewer than two values are non-null."""
    mean, count = row_mean(values), row_count(values)
    return F.when(
        count > 1,
        F.sqrt(ratio(row_sum([(value - mean) ** 2 for value in values]), count - 1)),
    )


def row_min(values: Sequence[Column]) -> Column:
    """Return the row-wise minimum, or null if all values are null."""
    return F.least(*values) if len(values) > 1 else values[0]


def row_max(values: Sequence[Column]) -> Column:
    """Return the row-wise maximum, or null if all values are null."""
    return F.greatest(*values) if len(values) > 1 else values[0]
