"""Named statistics that a rollup can compute in addition to its defaults."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lineage import checkpoint
from riskloom.operators.quantiles import group_quantiles, quantile_of_sorted
from riskloom.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Statistic:
    """A named statistic computed over a group's values.

    ``aggregate`` maps the value column to an aggregate expression, for groups that fit in one task. To avoid
    failing or collecting a whole group on skewed data, a statistic must also define one of two hot-key forms:
    ``merged``, an aggregate expression with small partial results, or ``for_hot_keys``, which maps
    ``(key, value)`` rows to ``(key, result)`` rows. This module's factories derive them from a single definition.
    """

    name: str
    aggregate: Callable[[Column], Column]
    for_hot_keys: Callable[[DataFrame], DataFrame] | None = None
    merged: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.for_hot_keys is None and self.merged is None:
            raise ValueError(
                f"define {self.name!r} by mergeable, from_counts, from_quantiles or from_python"
            )


def mergeable_statistic(name: str, aggregate: Callable[[Column], Column]) -> Statistic:
    """Create a statistic with small partial aggregates, such as a sum, skewness or sketch."""
    return Statistic(name, aggregate, merged=aggregate)


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("key", "value").count()


def from_counts(name: str, aggregate: Callable[[Column, Column], Column]) -> Statistic:
    """Create a frequency-weighted statistic from ``aggregate(value, count)``.

    Hot keys are pre-aggregated to value counts across the cluster, so the aggregate sees each distinct value once.
    It must also accept the same value in multiple rows, as ``percentile`` with a frequency argument does.
    """

    def aggregate_hot_keys(values: DataFrame) -> DataFrame:
        return (
            _value_counts(values)
            .groupBy("key")
            .agg(aggregate(F.col("value"), F.col("count")).alias("result"))
        )

    return Statistic(
        name,
        lambda value: aggregate(value, F.lit(1).cast("bigint")),
        aggregate_hot_keys,
    )


MIN = mergeable_statistic("min", F.min)
MAX = mergeable_statistic("max", F.max)
MEAN = mergeable_statistic("mean", F.avg)
SUM = mergeable_statistic("sum", lambda value: F.coalesce(F.sum(value), F.lit(0)))
STD = mergeable_statistic("std", F.stddev_samp)
COUNT = mergeable_statistic("count", F.count)
NUNIQUE = Statistic(
    "nunique",
    lambda value: F.size(F.collect_set(value)).cast("bigint"),
    merged=F.count_distinct,
)


def _collect_sorted(value: Column) -> Column:
    return F.sort_array(F.collect_list(value.cast("double")))


def _as_doubles(values: DataFrame) -> DataFrame:
    return values.withColumn("value", F.col("value").cast("double"))


def from_quantiles(
    name: str, probabilities: Sequence[float], combine: Callable[..., Column]
) -> Statistic:
    """Create a statistic that applies ``combine`` to the exact quantiles at ``probabilities``."""

    def aggregate(value: Column) -> Column:
        return combine(
            *[
                quantile_of_sorted(_collect_sorted(value), probability)
                for probability in probabilities
            ]
        )

    def aggregate_hot_keys(values: DataFrame) -> DataFrame:
        result = combine(
            *[F.col("quantiles")[index] for index in range(len(probabilities))]
        )
        return group_quantiles(_as_doubles(values), ["key"], probabilities).select(
            "key", result.alias("result")
        )

    return Statistic(name, aggregate, aggregate_hot_keys)


def quantile(name: str, probability: float) -> Statistic:
    """Create a statistic for an exact, linearly interpolated quantile."""
    return from_quantiles(name, [probability], lambda value: value)


MEDIAN = quantile("p50", 0.5)
IQR = from_quantiles("iqr", [0.25, 0.75], lambda lower, upper: upper - lower)


def _median_abs_deviation(value: Column) -> Column:
    values = _collect_sorted(value)
    medians = F.array_repeat(quantile_of_sorted(values, 0.5), F.size(values))
    return quantile_of_sorted(
        F.sort_array(F.zip_with(values, medians, lambda x, median: F.abs(x - median))),
        0.5,
    )


def _hot_key_median_abs_deviation(values: DataFrame) -> DataFrame:
    medians_df = checkpoint(MEDIAN.for_hot_keys(values))
    joined_df = values.join(broadcast_if_small(medians_df, medians_df.count()), "key")
    return MEDIAN.for_hot_keys(
        joined_df.select("key", F.abs(F.col("value") - F.col("result")).alias("value"))
    )


MAD = Statistic("mad", _median_abs_deviation, _hot_key_median_abs_deviation)


def from_python(
    name: str,
    function: Callable[[pd.Series], float],
    for_hot_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> Statistic:
    """Create a statistic from a Python function of a group's sorted, non-null values. Empty groups yield null.

    The function needs the whole group in memory. Hot keys are shuffled as value counts, then expanded for
    the call at eight bytes per row. Provide ``for_hot_keys`` if that would use too much memory.
    """

    def apply_to_groups(groups: pd.Series) -> pd.Series:
        return pd.Series(
            [function(pd.Series(values)) if len(values) else None for values in groups],
            dtype="float64",
        )

    def apply_to_counts(values: pd.Series, counts: pd.Series) -> pd.Series:
        return apply_to_groups(map(np.repeat, values, counts))

    def aggregate_hot_keys(values: DataFrame) -> DataFrame:
        value_counts = F.sort_array(F.collect_list(F.struct("value", "count")))
        result = F.pandas_udf(apply_to_counts, "double")(
            value_counts["value"], value_counts["count"]
        )
        return (
            _value_counts(_as_doubles(values).dropna())
            .groupBy("key")
            .agg(result.alias("result"))
        )

    def aggregate(value: Column) -> Column:
        return F.pandas_udf(apply_to_groups, "double")(_collect_sorted(value))

    return Statistic(name, aggregate, for_hot_keys or aggregate_hot_keys)
