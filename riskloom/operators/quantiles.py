"""Exact and approximate quantiles for whole columns and very large groups.

The exact quantile ``q`` of ``n`` sorted values is linearly interpolated at the zero-based position
``q * (n - 1)``. Approximate quantiles use a mergeable sketch and take one pass instead of two.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.packed import unpivot_numeric
from riskloom.operators.ordering import order_statistics

# The sketch's rank error is at most n / accuracy.
SKETCH_ACCURACY = 10_000


def quantile_of_sorted(values: Column, probability: float) -> Column:
    """Return the quantile of a sorted array that contains no nulls, or null if the array is empty."""
    position = (F.size(values) - 1) * F.lit(Decimal(str(probability)))
    lower, upper = (
        F.get(values, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position % 1).cast("double")


def group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    approximate: bool = False,
) -> DataFrame:
    """Return quantiles of the ``value`` column per group as ``(*group_cols, n_values, quantiles)``.

    Nulls are ignored, and all-null groups are omitted. Groups can be arbitrarily large.
    """
    if approximate:
        approx_quantiles = F.percentile_approx(
            "value", [float(q) for q in probabilities], SKETCH_ACCURACY
        )
        non_null_df = df.filter(F.col("value").isNotNull())
        return non_null_df.groupBy(*group_cols).agg(
            F.count("*").alias("n_values"), approx_quantiles.alias("quantiles")
        )

    # Use decimal arithmetic so integer positions are not affected by floating-point error.
    positions = f"transform(array({', '.join(f'{q}BD' for q in probabilities)}), level -> (n_values - 1) * level)"
    order_stats = order_statistics(
        df,
        group_cols,
        f"flatten(transform({positions}, p -> array(floor(p), ceil(p))))",
    )
    lower = "value_at[bigint(floor(p))]"
    upper = "value_at[bigint(ceil(p))]"
    quantiles = F.expr(
        f"transform({positions}, p -> {lower} + ({upper} - {lower}) * double(p % 1)) AS quantiles"
    )
    return order_stats.select(*group_cols, "n_values", quantiles)


def quantiles_by_column(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    approximate: bool = False,
) -> dict[str, tuple[int, list[float | None]]]:
    """Return each column's finite-value count and quantiles, computing all columns in the same passes."""
    rows = (
        group_quantiles(
            unpivot_numeric(df, columns), ["position"], probabilities, approximate
        ).collect()
        if columns
        else []
    )
    defaults = {name: (0, [None] * len(probabilities)) for name in columns}
    return defaults | {
        columns[row.position]: (row.n_values, row.quantiles) for row in rows
    }
