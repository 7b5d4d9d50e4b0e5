"""Standardise features using the training mean and population standard deviation.

MLlib's scaler uses the sample standard deviation and maps every value of a constant column to zero,
including unseen values. These scalers only centre constant columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal_sql, double_sql, number_sql
from riskloom.functions.packed import unpivot_numeric
from riskloom.stage import Fitted, Unfitted


def _compute_scaling_params(values_df: DataFrame) -> tuple[list[float], list[float]]:
    is_constant = "min(value) <=> max(value)"
    params_df = values_df.groupBy("position").agg(
        F.expr(f"if({is_constant}, coalesce(min(value), 0D), avg(value)) AS centre"),
        F.expr(
            f"if({is_constant} OR stddev_pop(value) = 0, 1D, stddev_pop(value)) AS scale"
        ),
    )
    rows = sorted(params_df.collect())
    if not rows:
        raise ValueError("a scaling cannot be learned from an empty table")
    return [row.centre for row in rows], [row.scale for row in rows]


@dataclass(eq=False)
class Standardizer(Unfitted):
    """Fit scaling parameters for the given numeric columns."""

    columns: Sequence[str]

    def _fit(self, train_df: DataFrame) -> StandardizerModel:
        return StandardizerModel(
            self.columns,
            *_compute_scaling_params(unpivot_numeric(train_df, self.columns)),
        )


@dataclass(eq=False)
class StandardizerModel(Fitted):
    """Replace the given columns with their standardised values."""

    columns: Sequence[str]
    centres: Sequence[float]
    scales: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(
                    f"({number_sql(name)} - {double_sql(centre)}) / {double_sql(scale)}"
                )
                for name, centre, scale in zip(self.columns, self.centres, self.scales)
            }
        )


@dataclass(eq=False)
class ArrayStandardizer(Unfitted):
    """Fit scaling parameters for each element of an array column."""

    column: str = "features"

    def _fit(self, train_df: DataFrame) -> ArrayStandardizerModel:
        values_df = train_df.select(
            F.posexplode(self.column).alias("position", "value")
        )
        return ArrayStandardizerModel(self.column, *_compute_scaling_params(values_df))


@dataclass(eq=False)
class ArrayStandardizerModel(Fitted):
    """Replace the elements of an array column with their standardised values."""

    column: str
    centres: Sequence[float]
    scales: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        centres = F.expr(array_literal_sql(self.centres))
        scales = F.expr(array_literal_sql(self.scales))
        return df.withColumn(
            self.column,
            F.transform(self.column, lambda x, i: (x - centres[i]) / scales[i]),
        )
