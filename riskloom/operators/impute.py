"""Missing-value imputation, with the strategy chosen by each column's missing rate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.columns import (
    unpivot_by_position,
    column,
    double_sql,
    number_sql,
    quote,
)
from riskloom.functions.packed import (
    unpacked_column_names,
    is_packed,
    get_element_names,
    unpivot_numeric,
    unpacked_numeric_names,
    numeric_array_sql,
    pack_column,
)
from riskloom.functions.scalar import sentinel_as_null
from riskloom.operators.quantiles import SKETCH_ACCURACY, quantiles_by_column
from riskloom.session import run_concurrently
from riskloom.sources.reports import create_small_dataframe
from riskloom.stage import Fitted, Unfitted

DROP = "drop"


class ColumnImputation(NamedTuple):
    """The fitted imputation strategy and fill value for one column."""

    column_name: str
    missing_rate: float
    strategy: str
    fill_number: float | None = None
    fill_text: str | None = None


@dataclass(eq=False)
class SentinelsAsNull(Fitted):
    """Replaces each configured column's "not applicable" sentinel value with null."""

    sentinels: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: sentinel_as_null(column(name), value)
                for name, value in self.sentinels.items()
            }
        )


@dataclass(eq=False)
class TieredImputer(Unfitted):
    """Fits an imputation for every column, even complete ones, since they may have missing values in new data.

    Numeric columns use the median at low missing rates. At higher rates they use the minimum minus one,
    so a model can distinguish imputed from observed values. Mostly missing numeric columns are dropped.
    All other columns are treated as strings and use the mode, or ``unknown`` at higher missing rates.

    ``columns`` defaults to all columns not in ``exclude``. With ``approximate``, medians are estimated
    from a quantile sketch during the first pass.
    """

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    rare_rate: float = 0.1
    drop_rate: float = 0.8
    unknown: str = "UNKNOWN"
    approximate: bool = False

    def _fit(self, train: DataFrame) -> ImputerModel:
        names = [
            c
            for c in (
                unpacked_column_names(train) if self.columns is None else self.columns
            )
            if c not in self.exclude
        ]
        all_numeric = set(unpacked_numeric_names(train))
        numeric_cols = [c for c in names if c in all_numeric]
        text_cols = [c for c in names if c not in all_numeric]
        (n_rows, numeric_stats), text_stats = run_concurrently(
            train.sparkSession,
            lambda: self._measure_numbers(train, numeric_cols),
            lambda: _compute_counts_and_modes(train, text_cols),
        )
        if n_rows == 0:
            raise ValueError("fills cannot be learned from an empty table")
        return ImputerModel(
            [
                (
                    self._number_fill(name, n_rows, *numeric_stats[name])
                    if name in all_numeric
                    else self._text_fill(name, n_rows, *text_stats.get(name, (0, None)))
                )
                for name in names
            ]
        )

    def _measure_numbers(
        self, train: DataFrame, names: Sequence[str]
    ) -> tuple[int, dict[str, tuple]]:
        """Return the row count and each column's non-missing count, minimum and, where needed, median."""
        if not names:
            return train.count(), {}
        approx_median = (
            F.percentile_approx("value", 0.5, SKETCH_ACCURACY)
            if self.approximate
            else F.lit(None)
        )
        agg_exprs = F.count("*"), F.count("value"), F.min("value"), approx_median
        rows = (
            unpivot_numeric(train, names).groupBy("position").agg(*agg_exprs).collect()
        )
        n_rows = rows[0][1] if rows else 0
        stats = {names[row[0]]: row[2:] for row in rows}
        if n_rows and not self.approximate:
            median_cols = [
                name
                for name in names
                if (n_rows - stats[name][0]) / n_rows < self.rare_rate
            ]
            for name, (_, [median]) in quantiles_by_column(
                train, median_cols, [0.5]
            ).items():
                stats[name] = (*stats[name][:2], median)
        return n_rows, stats

    def _number_fill(
        self, name: str, n_rows: int, n_values: int, min_value: float, median: float
    ) -> ColumnImputation:
        missing_rate = (n_rows - n_values) / n_rows
        if missing_rate >= self.drop_rate or n_values == 0:
            return ColumnImputation(name, missing_rate, DROP)
        if missing_rate < self.rare_rate:
            return ColumnImputation(name, missing_rate, "median", fill_number=median)
        return ColumnImputation(
            name, missing_rate, "min_minus_1", fill_number=min_value - 1
        )

    def _text_fill(
        self, name: str, n_rows: int, n_values: int, mode: str | None
    ) -> ColumnImputation:
        missing_rate = (n_rows - n_values) / n_rows
        if missing_rate <= self.rare_rate and n_values > 0:
            return ColumnImputation(name, missing_rate, "mode", fill_text=mode)
        return ColumnImputation(name, missing_rate, "unknown", fill_text=self.unknown)


def _compute_counts_and_modes(
    train: DataFrame, names: Sequence[str]
) -> dict[str, tuple[int, str]]:
    """Return each column's non-null count and mode, breaking ties by the smallest value."""
    if not names:
        return {}
    counts = (
        unpivot_by_position(train, [f"string({quote(name)})" for name in names])
        .dropna()
        .groupBy("position", "value")
        .count()
    )
    mode = F.min(F.struct(-F.col("count"), "value"))["value"]
    return {
        names[row[0]]: row[1:]
        for row in counts.groupBy("position").agg(F.sum("count"), mode).collect()
    }


@dataclass(eq=False)
class ImputerModel(Fitted):
    """Imputes in a single projection. Imputed numeric columns become doubles; unfitted columns pass through."""

    fills: Sequence[ColumnImputation]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.fills = [ColumnImputation(*imputation) for imputation in self.fills]

    @property
    def kept(self) -> list[str]:
        """The names of the imputed columns."""
        return [
            imputation.column_name
            for imputation in self.fills
            if imputation.strategy != DROP
        ]

    @property
    def dropped(self) -> list[str]:
        """The names of the dropped columns."""
        return [
            imputation.column_name
            for imputation in self.fills
            if imputation.strategy == DROP
        ]

    def plan(self, spark: SparkSession) -> DataFrame:
        """Return the imputation plan as a DataFrame with one row per column."""
        schema = "column_name string, missing_rate double, strategy string, fill_number double, fill_text string"
        return create_small_dataframe(spark, self.fills, schema)

    def _transform(self, df: DataFrame) -> DataFrame:
        missing_cols = set(self.kept).difference(unpacked_column_names(df))
        if missing_cols:
            raise ValueError(
                f"columns that were there in training are absent: {sorted(missing_cols)}"
            )
        imputations = {imputation.column_name: imputation for imputation in self.fills}
        projection = []
        for field in df.schema:
            name, imputation = field.name, imputations.get(field.name)
            if is_packed(field) and not imputations.keys().isdisjoint(
                get_element_names(field)
            ):
                projection.append(_impute_packed_column(df, field, imputations))
            elif imputation is None:
                projection.append(F.expr(quote(name)))
            elif imputation.fill_text is not None:
                projection.append(
                    F.coalesce(
                        column(name).cast("string"), F.lit(imputation.fill_text)
                    ).alias(name)
                )
            elif imputation.fill_number is not None:
                imputed_sql = f"coalesce({number_sql(name)}, {double_sql(imputation.fill_number)})"
                projection.append(F.expr(f"{imputed_sql} AS {quote(name)}"))
        return df.select(*projection)


def _impute_packed_column(
    df: DataFrame, field: StructField, imputations: dict[str, ColumnImputation]
) -> Column:
    output_names = [
        name
        for name in get_element_names(field)
        if name not in imputations or imputations[name].strategy != DROP
    ]
    fill_values = np.array(
        [
            imputations[name].fill_number if name in imputations else None
            for name in output_names
        ],
        float,
    )

    # Spark interprets higher-order functions per element, which is several times slower than an Arrow UDF.
    @F.arrow_udf("array<double>")
    def fill_missing(arrays: pa.Array) -> pa.Array:
        values = (
            arrays.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(arrays), len(fill_values))
        )
        values = np.where(np.isfinite(values), values, fill_values).ravel()
        offsets = np.arange(len(arrays) + 1, dtype=np.int32) * len(fill_values)
        return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))

    return pack_column(
        fill_missing(F.expr(numeric_array_sql(df, output_names))),
        field.name,
        output_names,
    )
