"""Quantile-based binning and outlier flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import band, bounded_band
from riskloom.functions.columns import column
from riskloom.functions.scalar import replace_non_finite, flag
from riskloom.operators.quantiles import group_quantiles, quantiles_by_column
from riskloom.stage import Fitted, Unfitted

MAX_GROUPS = 100


@dataclass(eq=False)
class QuantileBands(Unfitted):
    """Fits bin edges at the quantile ``levels`` of ``source`` in the training data.

    If ``bounded`` is set, the first and last levels are the outer bounds, and out-of-range values get no bin.
    """

    source: str
    output: str
    levels: Sequence[float]
    labels: Sequence[str | int]
    bounded: bool = False
    approximate: bool = False

    def _fit(self, train: DataFrame) -> Bands:
        _, edges = quantiles_by_column(
            train, [self.source], self.levels, self.approximate
        )[self.source]
        return Bands(self.source, self.output, edges, self.labels, self.bounded)


@dataclass(eq=False)
class Bands(Fitted):
    """Adds each row's bin label. Bins are right-closed."""

    source: str
    output: str
    edges: Sequence[float | None]
    labels: Sequence[str | int]
    bounded: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        bin_fn = bounded_band if self.bounded else band
        return df.withColumn(
            self.output,
            bin_fn(replace_non_finite(column(self.source)), self.edges, self.labels),
        )


@dataclass(eq=False)
class RelativeBands(Fitted):
    """Bins rows by the quantiles of the DataFrame being transformed, so no fitting is needed.

    ``per`` names a low-cardinality grouping column, such as a train/test indicator, and each group gets its
    own edges. A DataFrame without that column is treated as a single group.
    """

    source: str
    output: str
    levels: Sequence[float]
    labels: Sequence[str | int]
    per: str | None = None

    def frozen(self, df: DataFrame) -> BandsByGroup:
        """Compute bin edges from ``df`` and return a stage that reuses them without recomputing quantiles."""
        values = df.select(
            _group_column(df, self.per).alias("part"),
            replace_non_finite(column(self.source)).alias("value"),
        )
        groups = (
            group_quantiles(values, ["part"], self.levels)
            .limit(MAX_GROUPS + 1)
            .collect()
        )
        if len(groups) > MAX_GROUPS:
            raise ValueError(
                f"{self.per} divides the rows into more than {MAX_GROUPS} parts"
            )
        edges = [(row.part, row.quantiles) for row in groups]
        return BandsByGroup(self.source, self.output, edges, self.labels, self.per)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.frozen(df).transform(df)


def _group_column(df: DataFrame, group_col: str | None) -> Column:
    return column(group_col) if group_col in df.columns else F.lit(0)


@dataclass(eq=False)
class BandsByGroup(Fitted):
    """Bins rows using separate ``edges`` for each value of the ``per`` column. Rows in unseen groups get null."""

    source: str
    output: str
    edges: Sequence[tuple]
    labels: Sequence[str | int]
    per: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        label = F.when(F.lit(False), self.labels[0])
        for group, edges in self.edges:
            label = label.when(
                _group_column(df, self.per) == group,
                band(replace_non_finite(column(self.source)), edges, self.labels),
            )
        return df.withColumn(self.output, label)


@dataclass(eq=False)
class OutlierFlag(Unfitted):
    """Fits an upper outlier threshold at the ``level`` quantile of ``source`` in the training data."""

    source: str
    output: str
    level: float = 0.99

    def _fit(self, train: DataFrame) -> AboveThreshold:
        _, [threshold] = quantiles_by_column(train, [self.source], [self.level])[
            self.source
        ]
        return AboveThreshold(self.source, self.output, threshold)


@dataclass(eq=False)
class AboveThreshold(Fitted):
    """Adds a flag that is 1 for values strictly above the threshold and 0 otherwise, including missing values."""

    source: str
    output: str
    threshold: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.output, flag(replace_non_finite(column(self.source)) > self.threshold)
        )
