"""Categorical encoders that convert string columns to numbers using a vocabulary fitted on training data.

Strings are compared exactly and ordered by code point. Impute first: nulls are treated as unseen categories.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    unpivot_by_position,
    column,
    column_name_at,
    quote,
    text_columns,
)
from riskloom.functions.scalar import flag
from riskloom.operators.lineage import checkpoint, store
from riskloom.operators.ordering import with_exclusive_prefix_sum
from riskloom.operators.skew import JOINED_ROWS, find_hot_keys
from riskloom.sources.reports import create_small_dataframe
from riskloom.stage import Fitted, Unfitted

# Replacements used to sanitize indicator column names, applied in this order.
NAME_REPLACEMENTS = (
    (" ", "_"),
    ("-", "_"),
    (":", ""),
    ("_/", ""),
    ("/", "_"),
    (".", "_"),
    (",", "_"),
)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, n_rows)`` for each distinct non-null value of the given string columns."""
    values = unpivot_by_position(df, map(quote, columns)).dropna()
    counts = values.groupBy("position", "value").agg(F.count("*").alias("n_rows"))
    return counts.select(
        column_name_at(columns).alias("column_name"),
        F.col("value").cast("string").alias("category"),
        "n_rows",
    )


def unseen_values(
    train: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``(column_name, category, n_rows)`` for categories present in ``other`` but not in ``train``."""
    return category_counts(other, columns).join(
        category_counts(train, columns), ["column_name", "category"], "anti"
    )


@dataclass(eq=False)
class LabelEncoder(Unfitted):
    """Assigns consecutive zero-based codes to each column's categories, in sorted order.

    Vocabularies with at most ``held_values`` categories are kept in memory in the model. For larger ones,
    only the frequent categories are kept in memory and the rest are stored in a lookup table. Frequent
    categories bypass the join to that table, so the join has no hot keys.
    """

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    held_values: int = 1_000
    fail_on_unseen: bool = False

    def _fit(self, train: DataFrame) -> LabelEncoderModel:
        names = (
            text_columns(train, self.exclude)
            if self.columns is None
            else list(self.columns)
        )
        counts = checkpoint(category_counts(train, names))
        totals = (
            counts.groupBy("column_name").agg(F.count("*"), F.sum("n_rows")).collect()
        )
        sizes = dict.fromkeys(names, 0) | {name: size for name, size, _ in totals}
        ranked = with_exclusive_prefix_sum(
            counts.withColumn("one", F.lit(1)),
            ["column_name"],
            "category",
            "one",
            max(sizes.values(), default=0),
        )
        vocabulary = ranked.select(
            "column_name", "category", F.col("total_before").alias("code"), "n_rows"
        )

        high_cardinality_cols = [
            name for name in names if sizes[name] > self.held_values
        ]
        max_rows = max((n_rows for _, _, n_rows in totals), default=0)
        is_rare = F.col("column_name").isin(high_cardinality_cols) & (
            F.col("n_rows") <= max_rows // self.held_values
        )
        codes = {name: {} for name in names}
        for row in vocabulary.filter(~is_rare).collect():
            codes[row.column_name][row.category] = row.code
        rare_codes = (
            store(vocabulary.filter(is_rare).drop("n_rows"))
            if high_cardinality_cols
            else None
        )
        return LabelEncoderModel(codes, sizes, rare_codes, self.fail_on_unseen)


@dataclass(eq=False)
class LabelEncoderModel(Fitted):
    """Replaces categories with their codes. By default, unseen categories are encoded as the vocabulary size."""

    codes: dict[str, dict[str, int]]
    sizes: dict[str, int]
    rare_codes: DataFrame | None = None
    fail_on_unseen: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        in_memory_cols = [
            name for name, codes in self.codes.items() if len(codes) == self.sizes[name]
        ]
        encoded = df.withColumns(
            {
                name: self._or_unseen(name, self._held_code(name))
                for name in in_memory_cols
            }
        )
        for name in self.codes:
            if name not in in_memory_cols:
                encoded = self._join_codes(encoded, name)
        return encoded

    def _held_code(
        self, name: str, extra_codes: dict[str, int] | None = None
    ) -> Column:
        codes_json = json.dumps(self.codes[name] | (extra_codes or {}))
        return F.try_element_at(
            F.from_json(F.lit(codes_json), "map<string,bigint>"), column(name)
        )

    def _or_unseen(self, name: str, code: Column) -> Column:
        fallback = F.lit(self.sizes[name])
        if self.fail_on_unseen:
            fallback = F.raise_error(
                F.concat_ws("", F.lit(f"unseen value in {name}: "), column(name))
            )
        return F.coalesce(code, fallback).cast(
            "int" if self.sizes[name] < 2**31 else "bigint"
        )

    def _join_codes(self, df: DataFrame, name: str) -> DataFrame:
        lookup = self.rare_codes.filter(F.col("column_name") == name).selectExpr(
            "category AS _category", "code AS _code"
        )
        # A category that was rare or absent in training may be a hot key here, so it must bypass the join to avoid skew.
        hot_keys = (
            [] if df.isStreaming else find_hot_keys(df, name, JOINED_ROWS).largest
        )
        hot_codes = (
            dict(lookup.filter(F.col("_category").isin(hot_keys)).collect())
            if hot_keys
            else {}
        )
        mapped = df.withColumn("_code", self._held_code(name, hot_codes))
        skip_join = (
            F.col("_code").isNotNull()
            | column(name).isNull()
            | column(name).isin(hot_keys)
        )
        joined = (
            mapped.filter(~skip_join)
            .drop("_code")
            .join(lookup, column(name) == F.col("_category"), "left")
        )
        encoded = mapped.filter(skip_join).unionByName(joined.drop("_category"))
        return encoded.withColumn(name, self._or_unseen(name, F.col("_code"))).drop(
            "_code"
        )


class Indicator(NamedTuple):
    """A training category and its one-hot indicator column."""

    column_name: str
    category: str
    n_rows: int
    clean_name: str
    feature_name: str


def clean_name(column_name: str, category: str) -> str:
    """Build an indicator column name, sanitizing characters that cause problems in model formats and SQL."""
    name = f"{column_name}_{category}"
    for old, new in NAME_REPLACEMENTS:
        name = name.replace(old, new)
    return name


def unique_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier name or ``taken``, ignoring case as Spark does."""
    used = {name.lower() for name in taken}
    reserved = used | {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in reserved
            )
        used.add(name.lower())
        reserved.add(name.lower())
        result.append(name)
    return result


@dataclass(eq=False)
class IndicatorEncoder(Unfitted):
    """Fits a one-hot encoding. Raises ``ValueError`` if it needs more than ``max_indicators`` columns."""

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    max_indicators: int = 10_000

    def _fit(self, train: DataFrame) -> IndicatorEncoderModel:
        names = (
            text_columns(train, self.exclude)
            if self.columns is None
            else list(self.columns)
        )
        counts = sorted(
            map(
                tuple,
                category_counts(train, names).limit(self.max_indicators + 1).collect(),
            )
        )
        if len(counts) > self.max_indicators:
            raise ValueError(
                f"over {self.max_indicators} indicators are needed; use LabelEncoder for free text"
            )
        clean_names = [clean_name(name, category) for name, category, _ in counts]
        feature_names = unique_names(clean_names, taken=train.columns)
        return IndicatorEncoderModel(
            names,
            [
                (*row, *aliases)
                for row, *aliases in zip(counts, clean_names, feature_names)
            ],
        )


@dataclass(eq=False)
class IndicatorEncoderModel(Fitted):
    """Appends the indicator columns and drops the source columns. Unseen categories are encoded as all zeros."""

    columns: Sequence[str]
    indicators: Sequence[Indicator]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.indicators = [Indicator(*indicator) for indicator in self.indicators]

    @property
    def feature_names(self) -> list[str]:
        """The indicator column names, ordered by source column and then by category."""
        return [indicator.feature_name for indicator in self.indicators]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with one row per indicator."""
        schema = "column_name string, category string, n_rows bigint, clean_name string, feature_name string"
        return create_small_dataframe(spark, self.indicators, schema)

    def _transform(self, df: DataFrame) -> DataFrame:
        indicator_cols = [
            flag(column(i.column_name) == i.category).alias(i.feature_name)
            for i in self.indicators
        ]
        return df.select("*", *indicator_cols).drop(*self.columns)


def create_encoder(kind: str, **settings) -> LabelEncoder | IndicatorEncoder:
    """Create an encoder of the given kind: ``label`` or ``onehot``."""
    encoders = {"label": LabelEncoder, "onehot": IndicatorEncoder}
    if kind not in encoders:
        raise ValueError(f"unknown encoder {kind!r}; choose from {sorted(encoders)}")
    return encoders[kind](**settings)
