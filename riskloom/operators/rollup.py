"""Aggregate a child table to one row per key, with statistics selected by column type.

Exact quartiles require all values for a key, so the aggregation strategy depends on group size:

* Regular keys have a bounded number of values. Their rows are shuffled once and collected into arrays,
  from which a single expression computes all numeric statistics. The query plan stays small regardless
  of packed column width, and values are summed in sorted order, so sums do not depend on row order.
* Hot keys are never collected into arrays. Their moments use partial aggregation, and their quartiles
  and distinct counts use shuffles that distribute the values across many tasks.

Both strategies produce the same exact results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    column,
    finite_or_null_sql,
    is_floating,
    number_sql,
    quote,
)
from riskloom.functions.packed import (
    unpacked_column_names,
    is_packed,
    get_element_names,
    unpacked_numeric_names,
    numeric_array,
    numeric_array_sql,
    pack_column,
)
from riskloom.operators.lineage import checkpoint
from riskloom.operators.quantiles import group_quantiles
from riskloom.operators.skew import HotKeys, find_hot_keys
from riskloom.operators.statistics import COUNT, NUNIQUE, Statistic

NUMERIC_STATISTICS = ("min", "max", "mean", "sum", "std", "p25", "p75")
CATEGORICAL_STATISTICS = (COUNT, NUNIQUE)
QUARTILES = (0.25, 0.75)
MAX_COLLECTED_VALUES = 500_000


def _quartile_sql(quartile: int) -> str:
    """Build SQL for the first or third quartile of ``v``, a sorted array of at least two values."""
    scaled_rank = f"(size(v) - 1) * {quartile}"
    lower = f"v[shiftright({scaled_rank}, 2)]"
    upper = f"v[shiftright({scaled_rank}, 2) + 1]"
    return f"{lower} + ({upper} - {lower}) * ({scaled_rank} & 3) * 0.25D"


# SQL for NUMERIC_STATISTICS in name order, for an empty group and for ``v``, a sorted array of finite values.
_EMPTY_STATISTICS_SQL = "array(null, null, null, null, null, null, 0D)"
_STATISTICS_SQL = f"""
CASE size(v)
  WHEN 0 THEN {_EMPTY_STATISTICS_SQL}
  WHEN 1 THEN array(v[0], v[0], v[0], v[0], v[0], null, v[0])
  ELSE aggregate(v, 0D, (total, x) -> total + x, total -> if(v[0] = element_at(v, -1),
    array(element_at(v, -1), total / size(v), v[0], v[0] + 0D, v[0] + 0D, 0D, total),
    array(
      element_at(v, -1),
      total / size(v),
      v[0],
      {_quartile_sql(1)},
      {_quartile_sql(3)},
      sqrt(aggregate(v, 0D, (squares, x) -> squares + pow(x - total / size(v), 2)) / (size(v) - 1)),
      total)))
END
"""


def _columns_summary_sql(names: Sequence[str]) -> str:
    """Build SQL that aggregates each column and concatenates the statistics. Values must be finite or null."""
    sorted_arrays = ", ".join(f"sort_array(collect_list({name}))" for name in names)
    return f"flatten(transform(array({sorted_arrays}), v -> {_STATISTICS_SQL}))"


def _elements_summary_sql(name: str, width: int) -> str:
    """Build SQL for element-wise statistics of an array column. Groups with fewer than two rows skip the sort."""
    rows = f"collect_list({name})"
    is_finite = "abs(x) < double('inf')"
    values = f"sort_array(filter(transform({rows}, row -> row[i]), x -> {is_finite}))"
    return f"""flatten(CASE size({rows})
      WHEN 0 THEN array_repeat({_EMPTY_STATISTICS_SQL}, {width})
      WHEN 1 THEN transform({rows}[0], x -> if({is_finite}, array(x, x, x, x, x, null, x), {_EMPTY_STATISTICS_SQL}))
      ELSE transform(transform({rows}[0], (unused, i) -> {values}), v -> {_STATISTICS_SQL})
    END)"""


def _build_aggregation_sql(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[str], str | None]:
    """Return the pre-shuffle projection for the numeric columns and the SQL that computes their statistics in order.

    Each packed column is collected separately, skipping rows where it has no values, such as parents without children.
    """
    packed_sources = {
        name: schema_field.name
        for schema_field in df.schema
        if is_packed(schema_field)
        for name in get_element_names(schema_field)
    }
    input_exprs, agg_exprs = [], []
    for source, group in groupby(names, packed_sources.get):
        group_names, start_index = list(group), len(input_exprs)
        if source is None:
            input_exprs += map(number_sql, group_names)
            agg_exprs.append(
                _columns_summary_sql(
                    [
                        f"_numbers{index}"
                        for index in range(start_index, len(input_exprs))
                    ]
                )
            )
        else:
            input_exprs.append(
                f"if(array_max({quote(source)}) IS NULL, null, {numeric_array_sql(df, group_names)})"
            )
            agg_exprs.append(
                _elements_summary_sql(f"_numbers{start_index}", len(group_names))
            )
    projection = [f"{sql} AS _numbers{index}" for index, sql in enumerate(input_exprs)]
    return projection, f"concat({', '.join(agg_exprs)})" if agg_exprs else None


@dataclass(frozen=True)
class Rollup:
    """Specification for aggregating a table by ``key``. Outputs are named ``<prefix>_<column>_<statistic>``.

    Numeric columns get min, max, mean, sum, std, p25 and p75; all others get count and nunique.
    ``numeric`` and ``categorical`` override this type-based selection. Columns in ``custom`` get the given
    statistics, plus the standard ones only if also listed explicitly. Columns in ``ignore`` are skipped.

    Null, NaN and infinite values are ignored. If no values remain, sums and counts are 0 and other statistics
    are null. Rows with a null key are dropped. A key is hot if it has more than ``gathered_values`` values.
    """

    key: str
    prefix: str
    numeric: Sequence[str] | None = None
    categorical: Sequence[str] | None = None
    custom: Mapping[str, Sequence[Statistic]] = field(default_factory=dict)
    ignore: Sequence[str] = ()
    gathered_values: int = MAX_COLLECTED_VALUES

    def hot_keys(self, df: DataFrame, keys_from: DataFrame | None = None) -> HotKeys:
        """Find keys with too many values to collect. ``keys_from`` is a cheaper table to scan with the same keys."""
        numeric_cols, measures = self._choose(df)
        n_columns = len(numeric_cols) + len({name for name, _ in measures})
        return find_hot_keys(
            df if keys_from is None else keys_from,
            self.key,
            max(1, self.gathered_values // n_columns),
        )

    def apply(
        self, df: DataFrame, hot_keys: HotKeys | None = None, pack: bool = False
    ) -> DataFrame:
        """Aggregate ``df`` to one row per key. Hot keys are detected eagerly unless ``hot_keys`` is provided.

        If ``pack`` is set, numeric results are stored in the packed column ``<prefix>_summary``, ordered by name.
        """
        numeric_cols, measures = self._choose(df)
        hot_keys = self.hot_keys(df) if hot_keys is None else hot_keys
        input_cols = list(dict.fromkeys(name for name, _ in measures))
        # Computing statistics in name order lets packing copy a few long, contiguous slices.
        sorted_cols = sorted(numeric_cols, key="{}_".format)
        projection = [
            f"{quote(self.key)} AS key",
            *[
                f"{_normalised_value_sql(df, name)} AS _input{index}"
                for index, name in enumerate(input_cols)
            ],
        ]
        agg_specs = {
            f"_result{i}": (f"_input{input_cols.index(name)}", stat)
            for i, (name, stat) in enumerate(measures)
        }

        keyed_df = df.filter(column(self.key).isNotNull())
        regular_df, hot_df = hot_keys.split(keyed_df) if hot_keys else (keyed_df, None)
        numeric_projection, summary_sql = _build_aggregation_sql(df, sorted_cols)
        summary_df = _aggregate_regular_keys(
            regular_df.selectExpr(*projection, *numeric_projection),
            summary_sql,
            agg_specs,
        )
        if hot_df is not None:
            hot_df = hot_df.selectExpr(
                *projection, f"{numeric_array_sql(df, sorted_cols)} AS _numbers"
            )
            summary_df = summary_df.unionByName(
                _aggregate_hot_keys(hot_df, bool(numeric_cols), agg_specs)
            )

        summary_names = self._output_names(sorted_cols, sorted(NUMERIC_STATISTICS))
        if pack:
            numeric_outputs = (
                [pack_column(F.col("_summary"), "_summary", summary_names)]
                if numeric_cols
                else []
            )
        else:
            index_by_name = {name: i for i, name in enumerate(summary_names)}
            names = self._output_names(numeric_cols, NUMERIC_STATISTICS)
            numeric_outputs = [
                F.expr(f"_summary[{index_by_name[name]}] AS {quote(name)}")
                for name in names
            ]
        result_df = summary_df.select(
            F.col("key").alias(self.key),
            *numeric_outputs,
            *[
                F.col(result_col).alias(f"{self.prefix}_{name}_{stat.name}")
                for result_col, (name, stat) in zip(agg_specs, measures)
            ],
        )
        return self._pack(result_df) if pack else result_df

    def _output_names(
        self, columns: Sequence[str], statistics: Sequence[str]
    ) -> list[str]:
        return [
            f"{self.prefix}_{name}_{statistic}"
            for name in columns
            for statistic in statistics
        ]

    def _pack(self, summary_df: DataFrame) -> DataFrame:
        names = sorted(unpacked_numeric_names(summary_df, exclude=[self.key]))
        passthrough_cols = map(
            column, unpacked_column_names(summary_df, exclude=set(names))
        )
        return summary_df.select(
            *passthrough_cols,
            pack_column(
                numeric_array(summary_df, names), f"{self.prefix}_summary", names
            ),
        )

    def _choose(self, df: DataFrame) -> tuple[list[str], list[tuple[str, Statistic]]]:
        """Return the columns that get the standard numeric statistics, and all other (column, statistic) pairs."""
        excluded_cols = {
            self.key,
            *self.ignore,
            *self.custom,
            *(self.categorical or ()),
        }
        numeric_cols = (
            unpacked_numeric_names(df, excluded_cols)
            if self.numeric is None
            else list(self.numeric)
        )
        categorical_cols = self.categorical
        if categorical_cols is None:
            categorical_cols = unpacked_column_names(
                df,
                exclude=excluded_cols.union(unpacked_numeric_names(df), numeric_cols),
            )
        measures = [
            (name, statistic)
            for name in categorical_cols
            for statistic in CATEGORICAL_STATISTICS
        ]
        measures += [
            (name, statistic)
            for name, statistics in self.custom.items()
            for statistic in statistics
        ]
        if not numeric_cols and not measures:
            raise ValueError(f"roll-up {self.prefix!r} has no column to summarise")
        return numeric_cols, measures


def _normalised_value_sql(df: DataFrame, name: str) -> str:
    """Build SQL that reads a column or packed element in its own type. Adding zero normalises -0.0 to 0.0."""
    if name not in df.columns:
        return finite_or_null_sql(f"{numeric_array_sql(df, [name])}[0]") + " + 0D"
    return f"{number_sql(name)} + 0D" if is_floating(df.schema[name]) else quote(name)


def _aggregate_regular_keys(
    df: DataFrame,
    summary_sql: str | None,
    agg_specs: Mapping[str, tuple[str, Statistic]],
) -> DataFrame:
    agg_exprs = [
        statistic.aggregate(F.col(source)).alias(name)
        for name, (source, statistic) in agg_specs.items()
    ]
    if summary_sql is None:
        return df.groupBy("key").agg(*agg_exprs)
    # Repartition first: map-side collection would not reduce shuffle size, and would sort and copy each row twice.
    return (
        df.repartition("key")
        .groupBy("key")
        .agg(*agg_exprs, F.expr(summary_sql).alias("_summary"))
    )


def _aggregate_hot_keys(
    df: DataFrame,
    has_numeric_cols: bool,
    agg_specs: Mapping[str, tuple[str, Statistic]],
) -> DataFrame:
    if has_numeric_cols or any(
        statistic.merged is None for _, statistic in agg_specs.values()
    ):
        # Checkpoint so the following passes read only the hot-key rows instead of rescanning the source.
        df = checkpoint(df)
    mergeable_exprs = [F.count("*").alias("_rows")]
    statistic_dfs = []
    for name, (source, statistic) in agg_specs.items():
        if statistic.merged is not None:
            mergeable_exprs.append(statistic.merged(F.col(source)).alias(name))
        else:
            result_df = statistic.for_hot_keys(
                df.select("key", F.col(source).alias("value"))
            )
            statistic_dfs.append(result_df.select("key", F.col("result").alias(name)))
    if has_numeric_cols:
        statistic_dfs.append(_aggregate_hot_key_numerics(df))
    all_keys_df = df.groupBy("key").agg(*mergeable_exprs).drop("_rows")
    return reduce(
        lambda acc, statistic_df: acc.join(statistic_df, "key", "left"),
        statistic_dfs,
        all_keys_df,
    )


def _aggregate_hot_key_numerics(df: DataFrame) -> DataFrame:
    values_df = df.selectExpr("key", "posexplode_outer(_numbers) AS (position, value)")
    values_df = values_df.withColumn("value", F.expr(finite_or_null_sql("value")))
    group_cols = ["key", "position"]
    moments_df = values_df.groupBy(*group_cols).agg(
        F.expr("array(max(value), avg(value), min(value)) AS first_three"),
        F.expr("array(stddev_samp(value), coalesce(sum(value), 0D)) AS last_two"),
    )
    statistics_df = moments_df.join(
        group_quantiles(values_df, group_cols, QUARTILES), group_cols, "left"
    ).selectExpr(
        *group_cols,
        "concat(first_three, array(quantiles[0], quantiles[1]), last_two) AS statistics",
    )
    return statistics_df.groupBy("key").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(position, statistics))).statistics) AS _summary"
        )
    )
