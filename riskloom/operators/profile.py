"""Table profiling. Each profile takes a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.columns import (
    unpivot_by_position,
    column,
    column_name_at,
    numeric_columns,
    quote,
    text_columns,
    nan_as_null_sql,
)
from riskloom.functions.packed import (
    unpacked_column_names,
    is_packed,
    get_element_names,
    pack_column,
)
from riskloom.sources.reports import create_small_dataframe

# A string column is categorical when its ratio of distinct values to rows is below this threshold.
CATEGORY_RATIO = 0.5
SKETCH_LOG2_BUCKETS = 16


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, with ``table_name`` as the first column."""
    profiles = [
        profile_fn(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def missing_flags_sql(df: DataFrame) -> str:
    """Return SQL for an array of missing-value flags, one per scalar column or packed element."""

    def build_flags_sql(field: StructField) -> str:
        name = quote(field.name)
        if not is_packed(field):
            return f"array({nan_as_null_sql(field)} IS NULL)"
        # Fast path: array_contains is much faster than the lambda, and is false (not null) only if nothing is missing.
        return f"""if(NOT array_contains({name}, double('nan')), array_repeat(false, size({name})),
                      transform({name}, x -> x IS NULL OR isnan(x)))"""

    return f"concat({', '.join(map(build_flags_sql, df.schema))})"


def has_missing_sql(df: DataFrame) -> str:
    """Return a SQL predicate for rows with any missing value, without building a flag per packed element."""
    scalar_checks = [
        f"{nan_as_null_sql(f)} IS NULL" for f in df.schema if not is_packed(f)
    ] or ["false"]
    # Keep these checks outside the higher-order function, where they would be interpreted element by element.
    packed_checks = [
        f"coalesce(array_contains({quote(f.name)}, double('nan')), true)"
        for f in df.schema
        if is_packed(f)
    ]
    return (
        "("
        + " OR ".join(
            [f"exists(array({', '.join(scalar_checks)}), gap -> gap)", *packed_checks]
        )
        + ")"
    )


def _unpivot_missing_flags(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the columns not in ``by`` to ``(*by, position, value)``, where ``value`` is a missing-value flag."""
    group_cols = [quote(name) for name in by]
    flags_df = df.selectExpr(*group_cols, f"{missing_flags_sql(df.drop(*by))} AS gaps")
    return flags_df.selectExpr(
        *group_cols, "posexplode_outer(gaps) AS (position, value)"
    )


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` (null or NaN) and ``missing_pct`` per column and ``by`` group.

    Supports streaming DataFrames. Returns no rows for empty input.
    """
    counts = F.count("*").alias("n_rows"), F.count_if("value").alias("n_missing")
    name = column_name_at(unpacked_column_names(df, exclude=by)).alias("column_name")
    missing_pct = (100.0 * F.col("n_missing") / F.col("n_rows")).alias("missing_pct")
    return (
        _unpivot_missing_flags(df, by)
        .groupBy(*by, "position")
        .agg(*counts)
        .select(*by, name, "n_rows", "n_missing", missing_pct)
    )


def missing_counts_by_stage(
    df: DataFrame,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    by: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, stage, column_name, n_rows, n_missing)`` after each chained transform, in a single pass.

    Each row tracks its missing-value positions in a helper column, so transforms must preserve all rows and pass
    through unknown columns. Only those positions are exploded, plus one sentinel entry used to count rows.
    """
    # The helper column has no element names, so transforms that count columns do not treat it as a feature.
    tracked_df, stage_columns = (
        df.select("*", pack_column(F.array(F.lit(-1)), "_gaps", [])),
        [],
    )
    for stage, transform in transforms.items():
        tracked_df, position_arrays = transform(tracked_df), ["_gaps"]
        fields = tracked_df.drop("_gaps", *by, *ignore).schema.fields
        scalar_fields = [field for field in fields if not is_packed(field)]
        if scalar_fields:
            positions_sql = (
                f"if({nan_as_null_sql(f)} IS NULL, {n}, -1)"
                for n, f in enumerate(scalar_fields, len(stage_columns))
            )
            position_arrays.append(
                f"array_remove(array({', '.join(positions_sql)}), -1)"
            )
            stage_columns += [(stage, field.name) for field in scalar_fields]
        for field in filter(is_packed, fields):
            name = quote(field.name)
            positions_sql = f"transform({name}, (x, i) -> if(x < double('nan'), -1, i + {len(stage_columns)}))"
            position_arrays.append(
                f"if(NOT array_contains({name}, double('nan')), array(), array_remove({positions_sql}, -1))"
            )
            stage_columns += [(stage, element) for element in get_element_names(field)]
        data_cols = [column(name) for name in tracked_df.columns if name != "_gaps"]
        tracked_df = tracked_df.select(
            *data_cols,
            pack_column(F.expr(f"concat({', '.join(position_arrays)})"), "_gaps", []),
        )

    counts = (
        tracked_df.select(*by, F.explode_outer("_gaps").alias("place"))
        .groupBy(*by, "place")
        .count()
    )
    group_counts = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias("_counts")
    )
    stages, names = zip(*stage_columns)
    return group_counts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))
    ).select(
        *by,
        column_name_at(stages).alias("stage"),
        column_name_at(names).alias("column_name"),
        F.expr("try_element_at(_counts, -1) AS n_rows"),
        F.expr("coalesce(try_element_at(_counts, position), 0) AS n_missing"),
    )


def compare_missing(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare missing-value counts and percentages for the columns common to ``train`` and ``test``."""
    common_cols = [quote(name) for name in test.columns if name in train.columns]

    def profile_missing(df: DataFrame, prefix: str) -> DataFrame:
        counts = missing_counts(df.selectExpr(*common_cols))
        return counts.selectExpr(
            "column_name",
            f"n_missing AS {prefix}_missing",
            f"missing_pct AS {prefix}_pct",
        )

    joined = profile_missing(train, "train").join(
        profile_missing(test, "test"), "column_name", "full"
    )
    comparison = joined.fillna(0, ["train_missing", "test_missing"])
    return comparison.select(
        "column_name", "train_missing", "test_missing", "train_pct", "test_pct"
    )


def columns_with_gaps(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, column_name, n_missing)`` for each column with a null or NaN; empty if nothing is missing."""
    counts = (
        _unpivot_missing_flags(df, by)
        .filter("value")
        .groupBy(*by, "position")
        .agg(F.count("*").alias("n_missing"))
    )
    return counts.select(
        *by,
        column_name_at(unpacked_column_names(df, exclude=by)).alias("column_name"),
        "n_missing",
    )


def text_cardinality(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Count distinct values per string column, including null, and flag low-cardinality columns as categorical.

    With ``approximate``, one small HyperLogLog sketch per column and task is shuffled instead of the distinct values.
    """
    names = text_columns(df)
    values = unpivot_by_position(df, map(quote, names)).filter(
        F.col("position").isNotNull()
    )
    if approximate:
        # Hash first so the sketch counts nulls and empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.xxhash64(F.col("value").isNull(), "value"), SKETCH_LOG2_BUCKETS
        )
        counts = values.groupBy("position").agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )
    else:
        value_counts = values.groupBy("position", "value").count()
        counts = value_counts.groupBy("position").agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
        )
    columns_df = create_small_dataframe(
        df.sparkSession, enumerate(names), "position int, column_name string"
    )
    column_stats = columns_df.join(counts, "position", "left").fillna(0)
    ratio = F.try_divide("n_distinct", "n_rows")
    return column_stats.select(
        "column_name",
        "n_rows",
        "n_distinct",
        ratio.alias("distinct_ratio"),
        (ratio < CATEGORY_RATIO).alias("is_categorical"),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's row and missing counts, plus min and max for numerics and total length for strings."""
    numeric_cols = set(numeric_columns(df))
    text_cols = set(text_columns(df))
    summaries = []
    for field in df.schema:
        value = nan_as_null_sql(field)
        min_sql, max_sql = (
            (f"min({value})", f"max({value})")
            if field.name in numeric_cols
            else ("null", "null")
        )
        length_sql = (
            f"coalesce(sum(char_length({value})), 0)"
            if field.name in text_cols
            else "null"
        )
        summaries.append(
            f"""struct(count(*) AS n_rows, count(*) - count({value}) AS n_missing,
                       double({min_sql}) AS min_value, double({max_sql}) AS max_value, bigint({length_sql}) AS total_chars)"""
        )
    return unpivot_by_position(df, summaries).select(
        column_name_at(df.columns).alias("column_name"), "value.*"
    )
