"""Profiling of the raw tables before modelling: missing values, cardinality, value ranges and univariate AUC."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns
from riskloom.operators.impute import SentinelsAsNull
from riskloom.operators.lineage import store
from riskloom.operators.metrics import (
    approximate_roc_auc_of_columns,
    roc_auc_of_columns,
)
from riskloom.operators.narrow import downcast_columns, plan_downcasts
from riskloom.operators.profile import (
    columns_with_gaps,
    compare_missing,
    profile_tables,
    text_cardinality,
)
from riskloom.operators.quantiles import quantiles_by_column
from riskloom.plans.tables import (
    CREDIT_TABLES,
    EXTERNAL_SCORES,
    NON_FEATURE_COLUMNS,
    SENTINELS,
    TARGET,
    TEST,
    TRAIN,
    open_catalog,
)
from riskloom.session import map_concurrently
from riskloom.sources.folders import new_shared_path
from riskloom.sources.reports import publish_report, create_small_dataframe

# Quantile levels used for imputation, binning and outlier flags, in thousandths.
QUANTILE_LEVELS = (0, 125, 250, 330, 375, 500, 625, 660, 750, 875, 990, 1000)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the missing rate of each application column between the training and test sets."""
    tables = open_catalog(spark, data_dir).load([TRAIN, TEST])
    return compare_missing(tables[TRAIN], tables[TEST])


def incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that have missing values, with the number of such columns per table."""
    missing_counts = profile_tables(
        open_catalog(spark, data_dir).load(CREDIT_TABLES), columns_with_gaps
    )
    return missing_counts.withColumn(
        "n_incomplete_columns", F.count("*").over(Window.partitionBy("table_name"))
    )


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify string columns as categorical or free text using exact distinct counts."""
    return profile_tables(
        open_catalog(spark, data_dir).load(CREDIT_TABLES), text_cardinality
    )


def approx_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify string columns as categorical or free text using approximate distinct counts."""
    tables = open_catalog(spark, data_dir).load(CREDIT_TABLES)
    return profile_tables(tables, partial(text_cardinality, approximate=True)).drop(
        "distinct_ratio"
    )


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of every numeric training column."""
    train = open_catalog(spark, data_dir)[TRAIN]
    quantiles = quantiles_by_column(
        train,
        numeric_columns(train, NON_FEATURE_COLUMNS),
        [n / 1000 for n in QUANTILE_LEVELS],
    )
    rows = [
        (name, level, n_values, value)
        for name, (n_values, values) in quantiles.items()
        for level, value in zip(QUANTILE_LEVELS, values)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "column_name string, level_permille int, n_values bigint, quantile_value double",
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast numeric columns to their smallest types (doubles to floats), write the tables and report bytes saved."""
    output_dir = output_dir or new_shared_path(spark, "narrowed")
    tables = open_catalog(spark, data_dir).load(CREDIT_TABLES)

    def downcast_and_write(name: str) -> list[tuple]:
        plan = plan_downcasts(tables[name], lossy_floats=True)
        store(
            downcast_columns(tables[name], plan),
            f"{output_dir}/narrowed/{name}.parquet",
        )
        return [(name, *downcast) for downcast in plan]

    column_stats = create_small_dataframe(
        spark,
        [
            row
            for rows in map_concurrently(spark, downcast_and_write, tables)
            for row in rows
        ],
        """table_name string, column_name string, from_type string, to_type string,
        min_value double, max_value double, bytes_before bigint, bytes_after bigint""",
    )
    saved_pct = F.expr("try_divide(100D * (bytes_before - bytes_after), bytes_before)")
    table_sizes = column_stats.groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("bytes_before", "bytes_after")]
    )
    publish_report(
        table_sizes.withColumn("saved_pct", saved_pct), output_dir, "table_sizes"
    )
    return column_stats.withColumn("saved_pct", saved_pct)


def roc_auc_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric column. Below 0.5, lower values indicate higher default risk."""
    train = SentinelsAsNull(SENTINELS).transform(open_catalog(spark, data_dir)[TRAIN])
    return roc_auc_of_columns(
        train, numeric_columns(train, NON_FEATURE_COLUMNS), TARGET
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each external score, negated because a low score means high risk."""
    risk_scores = open_catalog(spark, data_dir)[TRAIN].withColumns(
        {name: -F.col(name) for name in EXTERNAL_SCORES}
    )
    return approximate_roc_auc_of_columns(risk_scores, EXTERNAL_SCORES, TARGET)
