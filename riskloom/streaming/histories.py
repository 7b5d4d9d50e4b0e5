"""Streaming aggregations that incrementally update loan and credit summaries.

These streams have no watermark because records can arrive months late and must still be included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import column, numeric_columns
from riskloom.functions.scalar import replace_non_finite
from riskloom.operators import statistics as stat
from riskloom.operators.rollup import CATEGORICAL_STATISTICS
from riskloom.plans.history import PAYMENT_BEHAVIOUR, with_payment_behaviour
from riskloom.plans.tables import (
    APPLICANT_KEY,
    BUREAU_KEY,
    PREVIOUS_LOAN_KEY,
    open_catalog,
)
from riskloom.sources.folders import new_shared_path
from riskloom.sources.stored import KeyedTable
from riskloom.streaming.sinks import process_changed_rows, upsert_rows

# Exact percentiles keep one count per distinct value in the aggregation state.
_RUNNING_STATISTICS = (
    stat.MIN,
    stat.MAX,
    stat.MEAN,
    stat.SUM,
    stat.STD,
    stat.from_counts(
        "p25", lambda value, count: F.percentile(value, [0.25, 0.75], count)[0]
    ),
    stat.from_counts(
        "p75", lambda value, count: F.percentile(value, [0.25, 0.75], count)[1]
    ),
)


def stream_payment_behaviour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each loan's payment statistics into ``payment_behaviour``.

    All statistics merge from partial aggregates, so the state size per loan is constant regardless of payment count.
    """
    payments_df = (
        open_catalog(spark, data_dir)
        .stream("installments_payments")
        .filter(F.col(PREVIOUS_LOAN_KEY).isNotNull())
    )
    agg_exprs = [
        statistic.aggregate(F.col(name)).alias(f"installments_{name}_{statistic.name}")
        for name, column_statistics in PAYMENT_BEHAVIOUR.items()
        for statistic in column_statistics
    ]
    loan_stats_df = (
        with_payment_behaviour(payments_df).groupBy(PREVIOUS_LOAN_KEY).agg(*agg_exprs)
    )
    return upsert_rows(
        loan_stats_df,
        output_dir or new_shared_path(spark, "payments"),
        "payment_behaviour",
        PREVIOUS_LOAN_KEY,
    )


def stream_bureau_balance_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each bureau credit's monthly balance summary and applicant ID into ``credit_summaries``.

    The state per credit holds a count for each distinct month and the distinct statuses. This supports exact
    quartiles and does not grow with duplicate reports, so a micro-batch never rereads earlier records. The
    result has a row for every known credit, including those with no balance records.
    """
    output_dir = output_dir or new_shared_path(spark, "bureau-balances")
    catalog = open_catalog(spark, data_dir)
    applicant_lookup_df = catalog["bureau"].select(BUREAU_KEY, APPLICANT_KEY)
    balances_df = catalog.stream("bureau_balance")
    credit_stats_df = (
        balances_df.filter(F.col(BUREAU_KEY).isNotNull())
        .groupBy(BUREAU_KEY)
        .agg(*_monthly_statistics(balances_df))
    )
    summary_table = KeyedTable(spark, f"{output_dir}/credit_summaries", BUREAU_KEY)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        summary_table.upsert(
            batch_df.join(applicant_lookup_df, BUREAU_KEY, "left"), batch_label
        )

    process_changed_rows(credit_stats_df, output_dir, "credit_summaries", upsert_batch)
    summary_df = (
        summary_table.read()
        if summary_table.exists()
        else spark.createDataFrame([], credit_stats_df.schema)
    )
    return applicant_lookup_df.join(summary_df.drop(APPLICANT_KEY), BUREAU_KEY, "left")


def _monthly_statistics(balances_df: DataFrame) -> list[Column]:
    numeric_names = numeric_columns(balances_df, exclude=[BUREAU_KEY])
    agg_specs = [
        (name, replace_non_finite(column(name)), _RUNNING_STATISTICS)
        for name in numeric_names
    ]
    agg_specs += [
        (name, column(name), CATEGORICAL_STATISTICS)
        for name in balances_df.drop(BUREAU_KEY, *numeric_names).columns
    ]
    return [
        statistic.aggregate(value).alias(f"bureau_balance_{name}_{statistic.name}")
        for name, value, statistics in agg_specs
        for statistic in statistics
    ]
