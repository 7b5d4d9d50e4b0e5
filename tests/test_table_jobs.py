"""Tests for table job behaviour that SQL comparisons cannot cover: error bounds, outputs and merge idempotency."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.plans import features, history, history_sql, preparation, profiling
from riskloom.plans.formulas import DENSITY_LABELS, StandardRecipe
from riskloom.plans.refresh import BureauSummaries, merge_bureau_delivery
from riskloom.plans.tables import CREDIT_TABLES, TEST, open_catalog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    read_csv_parts,
)

pytestmark = pytest.mark.jobs


def is_near_quantile(
    estimate, values: pd.Series, quantile: float, rank_error: float
) -> bool:
    ordered = np.sort(values.dropna())
    if not len(ordered):
        return pd.isna(estimate)
    last_idx = len(ordered) - 1
    return (
        ordered[math.floor((quantile - rank_error) * last_idx)]
        <= estimate
        <= ordered[math.ceil((quantile + rank_error) * last_idx)]
    )


@pytest.fixture(scope="module")
def train(small_dir):
    return pd.read_parquet(f"{small_dir}/application_train.parquet").set_index(
        "sk_id_curr"
    )


def test_approx_installment_quartiles_are_within_one_percent_rank_error(spark, odd_dir):
    payments_pdf = (
        open_catalog(spark, odd_dir)["installments_payments"]
        .dropna(subset="sk_id_prev")
        .toPandas()
    )
    actual = {
        row.sk_id_prev: row
        for row in history.approx_installment_quartiles(spark, odd_dir).collect()
    }
    assert set(actual) == set(payments_pdf.sk_id_prev)
    for loan_id, rows in payments_pdf.groupby("sk_id_prev"):
        assert actual[loan_id].n_rows == len(rows)
        for name in history.PAYMENT_COLUMNS:
            assert all(
                is_near_quantile(
                    actual[loan_id][f"installments_{name}_p{p}"],
                    rows[name],
                    p / 100,
                    0.01,
                )
                for p in (25, 75)
            )


def test_approx_impute_plan_matches_exact_plan_except_for_medians(
    spark, small_dir, train
):
    exact = {
        row.column_name: row
        for row in preparation.impute_plan(spark, small_dir).collect()
    }
    for row in preparation.approx_impute_plan(spark, small_dir).collect():
        assert row[:3] == exact[row.column_name][:3]
        if row.strategy == "median":
            assert is_near_quantile(row.fill_number, train[row.column_name], 0.5, 0.001)
        else:
            assert row.fill_number == exact[row.column_name].fill_number


def test_approx_income_bins_are_consistent_with_bin_edges(spark, small_dir, train):
    rows = (
        features.approx_income_bins(spark, small_dir).where("side = 'train'").collect()
    )
    edges = rows[0].edges
    assert all(
        is_near_quantile(edge, train.amt_income_total, n / 8, 0.001)
        for n, edge in enumerate(edges, 1)
    )
    for row in rows:
        income = train.amt_income_total[row.sk_id_curr]
        assert row.band_no == (
            None if pd.isna(income) else 1 + sum(edge < income for edge in edges)
        )


def test_approx_distinct_counts_are_within_two_percent(spark, small_dir):
    exact_counts, approx_counts = (
        {
            (row.table_name, row.column_name): row.n_distinct
            for row in job(spark, small_dir).collect()
        }
        for job in (profiling.categorical_columns, profiling.approx_categorical_columns)
    )
    assert approx_counts == pytest.approx(exact_counts, rel=0.02)


def test_random_splits_are_stratified_and_independent_of_id_order(spark, small_dir):
    holdout_pdf = preparation.stratified_holdout(spark, small_dir).toPandas()
    splits_pdf = holdout_pdf.merge(
        preparation.stratified_folds(spark, small_dir).toPandas()
    )
    for _, stratum in splits_pdf.sort_values("sk_id_curr").groupby("target"):
        assert abs(stratum.held_out.sum() - len(stratum) / 5) < 1
        assert stratum.ordered_fold.tolist() == [
            3 * i // len(stratum) for i in range(len(stratum))
        ]
        assert sorted(stratum.shuffled_fold) == stratum.ordered_fold.tolist()
    assert (
        0.4
        < (
            splits_pdf.sk_id_curr[splits_pdf.held_out] < splits_pdf.sk_id_curr.median()
        ).mean()
        < 0.6
    )
    assert 0.28 < (splits_pdf.ordered_fold == splits_pdf.shuffled_fold).mean() < 0.39


def test_onehot_output_matches_reported_feature_names_and_counts(
    spark, small_dir, tmp_path
):
    report_pdf = preparation.onehot_columns(spark, small_dir).toPandas()
    preparation.onehot_encode(spark, small_dir, str(tmp_path))
    output_pdf = pd.read_parquet(tmp_path / "encoded_applications" / "side=train")
    assert (
        report_pdf.feature_name.str.lower().is_unique
        and not report_pdf.clean_name.str.lower().is_unique
    )
    assert (
        output_pdf[report_pdf.feature_name].sum().tolist() == report_pdf.n_rows.tolist()
    )
    assert output_pdf.select_dtypes("object").empty


def test_history_table_is_written_unpacked_and_overwritten_on_rerun(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        history.applicant_history_table(spark, tiny_dir, str(tmp_path))
    output_pdf = pd.read_parquet(tmp_path / "applicant_history" / "side=train")
    assert output_pdf.shape == (200, 31 + 111 + 738)
    assert "bureau_bureau_balance_months_balance_min_mean" in output_pdf


def test_imputed_output_has_no_missing_values_and_excludes_dropped_columns(
    spark, tiny_dir, tmp_path
):
    preparation.impute_applications(spark, tiny_dir, str(tmp_path))
    output_pdf = pd.read_parquet(tmp_path / "filled_applications").drop(
        columns="target"
    )
    assert (
        len(output_pdf) == 240
        and output_pdf.notna().all(axis=None)
        and "common_area_avg" not in output_pdf
    )
    assert read_csv_parts(tmp_path / "reports" / "missing_after_fill").empty


def test_downcast_output_types_match_report(spark, tiny_dir, tmp_path):
    report = profiling.narrow_numeric_types(spark, tiny_dir, str(tmp_path)).collect()
    dtypes = {
        name: dict(spark.read.parquet(f"{tmp_path}/narrowed/{name}.parquet").dtypes)
        for name in CREDIT_TABLES
    }
    assert all(dtypes[row.table_name][row.column_name] == row.to_type for row in report)
    assert (
        read_csv_parts(tmp_path / "reports" / "table_sizes")
        .saved_pct.between(50, 90)
        .all()
    )


def test_merge_is_idempotent_and_rewrites_only_affected_applicants(
    spark, odd_dir, tmp_path
):
    catalog = open_catalog(spark, odd_dir)
    summary_store = BureauSummaries(spark, str(tmp_path))
    credits_df = catalog["bureau"]
    balances_df = catalog["bureau_balance"]
    is_new = F.col("months_balance").eqNullSafe(0)
    summary_store.merge(credits_df, balances_df.where(~is_new), "earlier")
    # Simulate a crash after the records are written but before they are aggregated.
    summary_store.records.append(balances_df.where(is_new), "latest")
    for _ in range(2):
        summary_store.merge(credits_df, balances_df.where(is_new), "latest")
    assert_matches_sql(
        summary_store.read(pack=True).drop("delivery"),
        history_sql.BUREAU_ROLLUP,
        odd_dir,
    )
    affected_df = (
        credits_df.join(balances_df.where(is_new), "sk_id_bureau")
        .select("sk_id_curr")
        .dropna()
        .distinct()
    )
    assert (
        summary_store.summaries.batches.read("latest").count()
        == affected_df.count()
        < summary_store.read().count()
    )


def test_initial_merge_matches_full_unpacked_rollup(spark, tiny_dir, tmp_path):
    actual = merge_bureau_delivery(spark, tiny_dir, str(tmp_path), "2024-01")
    expected = history.bureau_rollup(spark, tiny_dir, pack=False)
    assert_same_rows(actual.select(*expected.columns).collect(), expected.collect())


@pytest.mark.parametrize("from_train", [False, True])
def test_density_bin_is_independent_of_other_rows_with_fitted_edges(
    spark, tiny_dir, from_train
):
    test_df = open_catalog(spark, tiny_dir)[TEST]
    recipe = StandardRecipe(density_from_train=from_train).fit(test_df)
    densest_df = (
        test_df.dropna(subset="region_population_relative")
        .orderBy(F.desc("region_population_relative"))
        .limit(1)
    )
    assert (
        recipe.transform(densest_df).first().rpr_bin
        == DENSITY_LABELS[-1 if from_train else 0]
    )


def test_feature_jobs_prune_columns_and_avoid_shuffles(spark, tiny_dir):
    plan = executed_plan(features.income_bins(spark, tiny_dir))
    assert (
        plan.count("ReadSchema: struct<sk_id_curr:bigint,amt_income_total:double>") == 2
    )
    assert "Exchange" not in plan and "Python" not in plan
