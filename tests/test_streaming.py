"""Tests that streaming jobs match batch results regardless of arrival order, including after a restart."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.plans import intake_sql
from riskloom.plans.tables import EXPORT_LINES, TEST, TRAIN
from riskloom.streaming import applications, applications_sql, histories, histories_sql
from tests.support import assert_matches_sql, assert_same_rows, run_sql, write_parts

pytestmark = pytest.mark.jobs


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(
    spark, job, table_name, source_dir, work_dir, after_first_run=lambda input_dir: None
):
    """Stream the table as three files, last rows first, simulating a crash before the first file is committed."""
    input_dir = work_dir / "in"
    output_dir = work_dir / "out"
    input_dir.mkdir()
    for static_table in (TRAIN, "bureau"):
        shutil.copyfile(
            f"{source_dir}/{static_table}.parquet",
            input_dir / f"{static_table}.parquet",
        )
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    chunk_size = len(table) // 3
    write_parts(input_dir / f"{table_name}.parquet", [table.slice(2 * chunk_size)])
    job(spark, str(input_dir), str(output_dir))
    delete_last_commits(output_dir)
    after_first_run(input_dir)
    write_parts(
        input_dir / f"{table_name}.parquet",
        [table.slice(0, chunk_size), table.slice(chunk_size, chunk_size)],
    )
    job(spark, str(input_dir), str(output_dir))
    return job(spark, str(input_dir), str(output_dir))


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (applications.stream_missing_rates, TEST, applications_sql.MISSING_RATE_DRIFT),
        (
            applications.stream_prepare_applications,
            TEST,
            applications_sql.PREPARED_TEST_APPLICATIONS,
        ),
        (
            histories.stream_payment_behaviour,
            "installments_payments",
            histories_sql.PAYMENT_BEHAVIOUR,
        ),
        (
            histories.stream_bureau_balance_rollup,
            "bureau_balance",
            histories_sql.CREDITS_WITH_BALANCES,
        ),
    ],
    ids=["missing rates", "preparation", "payments", "bureau balances"],
)
def test_restarted_stream_processes_rows_exactly_once(
    spark, tiny_dir, tmp_path, job, streamed, sql
):
    assert_matches_sql(
        run_incrementally(spark, job, streamed, tiny_dir, tmp_path), sql, tiny_dir
    )


def test_intake_keeps_latest_applications_and_quarantines_invalid_lines_once(
    spark, small_dir, tmp_path
):
    latest_df = run_incrementally(
        spark, applications.stream_application_intake, EXPORT_LINES, small_dir, tmp_path
    )
    assert_matches_sql(latest_df, applications_sql.LATEST_APPLICATIONS, small_dir)
    invalid = run_sql(
        f"SELECT line_id, verdict FROM ({intake_sql.PARSE_APPLICATION_CSV}) WHERE verdict != 'ok'",
        small_dir,
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select(
        "line_id", "reason"
    )
    assert_same_rows(quarantined_df.collect(), zip(*invalid.to_pydict().values()))


def test_scoring_reuses_saved_model_when_training_data_changes(
    spark, tiny_dir, tmp_path
):
    def flip_targets(input_dir):
        path = input_dir / f"{TRAIN}.parquet"
        pd.read_parquet(path).assign(target=lambda pdf: 1 - pdf.target).to_parquet(path)

    resumed_df = run_incrementally(
        spark,
        applications.stream_score_applications,
        TEST,
        tiny_dir,
        tmp_path,
        flip_targets,
    )
    assert_same_rows(
        resumed_df.collect(),
        applications.stream_score_applications(spark, tiny_dir).collect(),
    )
