"""End-to-end tests of job results, written output and reproducibility."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom import cli

pytestmark = pytest.mark.jobs


def assert_correlates_with_external_scores(scores: pd.DataFrame, data_dir: str):
    applications = pd.read_parquet(f"{data_dir}/application_test.parquet").set_index(
        "sk_id_curr"
    )
    scores = scores.set_index("sk_id_curr")
    assert sorted(scores.index) == sorted(applications.index)
    for _, probability in scores.items():
        assert probability.between(0, 1).all()
        assert (
            probability.rank().corr(
                applications.filter(like="ext_source").mean(axis=1).rank()
            )
            < -0.4
        )


def test_cli_writes_job_result(spark, tiny_dir, tmp_path):
    cli.main(["bureau_rollup", tiny_dir, str(tmp_path), "--no-pack"])
    assert len(pd.read_parquet(tmp_path / "results" / "bureau_rollup").columns) == 112


def test_every_job_is_documented_in_cli_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
