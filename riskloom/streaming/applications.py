"""Streaming ingestion, monitoring, preprocessing and scoring of applications."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.examples import materialise, standardized
from riskloom.learners.mllib import Logistic
from riskloom.operators.encode import LabelEncoder
from riskloom.operators.impute import TieredImputer
from riskloom.operators.lineage import checkpoint
from riskloom.operators.profile import missing_counts
from riskloom.plans.intake import latest_forms, parse_forms
from riskloom.plans.modelling import fit_numeric_inputs
from riskloom.plans.preparation import restore_dropped_columns
from riskloom.plans.tables import (
    APPLICANT_KEY,
    EXPORT_LINES,
    NON_FEATURE_COLUMNS,
    TEST,
    TRAIN,
    open_catalog,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_lines import rejected_lines
from riskloom.sources.folders import new_shared_path
from riskloom.stage import Fitted, IncompleteModelError
from riskloom.streaming.sinks import append_rows, upsert_rows


@dataclass(eq=False)
class PinnedStages(Fitted):
    """Fitted stages that are reused across streaming runs, even if the training table changes."""

    stages: Sequence[Transformer]

    @classmethod
    def load_or_fit(
        cls, path: str, fit_stages: Callable[[], Sequence[Transformer]]
    ) -> PinnedStages:
        """Load the stages from ``path``, or fit and save them if the saved model is missing or incomplete."""
        try:
            return cls.load(path)
        except IncompleteModelError:
            model = cls(fit_stages())
            model.write().overwrite().save(path)
            return model

    def _transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(list(self.stages)).transform(df)


def stream_application_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each applicant's latest valid record into ``applications`` and append invalid lines to ``quarantine``.

    There is no watermark because late exports must never be dropped; the state holds one record per applicant.
    """
    output_dir = output_dir or new_shared_path(spark, "intake")
    parsed_df = parse_forms(open_catalog(spark, data_dir).stream(EXPORT_LINES))
    applications_df, _ = run_concurrently(
        spark,
        lambda: upsert_rows(
            latest_forms(parsed_df).drop("exported_at"),
            output_dir,
            "applications",
            APPLICANT_KEY,
        ),
        lambda: append_rows(rejected_lines(parsed_df), output_dir, "quarantine"),
    )
    return applications_df


def stream_missing_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``missing_rates`` with each column's missing-rate drift between incoming and training applications."""
    catalog = open_catalog(spark, data_dir)
    baseline_df = checkpoint(
        missing_counts(catalog[TRAIN]).selectExpr(
            "column_name", "missing_pct AS train_pct"
        )
    )
    stream_rates_df = missing_counts(catalog.stream(TEST)).withColumnRenamed(
        "missing_pct", "stream_pct"
    )
    drift_df = stream_rates_df.join(baseline_df, "column_name", "left").withColumn(
        "gap_pct", F.expr("stream_pct - train_pct")
    )
    return upsert_rows(
        drift_df,
        output_dir or new_shared_path(spark, "missing-rates"),
        "missing_rates",
        "column_name",
    )


def stream_prepare_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and encode incoming applications with stages fitted on the training data, appending to ``prepared``."""
    output_dir = output_dir or new_shared_path(spark, "prepared")
    catalog = open_catalog(spark, data_dir)
    pipeline = Pipeline(
        stages=[TieredImputer(exclude=NON_FEATURE_COLUMNS), LabelEncoder()]
    )
    model = PinnedStages.load_or_fit(
        f"{output_dir}/preparation_model", lambda: pipeline.fit(catalog[TRAIN]).stages
    )
    applications_df = catalog.stream(TEST)
    return append_rows(
        restore_dropped_columns(
            model.transform(applications_df), applications_df.columns
        ),
        output_dir,
        "prepared",
    )


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming applications with a saved logistic regression model, appending to ``predictions``."""
    output_dir = output_dir or new_shared_path(spark, "predictions")
    catalog = open_catalog(spark, data_dir)

    def fit_stages() -> list[Transformer]:
        preprocessor = fit_numeric_inputs(catalog[TRAIN])
        return [
            *preprocessor.stages,
            *standardized(Logistic())
            .fit(materialise(preprocessor.transform(catalog[TRAIN])))
            .stages,
        ]

    scored_df = PinnedStages.load_or_fit(
        f"{output_dir}/scoring_model", fit_stages
    ).transform(catalog.stream(TEST))
    return append_rows(
        scored_df.selectExpr(f"id AS {APPLICANT_KEY}", "probability"),
        output_dir,
        "predictions",
    )
