"""Fit, compare and tune the learners on the numeric application columns.

These jobs skip the credit history, which makes them a quick way to evaluate a learner. The inputs are
the numeric columns, with sentinels replaced by null and missing values imputed from the training set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns
from riskloom.learners.examples import FeatureAssembler, materialise, standardized
from riskloom.learners.kernel_svm import KernelSvm
from riskloom.learners.mllib import Logistic
from riskloom.learners.naive_bayes import GaussianNaiveBayes
from riskloom.learners.neighbours import NearestNeighbours, positive_fraction
from riskloom.learners.selection import SplitCountSelector, learning_curve
from riskloom.learners.stacking import StackingClassifier
from riskloom.learners.tuning import trial_table
from riskloom.learners.validation import compare_learners, cross_validate
from riskloom.operators.encode import LabelEncoder
from riskloom.operators.impute import SentinelsAsNull, TieredImputer
from riskloom.operators.splits import holdout_flag
from riskloom.plans.presets import APPROXIMATE_NEIGHBOURS, MODELS, Models
from riskloom.plans.tables import (
    APPLICANT_KEY,
    NON_FEATURE_COLUMNS,
    SENTINELS,
    SPLIT_COLUMN,
    TARGET,
    TEST,
    TRAIN,
    open_catalog,
)
from riskloom.session import map_concurrently
from riskloom.sources.catalog import Catalog
from riskloom.sources.folders import new_shared_path
from riskloom.sources.reports import publish_report, create_small_dataframe

_COLUMN_RENAMES = {"id": APPLICANT_KEY, "label": TARGET}


def fit_numeric_inputs(train: DataFrame) -> PipelineModel:
    """Fit the preprocessing pipeline that imputes the numeric columns and assembles them into features."""
    sentinel_replacer = SentinelsAsNull(SENTINELS)
    imputer_model = TieredImputer(numeric_columns(train, NON_FEATURE_COLUMNS)).fit(
        sentinel_replacer.transform(train)
    )
    return PipelineModel(
        [
            sentinel_replacer,
            imputer_model,
            FeatureAssembler(APPLICANT_KEY, TARGET, imputer_model.kept),
        ]
    )


class _ModelInputs(NamedTuple):
    catalog: Catalog
    preparation: PipelineModel
    train: DataFrame

    @property
    def test(self) -> DataFrame:
        return self.preparation.transform(self.catalog[TEST])

    @property
    def names(self) -> Sequence[str]:
        return self.preparation.stages[-1].feature_names


def _prepare_inputs(spark: SparkSession, data_dir: str) -> _ModelInputs:
    catalog = open_catalog(spark, data_dir)
    preprocessor = fit_numeric_inputs(catalog[TRAIN])
    return _ModelInputs(
        catalog, preprocessor, materialise(preprocessor.transform(catalog[TRAIN]))
    )


def _score_with_holdout(
    inputs: _ModelInputs, learner: Estimator, *score_columns: str
) -> tuple[Transformer, DataFrame]:
    """Fit on a stratified 80% of the training set, then score the training, holdout and test rows."""
    train = inputs.train.withColumn(
        "held_out", holdout_flag(inputs.train, "id", "label")
    )
    model = learner.fit(train.filter("NOT held_out"))
    # IDs are unique only within a split, so score each split separately.
    splits = {"train": train, "test": inputs.test.withColumn("held_out", F.lit(False))}
    scored_splits = map_concurrently(
        train.sparkSession,
        lambda split: model.transform(
            splits[split].withColumn(SPLIT_COLUMN, F.lit(split))
        ),
        splits,
    )
    scored_df = DataFrame.unionByName(*scored_splits).withColumnsRenamed(
        _COLUMN_RENAMES
    )
    return model, scored_df.select(
        SPLIT_COLUMN, APPLICANT_KEY, TARGET, "held_out", *score_columns, "probability"
    )


def main_boosted_scores(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Score every application with the main boosted model: many shallow, class-balanced, regularised trees."""
    return _score_with_holdout(_prepare_inputs(spark, data_dir), models.main)[1]


def deep_boosted_scores(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Score every application with the second boosted model: fewer and deeper trees."""
    return _score_with_holdout(_prepare_inputs(spark, data_dir), models.deep)[1]


def forest_scores(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Score every application with a random forest."""
    return _score_with_holdout(_prepare_inputs(spark, data_dir), models.forest)[1]


def kernel_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application with a calibrated RBF-kernel SVM."""
    return _score_with_holdout(
        _prepare_inputs(spark, data_dir), standardized(KernelSvm()), "margin"
    )[1]


def stack_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Score every application with the five-learner stacking ensemble, and report the base learner weights."""
    stacking_model, scored_df = _score_with_holdout(
        _prepare_inputs(spark, data_dir), models.stack()
    )
    publish_report(
        stacking_model.weights(spark),
        output_dir or new_shared_path(spark, "stack"),
        "stack_weights",
    )
    return scored_df


def main_boosted_trees(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Fit the main model on all training rows and return its tree nodes, precise enough to reproduce in an audit."""
    inputs = _prepare_inputs(spark, data_dir)
    return models.main.fit(inputs.train).node_table(spark, inputs.names)


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test applicants with Gaussian naive Bayes."""
    inputs = _prepare_inputs(spark, data_dir)
    scored_df = (
        standardized(GaussianNaiveBayes()).fit(inputs.train).transform(inputs.test)
    )
    return scored_df.selectExpr(
        f"id AS {APPLICANT_KEY}", "margin AS log_odds", "probability"
    )


def logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test applicants with a regularised logistic regression, and report its coefficients."""
    inputs = _prepare_inputs(spark, data_dir)
    model = standardized(Logistic()).fit(inputs.train)
    terms = [
        ("(intercept)", model.stages[-1].intercept),
        *zip(inputs.names, model.stages[-1].coefficients),
    ]
    report = create_small_dataframe(spark, terms, "term string, coefficient double")
    publish_report(
        report, output_dir or new_shared_path(spark, "logistic"), "coefficients"
    )
    return model.transform(inputs.test).selectExpr(
        f"id AS {APPLICANT_KEY}", "probability"
    )


def custom_stack_scores(
    spark: SparkSession, data_dir: str, learners: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Score the test applicants by stacking ``learners``, which default to naive Bayes and logistic regression."""
    default_learners = {
        "naive_bayes": standardized(GaussianNaiveBayes()),
        "logistic": standardized(Logistic()),
    }
    inputs = _prepare_inputs(spark, data_dir)
    stacking_model = StackingClassifier(
        learners or default_learners, folds=3, seed=None
    ).fit(inputs.train)
    return stacking_model.transform(inputs.test).selectExpr(
        f"id AS {APPLICANT_KEY}", "probability"
    )


def _neighbour_scores(inputs: _ModelInputs, learner: NearestNeighbours) -> DataFrame:
    scaler, model = standardized(learner).fit(inputs.train).stages
    return model.neighbours(scaler.transform(inputs.test)).select(
        F.col("id").alias(APPLICANT_KEY),
        F.col("neighbours.id").alias("neighbour_ids"),
        F.array_max("neighbours.distance").alias("farthest_distance"),
        positive_fraction(F.col("neighbours")).alias("probability"),
    )


def neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test applicant by the default rate of the nine nearest training applicants, using exact k-NN."""
    return _neighbour_scores(_prepare_inputs(spark, data_dir), MODELS.neighbours)


def approx_neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``neighbour_scores`` by probing only the best candidate cells, which finds most neighbours."""
    return _neighbour_scores(_prepare_inputs(spark, data_dir), APPROXIMATE_NEIGHBOURS)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Return each base learner's out-of-fold probability for every training row."""
    return (
        models.stack()
        .out_of_fold(_prepare_inputs(spark, data_dir).train)
        .withColumnsRenamed(_COLUMN_RENAMES)
    )


def stack_weights(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Return the weight of each base learner in the stacking ensemble."""
    return models.stack().weights(_prepare_inputs(spark, data_dir).train)


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, learner: Estimator | None = None, folds: int = 3
) -> DataFrame:
    """Cross-validate a learner (naive Bayes by default), refitting the scaler in each fold."""
    pipeline = standardized(learner or GaussianNaiveBayes())
    return cross_validate(
        _prepare_inputs(spark, data_dir).train, [pipeline], folds
    ).drop("learner")


def stack_cross_validation(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Compare the stacking ensemble with the main model alone by cross-validating both on the same folds."""
    return compare_learners(
        _prepare_inputs(spark, data_dir).train,
        {"stack": models.stack(), "main_boosted": models.main},
        folds=3,
    )


def selection_learning_curve(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Return the feature selection model's loss and holdout AUC per boosting round."""
    return learning_curve(
        _prepare_inputs(spark, data_dir).train, models.selection
    ).withColumnRenamed("n_trees", "round_no")


def top_application_features(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Return the top 20 application columns, including categorical ones, by split count in the selection model."""
    train = open_catalog(spark, data_dir)[TRAIN]
    encoded_df = (
        Pipeline(stages=[TieredImputer(exclude=NON_FEATURE_COLUMNS), LabelEncoder()])
        .fit(train)
        .transform(train)
    )
    feature_names = [
        name for name in encoded_df.columns if name not in NON_FEATURE_COLUMNS
    ]
    return (
        SplitCountSelector(APPLICANT_KEY, TARGET, feature_names, models.selection)
        .fit(encoded_df)
        .top(spark)
    )


def tune_main_model(
    spark: SparkSession, data_dir: str, models: Models = MODELS
) -> DataFrame:
    """Run a random hyperparameter search for the main model. All trials and folds are fitted concurrently."""
    return trial_table(
        spark, models.search_main(_prepare_inputs(spark, data_dir).train)
    )


def tune_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over three values of the SVM cost parameter."""
    return trial_table(spark, MODELS.search_svm(_prepare_inputs(spark, data_dir).train))


def tune_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over the number of neighbours, from two to nine."""
    trials = trial_table(
        spark, MODELS.search_neighbours(_prepare_inputs(spark, data_dir).train)
    )
    return trials.selectExpr(
        "k",
        *[f"fold_aucs[{fold}] AS auc_{fold}" for fold in range(3)],
        "mean_auc",
        "is_best",
    )
