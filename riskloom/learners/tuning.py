"""Hyperparameter tuning by cross-validated AUC."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.examples import standardized
from riskloom.learners.neighbours import NearestNeighbours, positive_fraction
from riskloom.learners.validation import cross_validate
from riskloom.operators.lineage import run_once, temporary_checkpoints
from riskloom.operators.metrics import roc_auc
from riskloom.operators.splits import fold_number
from riskloom.sources.reports import create_small_dataframe

Parameters = dict[str, Any]


class Trial(NamedTuple):
    """A parameter set and its per-fold AUCs. The AUC is None for a fold that is missing a class."""

    parameters: Parameters
    fold_aucs: list[float | None]

    @property
    def mean_auc(self) -> float | None:
        """The mean AUC over the folds where it is defined."""
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC; ties go to the earliest trial."""
    return max(
        trials, key=lambda trial: -1.0 if trial.mean_auc is None else trial.mean_auc
    )


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its number, parameters, AUCs and an ``is_best`` flag."""
    best_trial = select_best_trial(trials)
    param_fields = [
        f"{name} {'int' if isinstance(value, int) else 'double'}"
        for name, value in best_trial.parameters.items()
    ]
    rows = [
        (n, *t.parameters.values(), t.fold_aucs, t.mean_auc, t is best_trial)
        for n, t in enumerate(trials, 1)
    ]
    schema = f"trial_no int, {', '.join(param_fields)}, fold_aucs array<double>, mean_auc double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def grid(**param_values: Sequence) -> list[Parameters]:
    """Return every combination of the given parameter values."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def sample_parameters(
    ranges: Mapping[str, tuple[float, float]], n_samples: int, seed: int
) -> list[Parameters]:
    """Sample parameter sets uniformly from inclusive ranges. Integer ranges yield integers."""
    rng = random.Random(seed)

    def sample_value(low: float, high: float) -> float:
        return (
            rng.randint(low, high) if isinstance(low, int) else rng.uniform(low, high)
        )

    return [
        {name: sample_value(*bounds) for name, bounds in ranges.items()}
        for _ in range(n_samples)
    ]


def search(
    df: DataFrame,
    learner_factory: Callable[..., Estimator],
    param_sets: Sequence[Parameters],
    folds: int,
) -> list[Trial]:
    """Cross-validate ``learner_factory(**parameters)`` for each parameter set, using the same folds."""
    auc_df = cross_validate(
        df, [learner_factory(**parameters) for parameters in param_sets], folds
    )
    return _build_trials(param_sets, auc_df.collect(), folds)


def search_neighbours(
    df: DataFrame, k_values: Sequence[int], folds: int, recall: float = 1.0
) -> list[Trial]:
    """Cross-validate each k on standardised features, reusing a single neighbour search for the largest k.

    A search stores several copies of the data, so folds run sequentially and only their AUCs are retained.
    """
    fold = fold_number(df, "id", "label", folds)
    probabilities = F.array(
        *[positive_fraction(F.slice("neighbours", 1, k)) for k in k_values]
    )

    def evaluate_fold(fold_index: int) -> list[Row]:
        with temporary_checkpoints():
            scaler, model = (
                standardized(NearestNeighbours(max(k_values), recall))
                .fit(df.filter(fold != fold_index))
                .stages
            )
            holdout_df = df.filter(fold == fold_index)
            neighbours_df = model.neighbours(scaler.transform(holdout_df)).join(
                holdout_df.select("id", "label"), "id"
            )
            scores_df = neighbours_df.select(
                F.lit(fold_index).alias("fold"),
                "label",
                F.posexplode(probabilities).alias("learner", "share"),
            )
            with run_once(
                roc_auc(
                    scores_df, "share", "label", ["learner", "fold"], max(k_values) + 1
                )
            ) as auc_df:
                return auc_df.collect()

    return _build_trials(
        grid(k=k_values),
        [row for fold_index in range(folds) for row in evaluate_fold(fold_index)],
        folds,
    )


def _build_trials(
    param_sets: Sequence[Parameters], auc_rows: Sequence[Row], folds: int
) -> list[Trial]:
    aucs = {(row.learner, row.fold): row.auc for row in auc_rows}
    return [
        Trial(parameters, [aucs.get((i, fold)) for fold in range(folds)])
        for i, parameters in enumerate(param_sets)
    ]
