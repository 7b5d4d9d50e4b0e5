"""Default models and hyperparameters for the credit scoring jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.examples import standardized
from riskloom.learners.forest import RandomForest
from riskloom.learners.kernel_svm import KernelSvm
from riskloom.learners.naive_bayes import GaussianNaiveBayes
from riskloom.learners.neighbours import NearestNeighbours
from riskloom.learners.stacking import StackingClassifier
from riskloom.learners.tuning import (
    Trial,
    grid,
    sample_parameters,
    search,
    search_neighbours,
)

# Hyperparameter search spaces.
MAIN_SEARCH_SPACE = {
    "max_leaves": (30, 99),
    "max_depth": (3, 8),
    "l1": (0.0, 1.0),
    "l2": (0.0, 1.0),
    "learning_rate": (0.01, 0.21),
}
NEIGHBOUR_COUNTS = range(2, 10)
SVM_COSTS = (0.1, 1.0, 10.0)

# Best hyperparameters from the latest search for the main model, unrounded.
RECORDED_BEST_PARAMS = {
    "learning_rate": 0.08169314570885453,
    "max_depth": 3,
    "max_leaves": 57,
    "l1": 0.8631034258755935,
    "l2": 0.6232981268275579,
}


@dataclass(frozen=True)
class Models:
    """Model configuration for the scoring jobs. Pass a modified copy to a job to override the defaults."""

    selection: BoostedTrees = BoostedTrees(
        n_trees=1_000, learning_rate=0.1, max_leaves=31
    )
    selection_threshold: int = 20
    main: BoostedTrees = BoostedTrees(
        n_trees=1_000,
        learning_rate=0.08,
        max_leaves=57,
        max_depth=3,
        l1=0.86,
        l2=0.62,
        balanced=True,
    )
    deep: BoostedTrees = BoostedTrees(
        n_trees=100,
        learning_rate=0.3,
        max_leaves=64,
        max_depth=6,
        l2=1.0,
        min_leaf_rows=1,
        min_leaf_hessian=1.0,
    )
    forest: RandomForest = RandomForest(n_trees=100)
    neighbours: NearestNeighbours = NearestNeighbours(k=9)
    search_trials: int = 40

    def with_settings(
        self, main: Mapping[str, float] | None = None, neighbours: int | None = None
    ) -> Models:
        """Return a copy that overrides the main model's hyperparameters and the number of neighbours."""
        unknown_params = sorted(
            set(main or ()).difference(field.name for field in fields(self.main))
        )
        if unknown_params:
            raise ValueError(
                f"the main model has no parameter {', '.join(unknown_params)}"
            )
        k = self.neighbours.k if neighbours is None else neighbours
        if k < 1:
            raise ValueError("at least one neighbour is needed")
        return replace(
            self,
            main=replace(self.main, **(main or {})),
            neighbours=replace(self.neighbours, k=k),
        )

    def stack(
        self, folds: int = 3, scale_naive_bayes: bool = True
    ) -> StackingClassifier:
        """Build a stacking ensemble of the five base learners with a logistic regression meta-learner."""
        naive_bayes = GaussianNaiveBayes()
        base_learners = {
            "deep_boosted": self.deep,
            "main_boosted": self.main,
            "forest": self.forest,
            "naive_bayes": (
                standardized(naive_bayes) if scale_naive_bayes else naive_bayes
            ),
            "neighbours": standardized(self.neighbours),
        }
        return StackingClassifier(base_learners, folds)

    def search_main(self, df: DataFrame) -> list[Trial]:
        """Run a random search over the main model's hyperparameters with 5-fold cross-validation."""
        candidates = sample_parameters(
            MAIN_SEARCH_SPACE, self.search_trials, self.main.seed
        )
        return search(
            df, lambda **params: replace(self.main, **params), candidates, folds=5
        )

    def search_neighbours(self, df: DataFrame) -> list[Trial]:
        """Run a grid search over the number of neighbours with 3-fold cross-validation."""
        return search_neighbours(df, NEIGHBOUR_COUNTS, 3, self.neighbours.recall)

    def search_svm(self, df: DataFrame) -> list[Trial]:
        """Run a grid search over the SVM cost parameter with 3-fold cross-validation."""
        return search(
            df,
            lambda cost: standardized(KernelSvm(cost, calibration_folds=0)),
            grid(cost=SVM_COSTS),
            3,
        )


MODELS = Models()
APPROXIMATE_NEIGHBOURS = replace(MODELS.neighbours, recall=0.92)
