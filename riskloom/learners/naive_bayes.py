"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal_sql
from riskloom.learners.examples import with_margin
from riskloom.stage import Fitted, Unfitted


@dataclass(eq=False)
class GaussianNaiveBayes(Unfitted):
    """Models each feature as normally distributed within each class, with class frequencies as priors.

    Every variance is increased by ``smoothing`` times the largest feature variance, to avoid dividing
    by zero on constant features. For standardised features, the increase is just ``smoothing``.
    """

    smoothing: float = 1e-9

    def _fit(self, df: DataFrame) -> GaussianNaiveBayesModel:
        exploded_df = df.select(
            "label", F.posexplode("features").alias("position", "value")
        )
        moments_df = exploded_df.groupBy("label", "position").agg(
            F.count("*"), F.avg("value"), F.var_pop("value")
        )
        moment_rows = sorted(moments_df.collect())
        labels = sorted({row.label for row in moment_rows})
        if not labels:
            raise ValueError("naive Bayes cannot be fitted without rows")
        counts, means, variances = np.array([row[2:] for row in moment_rows]).T.reshape(
            3, len(labels), -1
        )
        overall_means = np.average(means, axis=0, weights=counts)
        max_variance = (
            np.average(
                variances + (means - overall_means) ** 2, axis=0, weights=counts
            ).max()
            or 1.0
        )
        # A missing class gets a pseudocount of 0.5 and reuses the other class's means and variances.
        class_counts = {0: 0.5, 1: 0.5} | dict(zip(labels, counts[:, 0]))
        class_indices = [0, -1]
        smoothed = variances[class_indices] + self.smoothing * max_variance
        return GaussianNaiveBayesModel(
            math.log(class_counts[1] / class_counts[0]),
            means[class_indices].tolist(),
            smoothed.tolist(),
        )


@dataclass(eq=False)
class GaussianNaiveBayesModel(Fitted):
    """Adds ``margin`` (log odds) and ``probability`` columns. The moments are indexed by ``[label][feature]``."""

    prior_log_odds: float
    means: Sequence[Sequence[float]]
    variances: Sequence[Sequence[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        def neg_log_likelihood(label: int, x: Column, position: Column) -> Column:
            mean, variance = (
                F.expr(array_literal_sql(moment[label]))[position]
                for moment in (self.means, self.variances)
            )
            return (F.log(variance) + (x - mean) * (x - mean) / variance) / 2

        # Subtract per feature, before summing, so that a large term common to both classes cancels exactly.
        log_likelihood_ratios = F.transform(
            "features",
            lambda x, position: neg_log_likelihood(0, x, position)
            - neg_log_likelihood(1, x, position),
        )
        return with_margin(
            df,
            F.aggregate(
                log_likelihood_ratios,
                F.lit(self.prior_log_odds),
                lambda acc, term: acc + term,
            ),
        )
