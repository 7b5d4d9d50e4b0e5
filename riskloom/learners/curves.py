"""Exact log loss and AUC after each boosting round, without exploding the data to one record per row and round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.learners.boosted_model import BoostedTreesModel
from riskloom.learners.examples import random_sample
from riskloom.session import share

RANGE_ROWS = 1_000_000
MARGINS_PER_TASK = 16_000_000
_SAMPLES_PER_RANGE = 20
_MARGIN_COUNT_DTYPE = np.dtype([("margin", "<f8"), ("count", "<u4")])


def log_loss_by_round(model: BoostedTreesModel, rows: DataFrame) -> DataFrame:
    """Return ``(n_trees, log_loss)``, averaged over all rows. Each batch emits one partial sum per round."""
    broadcast = share(rows.sparkSession, model)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = 1.0 - 2 * batch["label"].to_numpy()
            losses = [
                np.sum(
                    np.maximum(signs * margins, 0) + np.log1p(np.exp(-np.abs(margins)))
                )
                for margins in broadcast.value.staged_margins(batch["features"])
            ]
            rounds = np.arange(1, len(losses) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "n_trees": rounds,
                    "loss": losses,
                    "n_rows": [len(batch)] * len(losses),
                }
            )

    partial_sums = rows.select("label", "features").mapInArrow(
        sum_losses, "n_trees int, loss double, n_rows bigint"
    )
    return partial_sums.groupBy("n_trees").agg(
        (F.sum("loss") / F.sum("n_rows")).alias("log_loss")
    )


def auc_by_round(model: BoostedTreesModel, rows: DataFrame) -> DataFrame:
    """Return ``(n_trees, auc)`` over all rows, counting ties as half. The AUC is null if either class is absent.

    Each round's margins are range-partitioned (about ``RANGE_ROWS`` rows each) and shuffled as packed value counts.
    Concordant pairs are counted by sorting within a range, and from per-range class counts across ranges.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    broadcast = share(
        spark, (model, _sample_range_boundaries(model, rows, -(-n_rows // RANGE_ROWS)))
    )

    def count_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        booster, bounds_by_round = broadcast.value
        for batch in batches:
            class_indices, records = [
                np.flatnonzero(batch["label"].to_numpy() == label) for label in (0, 1)
            ], []
            for n_trees, (margins, bounds) in enumerate(
                zip(booster.staged_margins(batch["features"]), bounds_by_round), 1
            ):
                by_range = zip(
                    *(
                        _count_margins_by_range(margins.take(indices), bounds)
                        for indices in class_indices
                    )
                )
                records += [
                    (n_trees, range_id, *pair)
                    for range_id, pair in enumerate(by_range)
                    if any(pair)
                ]
            yield pa.record_batch(
                list(map(list, zip(*records))),
                ["n_trees", "part", "negatives", "positives"],
            )

    key_schema = "n_trees bigint, part bigint"
    packed = rows.select("label", "features").mapInArrow(
        count_margins, f"{key_schema}, negatives binary, positives binary"
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        n_rows * len(model.left) // MARGINS_PER_TASK,
    )
    ranges = packed.repartition(n_tasks, "n_trees", "part").groupBy("n_trees", "part")
    counts = ranges.applyInArrow(
        _count_concordant_pairs,
        f"{key_schema}, negatives double, positives double, wins double",
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy("n_trees").orderBy("part")
    ) - F.col("negatives")
    counts = counts.withColumn(
        "wins", F.col("wins") + F.col("positives") * negatives_below
    )
    auc = F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return (
        counts.groupBy("n_trees")
        .agg(auc.alias("auc"))
        .withColumn("n_trees", F.col("n_trees").cast("int"))
    )


def _sample_range_boundaries(
    model: BoostedTreesModel, rows: DataFrame, n_ranges: int
) -> np.ndarray:
    """Estimate each round's margin range boundaries from a random sample. They affect load balance, not the AUC."""
    if n_ranges <= 1:
        return np.zeros((len(model.left), 0))
    sample = (
        random_sample(rows, _SAMPLES_PER_RANGE * n_ranges, seed=0)
        .select("features")
        .toArrow()["features"]
    )
    ranks = np.arange(1, n_ranges) * len(sample) // n_ranges
    return np.array(
        [np.sort(margins)[ranks] for margins in model.staged_margins(sample)]
    )


def _count_margins_by_range(margins: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return each range's distinct margins and their counts, packed as bytes."""
    values, counts = np.unique(margins, return_counts=True)
    margin_counts = np.empty(len(values), _MARGIN_COUNT_DTYPE)
    margin_counts["margin"], margin_counts["count"] = values, counts
    return [
        part.tobytes() for part in np.split(margin_counts, values.searchsorted(bounds))
    ]


def _count_concordant_pairs(key: tuple, tallies: pa.Table) -> pa.Table:
    """Count one range's rows per class and the pairs where the positive has the higher margin. Ties count as half."""
    by_class = (
        np.frombuffer(b"".join(tallies[name].to_pylist()), _MARGIN_COUNT_DTYPE)
        for name in ("negatives", "positives")
    )
    negatives, positives = (
        margin_counts.take(margin_counts["margin"].argsort())
        for margin_counts in by_class
    )
    cum_negatives = np.r_[0.0, negatives["count"].cumsum(dtype=float)]
    negatives_below = (
        sum(
            cum_negatives[negatives["margin"].searchsorted(positives["margin"], side)]
            for side in ("left", "right")
        )
        / 2
    )
    weights = positives["count"].astype(float)
    counts = {
        "negatives": [cum_negatives[-1]],
        "positives": [weights.sum()],
        "wins": [np.sum(weights * negatives_below)],
    }
    return pa.table({"n_trees": [key[0]], "part": [key[1]], **counts})
