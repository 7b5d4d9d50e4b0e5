"""Quantile binning for the tree learners. Each feature value is encoded as a one-byte bin index.

Each training subset is binned on its own exact quantiles, so rows outside the subset cannot leak into its model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learners.examples import as_matrix
from riskloom.learners.trees import MAX_BINS
from riskloom.operators.lineage import checkpoint, run_once, temporary_checkpoints
from riskloom.operators.ordering import order_statistics
from riskloom.session import map_concurrently, ship_package

_SLICE_WIDTH = 16
_MAX_BIN_EDGE = np.finfo(float).max


class TrainingSubset(NamedTuple):
    """The filter condition, class counts and feature count of one model's training rows."""

    condition: Column
    class_sizes: tuple[int, int]
    width: int

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes)


class BinnedRows(NamedTuple):
    """``bins`` (indexed by ``[feature, row]``) and ``labels``, in ID order. ``edges`` holds each bin's upper bound."""

    edges: np.ndarray
    bins: np.ndarray
    labels: np.ndarray


def build_training_subsets(
    df: DataFrame, conditions: Sequence[Column], max_rows: int | None, seed: int
) -> list[TrainingSubset]:
    """Validate the rows and build one subset per condition, randomly downsampling any that exceed ``max_rows``."""
    label = F.col("label")
    sample_hash = F.xxhash64(F.lit(f"fitted {seed}"), "id")
    is_valid = (
        label.isin(0, 1)
        & (F.array_min("features") > -np.inf)
        & (F.array_max("features") < np.inf)
    )
    counts = [
        F.count_if(condition & (label == value))
        for condition in conditions
        for value in (0, 1)
    ]
    n_invalid, width, *sizes = df.agg(
        F.count("*") - F.count_if(is_valid), F.max(F.size("features")), *counts
    ).first()
    subsets = [
        TrainingSubset(condition, pair, width)
        for condition, pair in zip(conditions, zip(sizes[::2], sizes[1::2]))
    ]
    if n_invalid or not width or not all(subset.n_rows for subset in subsets):
        raise ValueError(
            "trees need a row and a feature, finite features, and a label of 0 or 1 in every row"
        )
    if max_rows is None or all(subset.n_rows <= max_rows for subset in subsets):
        return subsets

    def build_sample_filter(subset: TrainingSubset) -> Column:
        hashes_df = df.filter(subset.condition).select(
            F.lit(0).alias("all"), sample_hash.alias("value")
        )
        cutoff_row = order_statistics(hashes_df, ["all"], f"array({max_rows})").first()
        return (
            subset.condition & (sample_hash < cutoff_row.value_at[max_rows])
            if cutoff_row
            else subset.condition
        )

    return build_training_subsets(
        df, map_concurrently(df.sparkSession, build_sample_filter, subsets), None, seed
    )


def compute_distributed_bin_edges(
    df: DataFrame, subset: TrainingSubset, max_bins: int
) -> np.ndarray:
    """Compute bin edges for a subset of any size. The edges match those computed by ``run_on_binned``."""
    ranks = _quantile_ranks(subset.n_rows, max_bins)
    exploded_df = df.filter(subset.condition).select(
        F.posexplode("features").alias("position", "value")
    )
    quantiles = sorted(
        order_statistics(
            exploded_df, ["position"], f"array({', '.join(map(str, ranks))})"
        ).collect()
    )
    return _edges_from_quantiles(
        np.array([[row.value_at[rank] for rank in ranks] for row in quantiles])
    )


def to_bins(edges: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the bin index of each value, indexed by ``[feature, row]``."""
    return np.stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, columns)]
    )


def feature_bin_offsets(edges: np.ndarray) -> np.ndarray:
    """Return each feature's start offset in the flattened array of used bins, followed by the total bin count."""
    return np.concatenate([[0], np.cumsum((edges < _MAX_BIN_EDGE).sum(axis=1) + 1)])


def run_on_binned(
    df: DataFrame,
    subsets: Sequence[TrainingSubset],
    max_bins: int,
    n_tasks: int,
    func: Callable[[int, int, BinnedRows], Any],
) -> list[list]:
    """Run ``func(subset_index, task_index, binned_rows)`` in ``n_tasks`` tasks per subset and collect the results.

    The caller must limit the subset sizes. Subsets are binned in parallel, a few features at a time, so each task
    receives only one byte per value.
    """
    spark = df.sparkSession
    ship_package(spark)
    subset_indices = F.array_compact(
        F.array(*[F.when(subset.condition, i) for i, subset in enumerate(subsets)])
    )
    slices_df = df.select(
        "id", "label", "features", F.explode(subset_indices).alias("subset")
    )
    slices_df = slices_df.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), F.size("features"), F.lit(_SLICE_WIDTH))),
    )
    slices_df = slices_df.withColumn(
        "features", F.slice("features", F.col("first"), _SLICE_WIDTH)
    )

    def bin_slice(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        columns = as_matrix(group["features"], -1).T.copy()
        edges = _edges_from_quantiles(
            np.sort(columns)[:, _quantile_ranks(len(group), max_bins)]
        )
        binned = BinnedRows(
            edges, to_bins(edges, columns), group["label"].to_numpy().astype(np.uint8)
        )
        return pa.table(
            {"subset": [key[0]], "first": [key[1]], "binned": [pickle.dumps(binned)]}
        )

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_slices = pa.Table.from_batches(batches).sort_by("first")
        task_id = binned_slices["task"][0].as_py()
        edges, bins, labels = zip(
            *(pickle.loads(blob.as_buffer()) for blob in binned_slices["binned"])
        )
        result = func(
            *divmod(task_id, n_tasks),
            BinnedRows(np.concatenate(edges), np.concatenate(bins), labels[0]),
        )
        yield pa.record_batch({"task": [task_id], "result": [pickle.dumps(result)]})

    binned_df = slices_df.groupBy("subset", "first").applyInArrow(
        bin_slice, "subset int, first int, binned binary"
    )
    task_ids = F.explode(
        F.sequence(F.col("subset") * n_tasks, (F.col("subset") + 1) * n_tasks - 1)
    )
    with temporary_checkpoints():
        # Checkpoint the bins to release the much larger raw-value shuffle before the long-running tasks start.
        tasks_df = (
            checkpoint(binned_df)
            .withColumn("task", task_ids)
            .repartitionById(len(subsets) * n_tasks, "task")
        )
        with run_once(
            tasks_df.mapInArrow(run_task, "task long, result binary")
        ) as query:
            result_table = query.toArrow().sort_by("task")
    results = [pickle.loads(blob.as_buffer()) for blob in result_table["result"]]
    return [
        results[start : start + n_tasks] for start in range(0, len(results), n_tasks)
    ]


def _quantile_ranks(n_rows: int, max_bins: int) -> list[int]:
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}")
    return [step * (n_rows - 1) // (max_bins - 1) for step in range(max_bins)]


def _edges_from_quantiles(quantiles: np.ndarray) -> np.ndarray:
    """Place edges at the midpoints between each feature's distinct quantiles. Unused bins get ``_MAX_BIN_EDGE``."""
    edges = np.full(quantiles.shape, _MAX_BIN_EDGE)
    for feature_edges, values in zip(edges, map(np.unique, quantiles)):
        feature_edges[: len(values) - 1] = values[:-1] / 2 + values[1:] / 2
    return edges
