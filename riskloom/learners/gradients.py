"""Gradient histograms for split finding in gradient boosting, computed on one block of rows or across many.

Gradients are quantised to a grid on which every floating-point sum is exact, so the fitted model is bitwise
identical regardless of how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from riskloom.learners.binned import feature_bin_offsets, to_bins
from riskloom.learners.blocks import (
    FAN_IN,
    MAX_BLOCK_ROWS,
    Blocks,
    add_terms,
    repartition_by_id_hash,
    enable_buffer_reuse,
)
from riskloom.learners.examples import as_matrix, logistic
from riskloom.learners.local_arrays import LocalArrayStore

TREES_PER_CHECKPOINT = 32
# Up to this many rows x trees per core, replaying the trees on each pass is cheaper than caching new margins.
_REPLAYED_ROWS = 1 << 17
# These sizes keep the working set within the CPU caches while accumulating a histogram.
_VALUES_PER_CHUNK = 1 << 15
_BATCH_ROWS = 1 << 11
_ROWS_PER_CHUNK = 1 << 14
_GROUPS_PER_CHUNK = 4
_JOINT_BITS = 12
# Minimum row count at which joint histograms save more time than it takes to marginalise them.
_JOINT_ROWS = 1 << 12
# Minimum row count at which joint histograms are also faster than skipping the most frequent bins.
_INDEXED_ROWS = 1 << 14


class LogLoss(NamedTuple):
    """Log loss parameters: the class weights, the initial margin and the gradient quantisation step."""

    weights: np.ndarray
    start: float
    grid: float

    @classmethod
    def of(cls, class_counts: Sequence[int], balanced: bool) -> LogLoss:
        """Build the loss from per-class row counts. A missing class gets a pseudocount of 0.5."""
        counts = np.maximum(class_counts, 0.5)
        grid = 2.0 ** (sum(class_counts).bit_length() - 52)
        if balanced:
            return cls(counts.sum() / (2 * counts), 0.0, grid)
        return cls(np.ones(2), float(np.log(counts[1] / counts[0])), grid)

    def derivatives(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's gradient (real part) and hessian (imaginary part), packed so one pass sums both."""
        derivatives = np.empty(len(labels), complex)
        scale_by_label = self.weights / self.grid
        for margin, label, out in _iter_column_chunks(margins, labels, derivatives):
            p = logistic(margin)
            scale = scale_by_label.take(label)
            np.multiply(np.rint(scale * (p - label)), self.grid, out=out.real)
            np.multiply(np.rint(scale * p * (1 - p)), self.grid, out=out.imag)
        return derivatives


class NodeHistogram:
    """Per-cell derivative sums and row counts for one node. Derivatives of empty cells are not serialised."""

    def __init__(self, derivatives: np.ndarray, counts: np.ndarray):
        self.derivatives = derivatives
        self.counts = counts

    def __add__(self, other: NodeHistogram) -> NodeHistogram:
        return NodeHistogram(
            self.derivatives + other.derivatives, self.counts + other.counts
        )

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.derivatives.compress(self.counts > 0), self.counts.astype(
            np.min_scalar_type(self.counts.max())
        )

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        nonempty_derivatives, counts = state
        self.derivatives, self.counts = np.zeros(len(counts), complex), counts.astype(
            np.intp
        )
        self.derivatives[np.flatnonzero(counts > 0)] = nonempty_derivatives


class GradientBlock:
    """One task's binned rows, with their margins and their node assignments in the tree being grown.

    The bin indices of each feature group are bit-packed into one integer in ``codes``, indexed by ``[group, row]``.
    A histogram has one cell per (feature, bin); ``starts`` holds each feature's offset, then the total cell count.
    """

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, offsets: np.ndarray, loss: LogLoss
    ):
        self.labels = labels.astype(np.uint8)
        self.starts = offsets
        self.loss = loss
        self._groups = _group_features_by_bits(np.diff(offsets).tolist())
        self.codes = np.zeros((len(self._groups), len(labels)), np.uint16)
        self._group_of = np.empty(len(bins), np.intp)
        self._shifts, self._masks = np.empty((2, len(bins), 1), np.uint16)
        for group_index, group in enumerate(self._groups):
            shift = 0
            for feature, bits in reversed(group):
                self._group_of[feature], self._shifts[feature] = group_index, shift
                self._masks[feature] = ((1 << bits) - 1) << shift
                self.codes[group_index] |= bins[feature].astype(np.uint16) << shift
                shift += bits
        self._root_counts = np.hstack(
            [
                np.bincount(values, minlength=n)
                for values, n in zip(bins, np.diff(offsets))
            ]
        )
        self.margins = np.full(len(labels), loss.start)
        self._derivatives = loss.derivatives(self.margins, labels)
        self._return_to_root()

    def __getstate__(self) -> dict:
        """Omit derivatives (a pass needs few of them) and node assignments (derived from the tree) when pickling."""
        return vars(self) | {"_derivatives": None, "_nodes": None}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._return_to_root()

    @property
    def derivatives(self) -> np.ndarray:
        """The gradient and hessian of every row."""
        return (
            self.loss.derivatives(self.margins, self.labels)
            if self._derivatives is None
            else self._derivatives
        )

    @property
    def by_row(self) -> np.ndarray:
        """The unpacked bin indices, indexed by ``[row, feature]``."""
        batches = _split_into_chunks(np.arange(len(self.labels)), _BATCH_ROWS)
        return np.concatenate(
            [self._bins_of(rows).T.astype(np.uint8, order="C") for rows in batches]
        )

    def add(self, tree: np.ndarray, leaf_values: np.ndarray) -> None:
        """Add a finished tree's leaf values to the margins."""
        self.add_all([(tree, leaf_values)])

    def add_all(self, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add several trees' leaf values to the margins. Derivatives are computed only for the final margins."""
        for tree, leaf_values in trees:
            for margins, leaves in _iter_column_chunks(
                self.margins, self._descend(tree)
            ):
                margins += leaf_values.take(leaves)
            self._return_to_root()
        if self._derivatives is not None:
            self._derivatives = self.loss.derivatives(self.margins, self.labels)

    def histograms(self, tree: np.ndarray, nodes: Sequence[int]) -> np.ndarray:
        """Return cumulative gradient, hessian and row count histograms, indexed by ``[node, statistic, cell]``."""
        return _cumulative_histograms(self.cell_sums(tree, nodes), self.starts)

    def cell_sums(self, tree: np.ndarray, nodes: Sequence[int]) -> list[NodeHistogram]:
        """Return the non-cumulative histogram of each node."""
        leaves, histograms = self._descend(tree), []
        for node in nodes:
            if node:
                [rows] = (leaves == node).nonzero()
                histograms.append(
                    NodeHistogram(*self._sum_rows(rows, self._derivatives_of(rows)))
                )
            else:
                histograms.append(NodeHistogram(*self._sum_root(self.derivatives)))
        return histograms

    def _derivatives_of(self, rows: np.ndarray) -> np.ndarray:
        if self._derivatives is None:
            return self.loss.derivatives(
                self.margins.take(rows), self.labels.take(rows)
            )
        return self._derivatives.take(rows)

    def _bins_of(self, rows: np.ndarray) -> np.ndarray:
        bins = self.codes.take(rows, axis=1).take(self._group_of, axis=0)
        bins &= self._masks
        bins >>= self._shifts
        return bins

    def _sum_root(self, derivatives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(derivatives) < _JOINT_ROWS:
            return self._sum_singly(np.arange(len(derivatives)), derivatives)
        return self._sum_jointly(None, derivatives)

    def _sum_rows(
        self, rows: np.ndarray, derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._sum_singly(rows, derivatives)
            if len(rows) < _JOINT_ROWS
            else self._sum_jointly(rows, derivatives)
        )

    def _sum_singly(
        self, rows: np.ndarray, derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate ``rows`` directly into per-feature histograms, one chunk of features at a time."""
        sums = np.zeros(self.starts[-1], complex)
        counts = np.empty(self.starts[-1], np.intp)
        bins = self._bins_of(rows)
        step = min(len(bins), -(-_VALUES_PER_CHUNK // max(len(rows), 1)))
        tiled_derivatives = np.tile(derivatives, step)
        for start in range(0, len(bins), step):
            offsets = self.starts[start : start + step + 1]
            cells = bins[start : start + step].astype(np.intp)
            cells += offsets[:-1, None] - offsets[0]
            np.add.at(
                sums[offsets[0] : offsets[-1]],
                cells.ravel(),
                tiled_derivatives[: cells.size],
            )
            counts[offsets[0] : offsets[-1]] = np.bincount(
                cells.ravel(), minlength=offsets[-1] - offsets[0]
            )
        return sums, counts

    def _sum_jointly(
        self, rows: np.ndarray | None, derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate ``rows`` (all rows if None) into one joint histogram per feature group, then marginalise."""
        sums = np.empty(self.starts[-1], complex)
        counts = self._root_counts.copy()
        offsets = self.starts.tolist()
        for groups, columns in zip(
            _split_into_chunks(self._groups, _GROUPS_PER_CHUNK),
            _split_into_chunks(self.codes, _GROUPS_PER_CHUNK),
        ):
            joint_sums, joint_counts = (
                np.zeros((len(groups), 1 << _JOINT_BITS), dtype)
                for dtype in (complex, np.intp)
            )
            for start in range(0, len(derivatives), _ROWS_PER_CHUNK):
                chunk = slice(start, start + _ROWS_PER_CHUNK)
                for column, group_sums, group_counts in zip(
                    columns, joint_sums, joint_counts
                ):
                    codes = (
                        column[chunk] if rows is None else column.take(rows[chunk])
                    ).astype(np.intp)
                    np.add.at(group_sums, codes, derivatives[chunk])
                    if rows is not None:
                        group_counts += np.bincount(codes, minlength=len(group_counts))
            for group, group_sums, group_counts in zip(
                groups, joint_sums, joint_counts
            ):
                _marginalise_joint_histogram(group_sums, group, offsets, sums)
                if rows is not None:
                    _marginalise_joint_histogram(group_counts, group, offsets, counts)
        return sums, counts

    def _return_to_root(self) -> None:
        self._nodes, self._n_nodes = np.zeros(len(self.labels), np.uint8), 1

    def _descend(self, tree: np.ndarray) -> np.ndarray:
        """Return each row's leaf. Each new split scans a whole column, which is cheaper than gathering its rows."""
        nodes = self._nodes.astype(np.min_scalar_type(tree.shape[1]), copy=False)
        for node, (feature, threshold, left) in enumerate(tree.T.tolist()):
            if left >= self._n_nodes:
                bins = self.codes[self._group_of[feature]] & self._masks.item(feature)
                deltas = (
                    (bins > threshold << self._shifts.item(feature))
                    .view(np.uint8)
                    .astype(nodes.dtype, copy=False)
                )
                deltas += left - node
                deltas *= (nodes == node).view(np.uint8)
                nodes += deltas
        self._nodes, self._n_nodes = nodes, tree.shape[1]
        return nodes


class IndexedBlock(GradientBlock):
    """A faster ``GradientBlock`` that uses four times the memory, for rows that stay in one task for a whole fit.

    Imputation makes one bin of most features far more frequent than the rest. Its sums can be derived from the
    total, so only the other cells are accumulated. Each row stores those first, and rows are sorted by how many
    they have. The root's rows never change, so they are also indexed by cell: gathering is cheaper than scattering.
    """

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, offsets: np.ndarray, loss: LogLoss
    ):
        mode_bins = np.array(
            [np.bincount(values).argmax() for values in bins], np.uint8
        )
        lengths = (bins != mode_bins[:, None]).sum(axis=0)
        order = np.argsort(lengths, kind="stable")
        super().__init__(bins.take(order, axis=1), labels[order], offsets, loss)
        self._lengths, self._fullest, row_bins = (
            lengths[order],
            offsets[:-1] + mode_bins,
            self.by_row,
        )
        self._step = max(_VALUES_PER_CHUNK // len(bins), 1)
        self._cells = np.empty(row_bins.shape, np.min_scalar_type(offsets[-1]))
        for values, cells in zip(
            _split_into_chunks(row_bins, self._step),
            _split_into_chunks(self._cells, self._step),
        ):
            cells[:] = np.take_along_axis(
                values + offsets[:-1],
                np.argsort(values == mode_bins, kind="stable"),
                axis=1,
            )
        self._root_lists = [
            list(self._list_by_cell(values.T.copy()))
            for values in _split_into_chunks(row_bins, _BATCH_ROWS)
        ]

    def _list_by_cell(self, bins: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a batch's inverted index as (cells, offsets, rows) per feature chunk, skipping the most frequent bins."""
        for features in _split_into_chunks(
            np.arange(len(bins)), _VALUES_PER_CHUNK // bins.shape[1]
        ):
            rows = bins[features].argsort(kind="stable")
            cells = np.sort(bins[features], kind="stable") + self.starts[features, None]
            is_indexed = cells != self._fullest[features, None]
            cell_offsets = np.flatnonzero(np.diff(cells[is_indexed], prepend=-1))
            yield cells[is_indexed][cell_offsets], cell_offsets, rows[
                is_indexed
            ].astype(np.uint16)

    def _sum_rows(
        self, rows: np.ndarray, derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) >= _INDEXED_ROWS:
            return self._sum_jointly(rows, derivatives)
        sums = np.zeros(self.starts[-1], complex)
        counts = np.zeros(self.starts[-1], np.intp)
        for chunk_rows, values in zip(
            _split_into_chunks(rows, self._step),
            _split_into_chunks(derivatives, self._step),
        ):
            cells = self._cells.take(chunk_rows, axis=0)[
                :, : self._lengths[chunk_rows[-1]]
            ].astype(np.intp)
            np.add.at(sums, cells.ravel(), values.repeat(cells.shape[1]))
            counts += np.bincount(cells.ravel(), minlength=len(sums))
        return self._with_fullest(sums, derivatives.sum()), self._with_fullest(
            counts, len(derivatives)
        )

    def _sum_root(self, derivatives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(self.starts[-1], complex)
        for values, inverted_index in zip(
            _split_into_chunks(derivatives, _BATCH_ROWS), self._root_lists
        ):
            for cells, cell_offsets, rows in inverted_index:
                sums[cells] += np.add.reduceat(values.take(rows), cell_offsets)
        return self._with_fullest(sums, derivatives.sum()), self._root_counts.copy()

    def _with_fullest(self, sums: np.ndarray, total: complex) -> np.ndarray:
        sums[self._fullest] += total - np.add.reduceat(sums, self.starts[:-1])
        return sums


def _cumulative_histograms(
    nodes: Sequence[NodeHistogram], offsets: np.ndarray
) -> np.ndarray:
    """Return per-feature cumulative sums, indexed by ``[node, statistic, cell]``. Mutates the input histograms."""
    histograms = np.empty((len(nodes), 3, offsets[-1]))
    for node, out in zip(nodes, histograms):
        for sums in (node.derivatives, node.counts):
            # All features have the same total, so subtracting it at each feature boundary resets the cumulative sum.
            sums[offsets[1:-1]] -= sums[: offsets[1]].sum()
        cumulative = node.derivatives.cumsum()
        out[0], out[1], out[2] = cumulative.real, cumulative.imag, node.counts.cumsum()
    return histograms


def _group_features_by_bits(n_bins: Sequence[int]) -> list[list[tuple[int, int]]]:
    """Pack features into groups of at most ``_JOINT_BITS`` bits, each a list of (feature, bit width) pairs."""
    pending = sorted(
        enumerate((n - 1).bit_length() for n in n_bins), key=lambda pair: -pair[1]
    )
    groups = []
    while pending:
        group, remaining, used_bits = [], [], 0
        for feature, bits in pending:
            if used_bits + bits <= _JOINT_BITS:
                group.append((feature, bits))
                used_bits += bits
            else:
                remaining.append((feature, bits))
        groups.append(group)
        pending = remaining
    return groups


def _marginalise_joint_histogram(
    joint: np.ndarray,
    group: Sequence[tuple[int, int]],
    offsets: Sequence[int],
    out: np.ndarray,
) -> None:
    """Marginalise a group's joint histogram into per-feature histograms, writing them to ``out``."""
    joint = joint[: 1 << sum(bits for _, bits in group)]
    for feature, bits in group:
        start = offsets[feature]
        end = offsets[feature + 1]
        joint = joint.reshape(1 << bits, -1)
        out[start:end], joint = joint[: end - start].sum(axis=1), joint[
            : end - start
        ].sum(axis=0)


def _split_into_chunks(rows: Sequence, chunk_size: int) -> list:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _iter_column_chunks(*columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    return zip(*(_split_into_chunks(column, _ROWS_PER_CHUNK) for column in columns))


def _apply_pending_trees(trees: Sequence[tuple], rows: GradientBlock) -> GradientBlock:
    if trees:
        rows.add_all(trees)
    return rows


class _ExecutorCachedBlock(GradientBlock):
    """A merged block whose codes are cached on the executor, so little more than the margins is serialised.

    On a cache miss during deserialisation, ``codes`` is None and added trees are queued until it is restored.
    """

    def __init__(
        self,
        block_id: int,
        parts: Sequence[GradientBlock],
        loss: LogLoss,
        copies: LocalArrayStore,
    ):
        vars(self).update(vars(parts[0]))
        self._number = block_id
        self._copies = copies
        self._waiting = []
        self._root_counts = sum(part._root_counts for part in parts)
        self.labels = np.hstack([part.labels for part in parts])
        self.loss, self.margins = loss, np.full(len(self.labels), loss.start)
        self.codes = np.hstack([part.codes for part in parts])
        self._return_to_root()
        copies.put(block_id, self.codes)

    def __getstate__(self) -> dict:
        return super().__getstate__() | {"codes": None}

    def __setstate__(self, state: dict) -> None:
        super().__setstate__(state)
        self.restore(self._copies.get(self._number))

    def restore(self, codes: np.ndarray | None) -> None:
        """Set the block's codes and, unless they are None, apply any queued trees."""
        self.codes = codes
        self.add_all([])

    def add_all(self, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add several trees' leaf values to the margins, or queue the trees until the codes are available."""
        self._waiting += trees
        if self.codes is not None:
            super().add_all(self._waiting)
            self._waiting = []


def _cache_blocks_on_executor(
    loss: LogLoss,
    copies: LocalArrayStore,
    n_joined: int,
    task: int,
    blocks: Iterator[tuple],
) -> Iterator[tuple]:
    """Merge a task's stored blocks into executor-cached blocks with initial margins, keyed by ``(task, block_id)``."""
    while batch := list(islice(blocks, n_joined)):
        block_id = batch[0][0]
        parts = [arrays["rows"] for _, arrays in batch]
        yield (task, block_id), {
            "rows": _ExecutorCachedBlock(block_id, parts, loss, copies)
        }


def _update_block_margins(
    trees: Sequence[tuple], rows: GradientBlock
) -> dict[str, GradientBlock]:
    return {"rows": _apply_pending_trees(trees, rows)}


def _histograms_or_cache_misses(
    tree: np.ndarray, nodes: Sequence[int], key: tuple, rows: _ExecutorCachedBlock
) -> list:
    """Return ``[missing_keys, *node_histograms]``. A cache miss gives the block's key and all-zero histograms."""
    if rows.codes is not None:
        return [[], *rows.cell_sums(tree, nodes)]
    return [
        [key],
        *[
            NodeHistogram(
                np.zeros(rows.starts[-1], complex), np.zeros(rows.starts[-1], np.intp)
            )
            for _ in nodes
        ],
    ]


class GradientBlocks:
    """Gradient blocks distributed across the cluster, for data of any size. Each ``histograms`` call is one Spark job.

    The codes are stored in a reliable checkpoint and copied to the executors that process them. The margins are
    re-cached every few trees (lazily, by the next job) and checkpointed periodically.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, edges: np.ndarray, loss: LogLoss, count: int
    ):
        def bin_block(batches: Iterator[pa.RecordBatch]) -> dict[str, GradientBlock]:
            parts = (
                (to_bins(edges, as_matrix(b["features"], -1).T), b["label"].to_numpy())
                for b in batches
            )
            bins, labels = map(np.hstack, zip(*parts))
            return {
                "rows": GradientBlock(bins, labels, feature_bin_offsets(edges), loss)
            }

        partitioned_df = repartition_by_id_hash(
            rows.select("id", "label", "features"), count, seed=0
        )
        self._stored = Blocks.pack(
            partitioned_df, count, bin_block, ["rows"]
        ).checkpoint()
        self._copies = LocalArrayStore()
        self._by_core = self._stored.by_core()
        self._starts = feature_bin_offsets(edges)
        self._n_joined = max(MAX_BLOCK_ROWS * count // n_rows, 1)
        self._n_replayed = _REPLAYED_ROWS * self._by_core.getNumPartitions() // n_rows
        self._superseded: list[Blocks] = []
        self._start(loss)
        enable_buffer_reuse()

    def restart(self, loss: LogLoss) -> None:
        """Discard all trees so another model can be fitted on the same binned data."""
        self._superseded.append(self._cached)
        self._start(loss)

    def add(self, tree: np.ndarray, leaf_values: np.ndarray) -> None:
        """Add a finished tree's leaf values to the margins."""
        self._recent, self._n_trees = (
            *self._recent,
            (tree, leaf_values),
        ), self._n_trees + 1
        self.blocks = self._cached.advance(partial(_update_block_margins, self._recent))
        should_checkpoint = self._n_trees % TREES_PER_CHECKPOINT == 0
        # Re-cache blocks that moved to another executor, or each pass would incur a locality wait for the old one.
        if (
            should_checkpoint
            or self._has_moved
            or len(self._recent) >= self._n_replayed
        ):
            self._superseded.append(self._cached)
            self.blocks = self._cached = self.blocks.hold()
            self._recent, self._has_moved = (), False
        if should_checkpoint:
            self.blocks.held.checkpoint()

    def histograms(self, tree: np.ndarray, nodes: Sequence[int]) -> np.ndarray:
        """Return the cumulative histograms summed over all blocks."""
        missing_keys, *sums = self.blocks.total(
            partial(_histograms_or_cache_misses, tree, nodes), ["rows"]
        )
        if missing_keys:
            sums = reduce(
                add_terms, self._sum_restored(tree, nodes, set(missing_keys)), sums
            )
            self._has_moved = True
        self._release_superseded()
        return _cumulative_histograms(sums, self._starts)

    def close(self) -> None:
        """Unpersist the cached blocks and delete the executor-local copies."""
        self._superseded.append(self._cached)
        self._release_superseded()
        self._copies.release(self._cached.held.context)

    def _start(self, loss: LogLoss) -> None:
        self._settle = partial(
            _cache_blocks_on_executor, loss, self._copies, self._n_joined
        )
        self.blocks = self._cached = replace(
            self._stored, held=self._read_stored()
        ).hold()
        self._recent, self._n_trees, self._has_moved = (), 0, False

    def _read_stored(self) -> RDD:
        return self._by_core.mapPartitionsWithIndex(self._settle)

    def _sum_restored(
        self, tree: np.ndarray, nodes: Sequence[int], missing_keys: set[tuple]
    ) -> Iterator[list[NodeHistogram]]:
        """Yield histograms for blocks that missed the executor cache, reloading their codes from the checkpoint."""

        def restore_and_sum(
            rows: _ExecutorCachedBlock, codes: np.ndarray
        ) -> list[NodeHistogram]:
            rows.restore(codes)
            return rows.cell_sums(tree, nodes)

        def sum_partition(pairs: Iterator[tuple]) -> Iterator[list[NodeHistogram]]:
            yield reduce(
                add_terms,
                (
                    restore_and_sum(arrays["rows"], codes)
                    for (key, arrays), codes in pairs
                    if key in missing_keys
                ),
            )

        zipped_rdd = self.blocks.held.zip(
            self._read_stored().map(lambda block: block[1]["rows"].codes)
        )
        for partition_ids in _split_into_chunks(
            sorted({task for task, _ in missing_keys}), FAN_IN
        ):
            yield from zipped_rdd.context.runJob(
                zipped_rdd, sum_partition, partition_ids
            )

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().held.unpersist()
