"""Rows packed into blocks of NumPy arrays, for iterative learners that make many passes over the data."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from riskloom.operators.lineage import checkpoint
from riskloom.session import ship_package

FAN_IN = 16
MIN_BLOCKS = 8
MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_ROWS = 250_000
MAX_BLOCK_BYTES = 64 << 20

Arrays = dict[str, np.ndarray]


def choose_num_blocks(n_rows: int, row_bytes: int) -> int:
    """Choose the block count from the data size alone, so the model does not depend on the cluster size."""
    rows_per_block = max(1, min(MAX_BLOCK_ROWS, MAX_BLOCK_BYTES // row_bytes))
    return max(-(-n_rows // rows_per_block), min(MIN_BLOCKS, n_rows // MIN_BLOCK_ROWS))


def repartition_by_id_hash(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Hash-partition the rows by ID into ``count`` partitions and sort each partition by ID.

    Each partition is a reproducible random sample, independent of how the input is partitioned or ordered.
    """
    keyed_df = rows.withColumn(
        "block",
        F.pmod(F.xxhash64(F.lit(f"blocks {seed}"), "id"), F.lit(count)).cast("int"),
    )
    return keyed_df.repartitionById(count, "block").sortWithinPartitions("id")


def _record(block: int, values: dict[str, Any]) -> pa.RecordBatch:
    serialized = {
        name: [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]
        for name, value in values.items()
    }
    return pa.record_batch({"block": pa.array([block], pa.int32()), **serialized})


def _unpack(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, dict[str, Any]]]:
    for row in range(batch.num_rows):
        values = {
            name: pickle.loads(batch[name][row].as_buffer())
            for name in batch.schema.names[1:]
        }
        yield batch["block"][row].as_py(), values


def _block_schema(names: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField("block", IntegerType()),
            *[StructField(name, BinaryType()) for name in names],
        ]
    )


def _sum_in_block_order(results: pa.Table) -> list[np.ndarray]:
    """Sum in block order, so floating-point rounding does not depend on task completion order."""
    partial_sums = [values["result"] for _, values in _unpack(results.sort_by("block"))]
    return [sum(terms) for terms in zip(*partial_sums)]


def add_terms(
    one: Sequence[np.ndarray], other: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [left + right for left, right in zip(one, other)]


@cache
def _configure_worker() -> None:
    # Workers run garbage collection after each task, and scanning the loaded modules costs as much as a data pass.
    gc.freeze()
    enable_buffer_reuse()


def enable_buffer_reuse() -> None:
    """Allocate and free one large buffer so glibc reuses smaller buffers instead of calling mmap for each."""
    np.empty(30 << 20, np.uint8)


def _apply_to_block(func: Callable, /, *args: Any, **arrays: Any) -> Any:
    _configure_worker()
    return func(*args, **arrays)


def _sum_cached_blocks(
    held: RDD, func: Callable[..., Sequence[np.ndarray]], inputs: Sequence[str]
) -> list[np.ndarray]:
    partials_rdd = held.map(
        lambda block: _apply_to_block(
            func, block[0], **{name: block[1][name] for name in inputs}
        )
    )
    n_partitions = held.getNumPartitions()
    if n_partitions <= FAN_IN:
        return list(partials_rdd.reduce(add_terms))
    return list(
        partials_rdd.treeReduce(add_terms, math.ceil(math.log(n_partitions, FAN_IN)))
    )


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one row per block, where each data column stores one array covering the block's rows.

    After ``hold``, the ``held`` RDD contains the current arrays and ``table`` contains the initial ones.
    """

    table: DataFrame
    count: int
    held: RDD | None = None

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        count: int,
        to_arrays: Callable[[Iterator[pa.RecordBatch]], Arrays],
        names: Sequence[str],
    ) -> Blocks:
        """Convert each partition from ``repartition_by_id_hash`` into a block of the arrays listed in ``names``."""
        ship_package(df.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_batch in batches:
                yield _record(
                    first_batch["block"][0].as_py(),
                    to_arrays(chain([first_batch], batches)),
                )

        return cls(df.mapInArrow(pack_partition, _block_schema(names)), count)

    def checkpoint(self) -> Blocks:
        """Eagerly materialize the blocks to a reliable checkpoint."""
        return Blocks(checkpoint(self.table), self.count)

    def persist(self) -> Blocks:
        """Mark the blocks to be cached on the executors during the next pass."""
        return Blocks(self.table.persist(), self.count)

    def by_core(self) -> RDD:
        """Return ``(block_id, arrays)`` in one partition per core, or more if each would exceed ``FAN_IN`` blocks."""
        n_tasks = max(
            self.table.sparkSession.sparkContext.defaultParallelism,
            -(-self.count // FAN_IN),
        )
        names = self.table.columns[1:]
        rdd = self.table.coalesce(n_tasks).rdd
        return rdd.map(
            lambda row: (row[0], dict(zip(names, map(pickle.loads, row[1:]))))
        )

    def hold(self) -> Blocks:
        """Cache the blocks as an RDD, so thousands of short passes skip query planning and run one task per core.

        The summation order then depends on the cluster, so use this only for sums that are exact in any order.
        """
        rdd = self.by_core() if self.held is None else self.held
        return replace(self, held=rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def advance(self, func: Callable[..., dict[str, Any]]) -> Blocks:
        """Lazily map ``func(**arrays)`` over the ``held`` RDD. It reruns on every pass unless the result is cached."""
        return replace(
            self,
            held=self.held.mapValues(lambda values: _apply_to_block(func, **values)),
        )

    def map(
        self,
        func: Callable[..., dict[str, Any]],
        inputs: Sequence[str],
        outputs: Sequence[str],
    ) -> Blocks:
        """Apply ``func(block_id, **inputs)`` to each block and return new blocks containing ``outputs``."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, values in _unpack(batch):
                    yield _record(block, func(block, **values))

        return Blocks(
            self.table.selectExpr("block", *inputs).mapInArrow(
                map_partition, _block_schema(outputs)
            ),
            self.count,
        )

    def map_pairs(
        self, other: Blocks, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cross join with ``other`` and return the rows from ``func(**arrays)`` on each pair's combined arrays.

        Each task reads its two blocks directly from storage, so no block is shuffled regardless of the pair count.
        """

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, values in _unpack(batch):
                    yield from func(**values).to_batches()

        pairs_df = self.table.hint("shuffle_replicate_nl").crossJoin(
            other.table.drop("block")
        )
        return pairs_df.mapInArrow(map_partition, schema)

    def total(
        self, func: Callable[..., Sequence[np.ndarray]], inputs: Sequence[str]
    ) -> list[np.ndarray]:
        """Sum ``func(block_id, **inputs)``, a list of fixed-shape arrays, over all blocks.

        Uses a tree reduction, so no process receives more than ``FAN_IN`` partial sums.
        """
        if self.held is not None:
            return _sum_cached_blocks(self.held, func, inputs)

        def sum_group(key: tuple, results: pa.Table) -> pa.Table:
            return pa.table(
                _record(key[0].as_py(), {"result": _sum_in_block_order(results)})
            )

        partials_df = self.map(
            lambda block, **values: {"result": func(block, **values)},
            inputs,
            ["result"],
        ).table
        n_partials = self.count
        while n_partials > FAN_IN:
            groups = partials_df.groupBy(F.expr(f"int(block div {FAN_IN})"))
            partials_df = groups.applyInArrow(sum_group, partials_df.schema)
            n_partials = -(-n_partials // FAN_IN)
        return _sum_in_block_order(partials_df.toArrow())
