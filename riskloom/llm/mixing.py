"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each source is repeated for as many full epochs as fit in its target size. The remainder is filled with documents
whose hash is below a threshold. The threshold is found by building a histogram of sizes per hash bucket and
repeatedly subdividing only the bucket that contains it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import (
    checkpoint_to_table,
    text_or_empty,
    unique_column_name,
    word_count,
)
from riskloom.sources.folders import scratch_folder

Source = str | None
Weights = Mapping[Source, float]

_HASH_BITS = 60
_BUCKET_BITS = 10
_MIX_PLAN_TYPE = pa.struct(
    [
        ("source", pa.string()),
        ("size", pa.int64()),
        (
            "quotas",
            pa.list_(
                pa.struct(
                    [
                        ("target", pa.float64()),
                        ("epochs", pa.int64()),
                        ("threshold", pa.int64()),
                    ]
                )
            ),
        ),
    ]
)


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_budget(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights cannot be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes),
        key=lambda source: sizes[source] / exact_weights[source],
    ):
        targets[source] = min(
            budget * exact_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


@dataclass(frozen=True)
class SourceMix:
    """Builds a weighted mix for each of ``budgets``, given as fractions of the corpus size.

    Mixes are nested: a larger mix contains every smaller one.

    ``weights`` is a mapping from source to weight, or a function that builds one from the sources sorted by code
    point, nulls last. Sources without a weight are excluded. Each source's sampled size is within half a document
    of its target, and no document appears more than ``max_epochs`` times. One row per source is collected to the
    driver and broadcast, so exceeding ``max_sources`` raises ``ValueError``.

    Texts are measured without truncation; null and empty texts have size 0. Rows with a null source are treated
    as one source. The sampling hash covers id and text, so ids may be null or duplicated, duplicate rows get the
    same number of copies, and results do not depend on partitioning. Empty input returns an empty DataFrame.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budgets: Sequence[float] = (1.0,)
    max_epochs: int = 3
    size: Callable[[Column], Column] = word_count
    seed: int = 0
    max_sources: int = 100_000
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size`` and per-budget arrays of the source's ``targets`` and the row's ``copies``.

        Overwrites existing columns with these names.
        """
        docs_with_plan, plan_col, copies = self._planned(docs)
        output_columns = {
            "size": self._size(),
            "source_size": F.col(plan_col)["size"],
            "targets": F.col(plan_col)["quotas"]["target"],
            "copies": copies,
        }
        return docs_with_plan.withColumns(output_columns).drop(plan_col)

    def take(self, docs: DataFrame, budget_index: int = 0) -> DataFrame:
        """Return the mix for ``budgets[budget_index]``, with one row per sampled copy and columns unchanged."""
        docs_with_plan, plan_col, copies = self._planned(docs)
        repeats = F.explode(F.array_repeat(F.lit(0), copies[budget_index].cast("int")))
        return docs_with_plan.withColumn(plan_col, repeats).drop(plan_col)

    def _size(self) -> Column:
        return F.coalesce(
            self.size(text_or_empty(self.text_col)).cast("long"), F.lit(0)
        )

    def _planned(self, docs: DataFrame) -> tuple[DataFrame, str, Column]:
        """Return the rows joined to their source's sampling plan, the plan column name and per-budget copy counts."""
        source = column(self.source_col).cast("string")
        sample_hash = F.xxhash64(
            F.lit(self.seed), column(self.id_col), text_or_empty(self.text_col)
        )
        sample_hash = F.shiftrightunsigned(sample_hash, 64 - _HASH_BITS)
        with scratch_folder(docs.sparkSession) as scratch:
            doc_sizes = docs.select(
                source.alias("source"),
                sample_hash.alias("draw"),
                self._size().alias("size"),
            )
            plans = self._plans(checkpoint_to_table(doc_sizes, scratch))
        plan_col = unique_column_name(docs, "plan")
        plans_df = docs.sparkSession.createDataFrame(
            pa.table({plan_col: pa.array(plans, _MIX_PLAN_TYPE)})
        )
        docs_with_plan = docs.join(
            F.broadcast(plans_df), source.eqNullSafe(F.col(plan_col)["source"])
        )
        copies = F.transform(
            F.col(plan_col)["quotas"],
            lambda q: q["epochs"] + (sample_hash < q["threshold"]).cast("long"),
        )
        return docs_with_plan, plan_col, copies

    def _plans(self, doc_sizes: DataFrame) -> list[tuple]:
        sizes = dict(
            doc_sizes.groupBy("source")
            .agg(F.sum("size"))
            .limit(self.max_sources + 1)
            .collect()
        )
        if len(sizes) > self.max_sources:
            raise ValueError(
                f"there are more than {self.max_sources} sources; group them or raise max_sources"
            )
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = self.weights(sources) if callable(self.weights) else self.weights
        total = sum(sizes.values())
        targets = [
            allocate_budget(sizes, weights, Fraction(budget) * total, self.max_epochs)
            for budget in self.budgets
        ]
        epoch_splits = {
            (s, t[s]): divmod(t[s], max(sizes[s], 1)) for t in targets for s in sources
        }
        thresholds = _find_thresholds(
            doc_sizes,
            {
                quota: remainder
                for quota, (_, remainder) in epoch_splits.items()
                if remainder
            },
        )
        return [
            (
                s,
                sizes[s],
                [
                    (
                        float(t[s]),
                        epoch_splits[s, t[s]][0],
                        thresholds.get((s, t[s]), 0),
                    )
                    for t in targets
                ],
            )
            for s in sources
        ]


def _find_thresholds(
    doc_sizes: DataFrame, remainders: Mapping[tuple, Fraction]
) -> dict[tuple, int]:
    """For each ``(source, target)``, find the hash threshold whose sampled size is closest to its remainder.

    All searches share each pass over the data. A search ends when its boundary bucket contains a single hash value.
    """
    thresholds = {}
    searches = [(quota, 0, remainder) for quota, remainder in remainders.items()]
    shift = _HASH_BITS
    while searches:
        next_searches = []
        for row in _boundary_buckets(doc_sizes, searches, shift).collect():
            quota, _, remainder = searches[row.search]
            remainder -= row.before
            if row.low == row.high:
                thresholds[quota] = row.low + (2 * remainder >= row.size)
            else:
                next_searches.append((quota, row.bucket, remainder))
        searches = next_searches
        shift = shift - _BUCKET_BITS
    return thresholds


def _boundary_buckets(
    doc_sizes: DataFrame, searches: Sequence[tuple], shift: int
) -> DataFrame:
    """Bucket each search's hash range and return the first bucket whose cumulative size exceeds its remainder."""
    ranges = {
        "search": range(len(searches)),
        "of_source": pa.array([source for (source, _), _, _ in searches], pa.string()),
        "prefix": [prefix for _, prefix, _ in searches],
        "rest": [int(remainder) for _, _, remainder in searches],
    }
    in_range = F.col("source").eqNullSafe(F.col("of_source")) & (
        F.shiftright("draw", shift) == F.col("prefix")
    )
    histogram = (
        doc_sizes.join(
            F.broadcast(doc_sizes.sparkSession.createDataFrame(pa.table(ranges))),
            in_range,
        )
        .groupBy(
            "search", "rest", F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("search").orderBy("bucket")
    ) - F.col("size")
    return histogram.withColumn("before", preceding_size).filter(
        "before <= rest AND rest < before + size"
    )
