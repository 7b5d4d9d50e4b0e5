"""Bucket numeric values into right-closed intervals (bands).

Spark's ``Bucketizer`` uses left-closed intervals and rejects duplicate edges, which are common in
quantiles of round amounts. Here a duplicate edge just produces an empty band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.scalar import flag

Edge = float | Column | None


def band(value: Column, edges: Sequence[Edge], labels: Sequence[str | int]) -> Column:
    """Return the label of the first edge where ``value <= edge``, or the last label if it exceeds all edges."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} inner edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    case_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(value <= edge, label)
    return (
        case_expr.when(value > edges[-1], labels[-1])
        if edges
        else case_expr.otherwise(labels[-1])
    )


def bounded_band(
    value: Column, edges: Sequence[Edge], labels: Sequence[str | int]
) -> Column:
    """Like ``band``, but treat the first and last edges as inclusive bounds and return null outside them."""
    return F.when(value.between(edges[0], edges[-1]), band(value, edges[1:-1], labels))


def band_indicators(
    label: Column, labels: Sequence[str], prefix: str
) -> dict[str, Column]:
    """One-hot encode all bands, including empty ones. Names are ``prefix`` plus the sanitized lowercase label."""
    return {
        prefix + name.lower().replace(".", "_").replace("-", "_"): flag(label == name)
        for name in labels
    }
