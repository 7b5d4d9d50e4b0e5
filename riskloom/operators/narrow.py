"""Downcast numeric columns to the narrowest suitable types before storing or caching a table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.columns import quote, nan_as_null_sql

TYPE_SIZE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}
_FLOAT32_MAX = float(np.finfo(np.float32).max)


class ColumnDowncast(NamedTuple):
    """A column's value range, target type, and uncompressed size before and after downcasting."""

    column_name: str
    from_type: str
    to_type: str
    min_value: float | None
    max_value: float | None
    bytes_before: int
    bytes_after: int


def narrowest_type(
    from_type: str, low: float | None, high: float | None, lossy_floats: bool = False
) -> str:
    """Return the narrowest type in the same numeric family whose bounds strictly contain ``[low, high]``."""
    if low is None:
        return from_type
    if from_type in ("float", "double"):
        return (
            "float"
            if lossy_floats and -_FLOAT32_MAX < low and high < _FLOAT32_MAX
            else from_type
        )
    for candidate in ("tinyint", "smallint", "int"):
        limit = 2 ** (8 * TYPE_SIZE_BYTES[candidate] - 1)
        if -limit < low and high < limit - 1:
            return candidate
    return "bigint"


def plan_downcasts(df: DataFrame, lossy_floats: bool = False) -> list[ColumnDowncast]:
    """Plan downcasts for all numeric columns in one pass. Doubles become floats only with ``lossy_floats``."""
    fields = [
        field for field in df.schema if field.dataType.simpleString() in TYPE_SIZE_BYTES
    ]
    range_exprs = [
        f"array(min({nan_as_null_sql(field)}), max({nan_as_null_sql(field)}))"
        for field in fields
    ]
    n_rows, *ranges = df.selectExpr("count(*)", *range_exprs).first()
    plan = []
    for field, (low, high) in zip(fields, ranges):
        from_type = field.dataType.simpleString()
        to_type = narrowest_type(from_type, low, high, lossy_floats)
        bounds = (None, None) if low is None else (float(low), float(high))
        plan.append(
            ColumnDowncast(
                field.name,
                from_type,
                to_type,
                *bounds,
                n_rows * TYPE_SIZE_BYTES[from_type],
                n_rows * TYPE_SIZE_BYTES[to_type],
            )
        )
    return plan


def downcast_columns(
    df: DataFrame, plan: Iterable[ColumnDowncast] | None = None
) -> DataFrame:
    """Cast columns according to ``plan``. By default, only integers are downcast, which is lossless."""
    types = {
        downcast.column_name: downcast.to_type
        for downcast in (plan_downcasts(df) if plan is None else plan)
    }
    return df.selectExpr(
        *[
            f"cast({quote(c)} AS {types[c]}) AS {quote(c)}" if c in types else quote(c)
            for c in df.columns
        ]
    )
