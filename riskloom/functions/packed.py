"""Packed columns: many named numeric values stored in a single array column.

Two levels of aggregation produce hundreds or thousands of statistics. As separate columns they make
query plans slow to optimize and rows slow to copy. A packed column is a non-null ``array<double>`` with
its element names in the column metadata, which Parquet preserves. Aggregations, profiling, the imputer
and the learners treat each element as a numeric column; ``unpack`` expands them into separate columns.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from riskloom.functions.columns import finite_or_null_sql, quote

_ELEMENT_NAMES_KEY = "element_names"


def pack_column(values: Column, name: str, element_names: Iterable[str]) -> Column:
    """Alias an array of doubles as the packed column ``name``, storing the element names in its metadata."""
    return values.alias(name, metadata={_ELEMENT_NAMES_KEY: list(element_names)})


def is_packed(field: StructField) -> bool:
    """Return whether the field is a packed column."""
    return _ELEMENT_NAMES_KEY in field.metadata


def get_element_names(field: StructField) -> list[str]:
    """Return a packed column's element names, or ``[field.name]`` for a regular column."""
    return field.metadata.get(_ELEMENT_NAMES_KEY, [field.name])


def unpacked_column_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the column names that ``unpack`` would produce."""
    return [
        name
        for field in df.schema
        for name in get_element_names(field)
        if name not in exclude
    ]


def unpacked_numeric_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns and packed elements, in schema order."""
    fields = [
        field
        for field in df.schema
        if is_packed(field) or isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for field in fields
        for name in get_element_names(field)
        if name not in exclude
    ]


def unpack(df: DataFrame) -> DataFrame:
    """Expand each packed column into one column per element."""
    projection = []
    for field in df.schema:
        elements = [
            f"{quote(field.name)}[{i}] AS {quote(name)}"
            for i, name in enumerate(get_element_names(field))
        ]
        projection += elements if is_packed(field) else [quote(field.name)]
    return df.selectExpr(*projection)


def numeric_array_sql(df: DataFrame, names: Sequence[str]) -> str:
    """Build SQL for an array of doubles from the named numeric columns and packed elements, in the given order."""
    locations = {
        name: (f.name, i)
        for f in df.schema
        if is_packed(f)
        for i, name in enumerate(get_element_names(f))
    }

    def get_slice_key(indexed_name: tuple[int, str]) -> tuple[str, int] | None:
        """Return a key grouping consecutive names that can be copied as one contiguous slice of a packed column."""
        index, name = indexed_name
        return (
            (locations[name][0], locations[name][1] - index)
            if name in locations
            else None
        )

    # The higher-order function disables whole-stage codegen here, as a wide array would exceed its code size limit.
    parts = ["transform(array(), x -> double(x))"]
    for slice_key, group in groupby(enumerate(names), get_slice_key):
        group_names = [name for _, name in group]
        if slice_key is None:
            parts.append(
                f"array({', '.join(f'double({quote(name)})' for name in group_names)})"
            )
        else:
            parts.append(
                f"slice({quote(slice_key[0])}, {locations[group_names[0]][1] + 1}, {len(group_names)})"
            )
    return f"concat({', '.join(parts)})"


def numeric_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Return the ``numeric_array_sql`` expression as a ``Column``."""
    return F.expr(numeric_array_sql(df, list(names)))


def unpivot_numeric(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric values to ``(*keep, position, value)``, replacing non-finite values with null."""
    id_cols = [quote(name) for name in keep]
    array_df = df.selectExpr(*id_cols, f"{numeric_array_sql(df, names)} AS _cells")
    exploded_df = array_df.selectExpr(
        *id_cols, "posexplode_outer(_cells) AS (position, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, "position", f"{finite_or_null_sql('value')} AS value"
    )
