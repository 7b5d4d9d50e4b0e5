"""Tests for writing tables with hundreds of floating-point columns."""

import pyarrow.parquet as pq
import pytest

from riskloom.operators.lineage import store
from riskloom.plans.tables import store_sides


@pytest.mark.parametrize("write", [store, store_sides])
@pytest.mark.parametrize(
    ("width", "numbers_have_dictionaries"), [(3, True), (150, False)]
)
def test_dictionary_encoding_is_disabled_only_for_numeric_columns_in_wide_tables(
    spark, tmp_path, write, width, numbers_have_dictionaries
):
    numeric_exprs = [f"double(id % 3 + {n}) AS x{n}" for n in range(width)]
    df = spark.range(0, 200, 1, 1).selectExpr(
        "'train' AS side", "string(id % 2) AS Kind", *numeric_exprs
    )
    assert sorted(write(df, str(tmp_path / "table")).collect()) == sorted(df.collect())
    [path] = tmp_path.rglob("part-*.parquet")
    column_chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    has_dictionary = {
        chunk["path_in_schema"]: chunk["has_dictionary_page"] for chunk in column_chunks
    }
    assert has_dictionary["Kind"]
    assert {has_dictionary[f"x{n}"] for n in range(width)} == {
        numbers_have_dictionaries
    }
