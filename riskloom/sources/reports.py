"""Small report tables whose size scales with the number of columns or model parameters, not the row count."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def publish_report(report_df: DataFrame, output_dir: str, name: str) -> None:
    """Log a small report and write it to ``<output_dir>/reports/<name>`` as CSV with a header row."""
    arrow_table = report_df.toArrow()
    log.info(
        "%s:\n%s",
        name,
        (
            arrow_table.to_pandas().to_string(index=False)
            if arrow_table.num_rows
            else "none"
        ),
    )
    materialized_df = report_df.sparkSession.createDataFrame(
        arrow_table, report_df.schema
    )
    materialized_df.coalesce(1).write.csv(
        f"{output_dir}/reports/{name}", mode="overwrite", header=True, escape='"'
    )
