"""Streaming sinks that run a query until all available input is processed.

Each run processes the files added since the previous run, so scheduling a job keeps its output up to date.
Spark's checkpoint tracks processed files and aggregation state. A micro-batch replayed after a restart
keeps its batch ID, and the sinks skip IDs they have already committed, which makes writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.stored import KeyedTable


def _run_until_complete(writer: DataStreamWriter, output_dir: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(stream_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append each row exactly once to the Parquet table ``<output_dir>/<name>``, and return that table."""
    path = f"{output_dir}/{name}"
    _run_until_complete(
        stream_df.writeStream.format("parquet").option("path", path), output_dir, name
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def process_changed_rows(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Call ``handler(batch_df, label)`` with each micro-batch's new or updated rows. Replayed batches keep their label."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation even if the handler skips the batch: Spark only commits state when the batch is computed.
        batch_df.persist().count()
        try:
            handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    _run_until_complete(
        stream_df.writeStream.outputMode("update").foreachBatch(handle_batch),
        output_dir,
        name,
    )


def upsert_rows(
    stream_df: DataFrame, output_dir: str, name: str, key_column: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into ``<output_dir>/<name>``, and return that table."""
    spark = stream_df.sparkSession
    table = KeyedTable(spark, f"{output_dir}/{name}", key_column)
    process_changed_rows(stream_df, output_dir, name, table.upsert)
    return (
        table.read() if table.exists() else spark.createDataFrame([], stream_df.schema)
    )
