"""Materialise DataFrames to reliable storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from riskloom.functions.columns import is_floating
from riskloom.sources.folders import new_shared_path, get_shared_folder

MAX_DICTIONARY_COLUMNS = 100

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint. Best when downstream queries read all columns."""
    return _checkpoint(_cleanup_stack.get(), df)


def _checkpoint(removals: ExitStack | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    get_shared_folder(spark)
    with run_once(df) as query:
        checkpointed = query.checkpoint()
    if removals is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        removals.callback(
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete, path, True
        )
    return checkpointed


@contextmanager
def run_once(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` for a single action and clean up its shuffle files at the end of the ``with`` block.

    Otherwise, Spark retains them until garbage collection runs on the driver.
    """
    query = df.select("*")
    yield query
    query._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


@contextmanager
def temporary_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete checkpoints created inside the ``with`` block on exit.

    Yields a ``checkpoint`` function bound to the enclosing scope, for results that must outlive the block.
    """
    outer_checkpoint = partial(_checkpoint, _cleanup_stack.get())
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield outer_checkpoint


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write``, disabling dictionary encoding for floating-point columns if there are too many.

    The limit is ``MAX_DICTIONARY_COLUMNS``. Parquet does a dictionary lookup per value, and hundreds of large
    dictionaries do not fit in CPU cache. This makes writes several times slower and saves little space for floats.
    """
    non_float_cols = [field.name for field in df.schema if not is_floating(field)]
    if len(df.columns) - len(non_float_cols) <= MAX_DICTIONARY_COLUMNS:
        return df.write
    column_overrides = {
        f"parquet.enable.dictionary#{name}": True for name in non_float_cols
    }
    return df.write.option("parquet.enable.dictionary", False).options(
        **column_overrides
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in overwrite mode and return a DataFrame that reads it back.

    Best for wide tables, since readers benefit from column pruning. Defaults to a new path in the shared folder.
    """
    path = path or new_shared_path(df.sparkSession, "table")
    parquet_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
