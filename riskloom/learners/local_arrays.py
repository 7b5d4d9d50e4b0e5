"""An executor-local disk cache for arrays, for short passes where data transfer would dominate the runtime.

Spark resends a cached partition to the Python worker for every task. A file is memory-mapped instead, and all
workers on an executor share its pages. The cache is best-effort: any task may get a cache miss.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

import numpy as np
from pyspark import SparkContext


class LocalArrayStore:
    """Stores arrays by ID in a unique scratch directory on each executor, which Spark removes on executor exit."""

    def __init__(self) -> None:
        self._name = f"arrays-{uuid.uuid4().hex}"

    def put(self, array_id: int, array: np.ndarray) -> None:
        """Cache an array on the current executor. The write is atomic, so other tasks never see a partial file."""
        self._folder().mkdir(exist_ok=True)
        temp_path = self._folder() / f"{uuid.uuid4().hex}.npy"
        np.save(temp_path, array)
        temp_path.replace(self._folder() / f"{array_id}.npy")

    def get(self, array_id: int) -> np.ndarray | None:
        """Return the read-only array cached on the current executor, or None on a cache miss."""
        try:
            return np.asarray(
                np.load(self._folder() / f"{array_id}.npy", mmap_mode="r")
            )
        except FileNotFoundError:
            return None

    def release(self, sc: SparkContext) -> None:
        """Delete the directory on executors that have a free core. Busy executors keep it until they exit."""
        cleanup_rdd = sc.parallelize([], sc.defaultParallelism)
        cleanup_rdd.foreachPartition(
            lambda _: shutil.rmtree(self._folder(), ignore_errors=True)
        )

    def _folder(self) -> Path:
        return Path(
            os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            or tempfile.gettempdir(),
            self._name,
        )
