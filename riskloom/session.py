"""Helpers for creating a SparkSession, distributing this package to executors and running jobs concurrently."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib.resources import files
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These only affect performance and cleanup; results are the same in any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the default configuration overridden by ``settings``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it even if it is not installed on the executors.

    The archive is stored under the SparkFiles root directory, so Spark also serves it to executors that start later.
    """
    path = Path(SparkFiles.getRootDirectory(), "shipped", f"{__package__}-sources.zip")
    with _ship_package_lock:
        if path.exists():
            return
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w") as archive:
            pending = [(files(__package__), __package__)]
            while pending:
                entry, name = pending.pop()
                if entry.is_dir():
                    pending += [
                        (child, f"{name}/{child.name}") for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        spark.sparkContext.addPyFile(str(path))


def share(spark: SparkSession, model: Item) -> Broadcast[Item]:
    """Broadcast a model to avoid sending it with every task. The model's size is bounded by its hyperparameters."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that the submitted Spark jobs can run concurrently.

    The threads inherit the caller's context, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
