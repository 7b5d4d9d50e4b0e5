"""File and directory utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BACKUP_SUFFIX = ".replaced"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` (non-recursive), or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def replace_path(spark: SparkSession, source: str, destination: str) -> None:
    """Move a fully written file or directory to ``destination``, replacing any existing output.

    Replacing a file with a file is atomic where the file system supports it. Directories cannot be replaced
    atomically, so if either path is one, the existing output is moved to a sibling ``.replaced`` directory and retained.
    """
    fs, target_path = _get_filesystem_and_path(spark, destination)
    source_path = _get_filesystem_and_path(spark, source)[1]
    if fs.exists(target_path) and (
        fs.isDirectory(target_path) or fs.isDirectory(source_path)
    ):
        parent_dir = fs.makeQualified(target_path).getParent().toString()
        backup_path = _get_filesystem_and_path(
            spark,
            f"{parent_dir}/{BACKUP_SUFFIX}/{uuid.uuid4().hex}-{target_path.getName()}",
        )[1]
        if not (
            fs.mkdirs(backup_path.getParent()) and fs.rename(target_path, backup_path)
        ):
            raise OSError(f"the earlier {destination} cannot be moved aside")
        if not fs.rename(source_path, target_path):
            fs.rename(backup_path, target_path)
            raise OSError(f"{source} cannot be renamed to {destination}")
    elif not fs.rename(source_path, target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


class StagingFolder:
    """Context manager for a hidden staging directory under ``parent_dir`` that is deleted on exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self._path = f"{parent_dir}/_staging-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> StagingFolder:
    """Return a staging directory under the shared directory, for temporary tables scoped to a ``with`` block."""
    return StagingFolder(spark, get_shared_folder(spark))
