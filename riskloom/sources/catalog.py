"""A directory-based catalog of named tables, each stored as Parquet or as CSV with a header row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import column
from riskloom.session import map_concurrently
from riskloom.sources.csv_files import read_csv
from riskloom.sources.folders import exists, is_folder, list_names

# For each declared type, the stored types that can be upcast to it losslessly.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class MissingInputError(LookupError):
    """Raised when a table or one of its key columns is missing."""


@dataclass(frozen=True)
class TableSpec:
    """A table's required key columns and declared column types."""

    keys: Sequence[str]
    types: Mapping[str, str]


class Catalog:
    """Reads ``<name>.parquet`` from a directory, falling back to ``<name>.csv``. File names are case-insensitive.

    Either may be a single file or a directory of part files. Undeclared columns are preserved. With
    ``infer_types``, CSV columns use inferred types instead of the declared ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, TableSpec],
        infer_types: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.specs = specs
        self.infer_types = infer_types
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def load(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables concurrently, so that a missing table is reported before any processing starts."""
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.__getitem__, names)))

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly added files."""
        entry = self._entry(name, [".parquet"])
        path = f"{self.folder}/{entry}"
        reader = self.spark.readStream.schema(self.spark.read.parquet(path).schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_folder(self.spark, path):
            return self._conform(name, reader.parquet(path))
        return self._conform(name, reader.parquet(self.folder, pathGlobFilter=entry))

    def _entry(self, name: str, extensions: Sequence[str]) -> str:
        if exists(self.spark, f"{self.folder}/{name}{extensions[0]}"):
            return name + extensions[0]
        entries = {
            entry.lower(): entry for entry in list_names(self.spark, self.folder)
        }
        for extension in extensions:
            if name + extension in entries:
                return entries[name + extension]
        raise MissingInputError(
            f"{self.folder} has no table {name} ({' or '.join(name + e for e in extensions)})"
        )

    def _read(self, name: str) -> DataFrame:
        path = f"{self.folder}/{self._entry(name, ['.parquet', '.csv'])}"
        if path.lower().endswith(".parquet"):
            return self._conform(name, self.spark.read.parquet(path))
        return self._conform(
            name,
            read_csv(
                self.spark, path, None if self.infer_types else self.specs[name].types
            ),
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Lowercase the column names, check that key columns exist, and upcast columns to their declared types."""
        spec = self.specs[name]
        lowercase_names = [c.lower() for c in df.columns]
        df = df if df.columns == lowercase_names else df.toDF(*lowercase_names)
        missing_keys = [key for key in spec.keys if key not in df.columns]
        if missing_keys:
            raise MissingInputError(
                f"table {name} lacks the key column {', '.join(missing_keys)}"
            )
        upcasts = {
            c: spec.types[c]
            for c, stored_type in df.dtypes
            if stored_type in _NARROWER_TYPES.get(spec.types.get(c), ())
        }
        return (
            df.withColumns({c: column(c).cast(dtype) for c, dtype in upcasts.items()})
            if upcasts
            else df
        )
