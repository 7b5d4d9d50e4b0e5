"""Spark ML stages declared as dataclasses.

Subclasses declare their parameters or fitted state as fields. They support fit, transform, save and
load like any built-in stage, either standalone or inside a ``pyspark.ml.Pipeline``.
"""

from __future__ import annotations

import dataclasses
import io
import json
from itertools import count
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskloom.sources.folders import is_complete, read_bytes, write_bytes

_METADATA_PATH = "metadata/part-00000"
_STAGE_CLASSES: dict[str, type] = {}


class IncompleteModelError(ValueError):
    """Raised when a saved stage is missing or was only partially written."""


def _class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"


class _Stage(MLWritable, MLReadable):
    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        _STAGE_CLASSES[_class_name(cls)] = cls

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Unfitted(_Stage, Estimator):
    """Base class for estimators, which are fitted on training data."""


class Fitted(_Stage, Model):
    """Base class for fitted models, which transform DataFrames."""


class _StageWriter(MLWriter):
    """Writes arrays and tables first and Spark ML metadata last, so the metadata acts as a commit marker."""

    def __init__(self, stage: _Stage):
        super().__init__()
        self.stage = stage
        self.part_numbers = count()

    def saveImpl(self, path: str) -> None:
        metadata = self._pack(self.stage, path) | {
            "uid": self.stage.uid,
            "paramMap": {},
        }
        write_bytes(
            self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata).encode()
        )
        write_bytes(self.sparkSession, f"{path}/metadata/_SUCCESS", b"")

    def _pack(self, value: Any, path: str) -> Any:
        match value:
            case list() | tuple():
                return [self._pack(item, path) for item in value]
            case dict():
                return {
                    "mapping": {
                        key: self._pack(item, path) for key, item in value.items()
                    }
                }
            case _Stage():
                fields = {
                    field.name: getattr(value, field.name)
                    for field in dataclasses.fields(value)
                }
                return {
                    "class": _class_name(type(value)),
                    "fields": self._pack(fields, path),
                }
            case PipelineModel():
                return {"pipeline": self._pack(value.stages, path)}
            case np.ndarray():
                part_name = f"array-{next(self.part_numbers)}.npz"
                buffer = io.BytesIO()
                np.savez_compressed(buffer, array=value)
                write_bytes(self.sparkSession, f"{path}/{part_name}", buffer.getvalue())
                return {"array": part_name}
            case DataFrame():
                part_name = f"table-{next(self.part_numbers)}"
                value.write.parquet(f"{path}/{part_name}")
                return {"table": part_name}
            case MLWritable():
                part_name = f"stage-{next(self.part_numbers)}"
                value.save(f"{path}/{part_name}")
                return {"stage": part_name}
        return value


class _StageReader(MLReader):
    def __init__(self, stage_class: type):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> _Stage:
        if not is_complete(self.sparkSession, f"{path}/metadata"):
            raise IncompleteModelError(
                f"{path} holds no completely saved {self.stage_class.__name__}"
            )
        stage = self._unpack(
            json.loads(read_bytes(self.sparkSession, f"{path}/{_METADATA_PATH}")), path
        )
        if not isinstance(stage, self.stage_class):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.stage_class.__name__}"
            )
        return stage

    def _unpack(self, value: Any, path: str) -> Any:
        match value:
            case list():
                return [self._unpack(item, path) for item in value]
            case {"mapping": mapping}:
                return {key: self._unpack(item, path) for key, item in mapping.items()}
            case {"class": class_name, "fields": fields}:
                return _STAGE_CLASSES[class_name](**self._unpack(fields, path))
            case {"pipeline": stages}:
                return PipelineModel(self._unpack(stages, path))
            case {"array": part_name}:
                return np.load(
                    io.BytesIO(read_bytes(self.sparkSession, f"{path}/{part_name}"))
                )["array"]
            case {"table": part_name}:
                return self.sparkSession.read.parquet(f"{path}/{part_name}")
            case {"stage": part_name}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{part_name}", self.sparkSession
                )
        return value
