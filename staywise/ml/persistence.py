"""Spark ML ``save`` and ``load`` support for the library's custom stages, standalone or in a ``Pipeline``."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from staywise.sources import files


class PersistentStage(MLWritable, MLReadable):
    """A pipeline stage persisted as its params, JSON state and any associated tables.

    Saving to an existing path overwrites the previous stage only after the new one is fully written.
    """

    @abstractmethod
    def _store(self, spark: SparkSession, path: str) -> dict:
        """Write tables and nested stages under ``path`` and return the remaining state."""

    @classmethod
    @abstractmethod
    def _restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        """Restore a stage saved by :meth:`_store`."""

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _StageReader(cls)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete stage exists at ``path``, based on its metadata, which is written last."""
        return bool(files.glob(spark, f"{files.escape_glob(path)}/metadata/part-*"))


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistentStage) -> None:
        super().__init__()
        self.stage = stage

    def save(self, path: str) -> None:
        with files.replacing(self.sparkSession, path) as output_dir:
            state = self.stage._store(self.sparkSession, output_dir)
            DefaultParamsWriter.saveMetadata(
                self.stage, output_dir, self.sparkSession, {"state": state}
            )


class _StageReader(MLReader):
    def __init__(self, kind: type[PersistentStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> PersistentStage:
        metadata = DefaultParamsReader.loadMetadata(
            files.escape_glob(path), self.sparkSession
        )
        stage = self.kind._restore(self.sparkSession, str(path), metadata["state"])
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
