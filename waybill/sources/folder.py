"""Helpers for directories and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from functools import cache, cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from waybill.session import get_shared_scratch_dir


@cache
def _hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


@dataclass(frozen=True)
class Folder:
    """A path on shared storage.

    ``is_scratch`` is true only for directories created by :meth:`scratch` in this process and paths under them.
    """

    spark: SparkSession
    path: str
    is_scratch: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create an empty temporary directory under ``spark.checkpoint.dir`` that is deleted on process exit."""
        folder = cls(
            spark,
            f"{get_shared_scratch_dir(spark).rstrip('/')}/waybill-{uuid4().hex}",
            is_scratch=True,
        )
        folder._file_system.mkdirs(folder._location)
        folder._file_system.deleteOnExit(folder._location)
        return folder

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> Any:
        return _hadoop_class(self.spark, "Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def any_entry(self) -> Folder | None:
        """Return an arbitrary child path, or None if the directory is empty."""
        entries = self._file_system.listStatusIterator(self._location)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def read_json(self, name: str, default: Any = None) -> Any:
        """Read a JSON file from this directory, or return ``default`` if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return default
        stream = self._file_system.open(json_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file to this directory."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to this directory via a temp file and rename, so readers never see a partial write."""
        temp_path = (self / f".{name}.{uuid4().hex}")._location
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = _hadoop_class(self.spark, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = _hadoop_class(self.spark, "FileContext")
        file_context = file_context_cls.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, (self / name)._location, options)

    def remove(self) -> None:
        """Recursively delete a scratch directory. Raise ``PermissionError`` for any other path."""
        if not self.is_scratch:
            raise PermissionError(
                f"{self.path} was not made by this run and will not be removed"
            )
        self._file_system.delete(self._location, True)
