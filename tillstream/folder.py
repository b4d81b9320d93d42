"""Directory abstraction for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path with the metadata operations that sinks need. All row I/O goes through Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark readers ignore."""
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups. The path must be a Parquet file."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_class.open(self._file_system.getConf(), self._hadoop_path)
        ) as reader:
            return len(reader.getRowGroups())

    def rename_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a temporary directory, hidden from readers and deleted on exit. The library deletes nothing else."""
        temp_dir = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield (temp_dir / "rows").create()
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
