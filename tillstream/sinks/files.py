"""Parquet outputs with atomic writes.

Spark writes to a hidden staging folder, which is then renamed. An interrupted write leaves the output unchanged,
provided that the file system renames folders atomically, as streaming checkpoints also require.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.folder import Folder
from tillstream.sources.tables import read_parquet_stream


class ParquetOutput:
    """A folder of Parquet files with a declared schema. It can be read before anything is written."""

    def __init__(self, folder: Folder, schema: str | StructType):
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _commit(self, df: DataFrame, name: str) -> None:
        with self.folder.scratch() as staging_dir:
            self._stored_columns(df).write.mode("append").parquet(staging_dir.path)
            staging_dir.rename_to(self.folder / name)

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _scan(self, names: list[str] | None = None) -> DataFrame:
        paths = (
            [(self.folder / name).path for name in names]
            if names
            else [self.folder.path]
        )
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendLog(ParquetOutput):
    """An append-only output with one folder per batch, which other jobs can read as a stream."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping the write if it is already committed."""
        if self.has_batch(batch_id):
            # A replayed batch must still run, or upstream stateful operators would not commit their state.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(df, _format_batch_name(batch_id))

    def has_batch(self, batch_id: int) -> bool:
        return (self.folder / _format_batch_name(batch_id)).exists()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if it has not been committed."""
        if self.has_batch(batch_id):
            return self._scan([_format_batch_name(batch_id)])
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.folder.spark.range(0).select(*null_columns).limit(0)

    def next_batch_id(self) -> int:
        """Return the id after the last committed batch, for writers that are not streaming queries."""
        batch_names = [
            name for name in self.folder.names() if name.startswith("batch-")
        ]
        return int(batch_names[-1].removeprefix("batch-")) + 1 if batch_names else 0

    def read(self) -> DataFrame:
        return self._scan()

    def stream(self, whole_backlog: bool = False) -> DataFrame:
        return read_parquet_stream(
            self.folder.spark, self.folder.path, self.schema, whole_backlog
        )


class DocumentCollection(AppendLog):
    """A log of documents. The schema declares the common fields, and a batch may contain additional ones."""

    def read_all_fields(self) -> DataFrame:
        """Read the documents with schema merging, which requires reading every file's footer."""
        return self.folder.spark.read.parquet(
            self.folder.path, recursiveFileLookup=True, mergeSchema=True
        )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df


class VersionedTable(ParquetOutput):
    """An output that each write fully replaces. Readers get the latest version; older ones are kept for rollback."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the table, and return the stored rows."""
        self._commit(df, f"version-{self.version() + 1:010d}")
        return self.read()

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        version_names = self.folder.names()
        return int(version_names[-1].removeprefix("version-")) if version_names else 0

    def read(self) -> DataFrame:
        return self._scan(self.folder.names()[-1:])


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
