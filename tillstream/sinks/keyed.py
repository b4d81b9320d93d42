"""A table with one current row per key, kept up to date by upserts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.folder import Folder
from tillstream.sinks.files import ParquetOutput

MergeFn = Callable[[GroupedData], DataFrame]

_CHANGES_SUFFIX = ".changes"
_SNAPSHOT_SUFFIX = ".snapshot"

# The hashes of up to this many changed keys are broadcast, so that a read does not shuffle unchanged keys.
MAX_BROADCAST_KEYS = 2_000_000


class KeyedTable(ParquetOutput):
    """Merge-on-read upserts on plain Parquet.

    ``merge`` aggregates rows of the table's schema, grouped by ``keys``, into one row per key, and must give the same
    result however its input is split. An upsert writes only the changed keys. Once the changes are larger than the
    last snapshot they are compacted into a new one, so the bytes written stay proportional to the bytes received.
    Increments are numbered, and one that is replayed after a restart is ignored.
    """

    def __init__(
        self, folder: Folder, schema: str | StructType, keys: list[str], merge: MergeFn
    ):
        super().__init__(folder, schema)
        self.keys = keys
        self.merge = merge

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch as one increment."""
        increment = _format_increment_name(batch_id, 0)
        if increment > self._last_increment():
            suffix = _CHANGES_SUFFIX if self._current() else _SNAPSHOT_SUFFIX
            self._commit(self._merged(self._stored_columns(df)), increment + suffix)
        self._fold_changes()

    def upsert_day_by_day(self, df: DataFrame, day: Column, batch_id: int) -> None:
        """Upsert a batch as one increment per ``day``, oldest first. Each day is committed atomically.

        All increments are written in one pass, so a multi-day backlog needs no more passes than a single day.
        """
        last_increment = self._last_increment()
        with self.folder.scratch() as staging_dir:
            dated_df = self._stored_columns(df).withColumn("increment_day", day)
            dated_df.write.mode("append").partitionBy("increment_day").parquet(
                staging_dir.path
            )
            for index, name in enumerate(staging_dir.names()):
                if (
                    increment := _format_increment_name(batch_id, index)
                ) > last_increment:
                    (staging_dir / name).rename_to(
                        self.folder / (increment + _CHANGES_SUFFIX)
                    )
        self._fold_changes()

    def read(self) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to the file scan."""
        active_names = self._current()
        change_names = [name for name in active_names if name.endswith(_CHANGES_SUFFIX)]
        if not change_names:
            return self._scan(active_names)
        changes_df = self._scan(change_names)
        if change_names == active_names or changes_df.count() > MAX_BROADCAST_KEYS:
            return self._merged(self._scan(active_names))
        key_hash = F.xxhash64(*self.keys)
        hashes_df = F.broadcast(changes_df.select(key_hash.alias("_changed")))
        matched_df, unmatched_df = (
            self._scan(active_names[:1]).join(
                hashes_df, key_hash == F.col("_changed"), how
            )
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._merged(matched_df.unionByName(changes_df))
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._stored_columns(self.merge(df.groupBy(*self.keys)))

    def _fold_changes(self) -> None:
        sizes = {name: (self.folder / name).size() for name in self._current()}
        change_bytes = sum(
            size for name, size in sizes.items() if name.endswith(_CHANGES_SUFFIX)
        )
        if 2 * change_bytes > sum(sizes.values()):
            self._commit(self.read(), self._last_increment() + _SNAPSHOT_SUFFIX)

    def _last_increment(self) -> str:
        return max(self.folder.names(), default="").partition(".")[0]

    def _current(self) -> list[str]:
        """Return the folder names of the latest snapshot and the changes written after it."""
        names = self.folder.names()
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith(_SNAPSHOT_SUFFIX)
        ]
        return names[max(snapshot_indices, default=0) :]


def _format_increment_name(batch_id: int, index: int) -> str:
    return f"{batch_id:010d}-{index:07d}"
