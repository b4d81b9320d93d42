"""An insert-only table partitioned by day that deduplicates at-least-once input into exactly-once output."""

import operator
import random
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillstream import schemas
from tillstream.folder import Folder
from tillstream.functions.columns import floor_div
from tillstream.functions.times import interval_seconds
from tillstream.sinks.files import ParquetOutput

DAY_COLUMN = "day"

# Maximum number of time ranges used to cover a batch's minutes, kept small enough for predicate pushdown.
_MAX_TIME_RANGES = 32


class DailyTable(ParquetOutput):
    """Stores one row per key. Keys must be non-null, and duplicates must have the same ``time_column`` value.

    Each batch is anti-joined against the keys already stored for the same days and minutes. Unlike
    watermark-based deduplication, this never drops late rows or expires old keys.

    With ``split_by``, that column becomes the top-level partition, and each of its folders can be read as a
    standalone table. A single write populates all of them.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | StructType,
        keys: Sequence[str] = tuple(schemas.RECORD_KEY),
        time_column: str = "appended_at",
        split_by: str | None = None,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.time_column = time_column
        self.levels = [split_by, DAY_COLUMN] if split_by else [DAY_COLUMN]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert rows with new keys. A replay only adds rows an interrupted write missed, so ``batch_id`` is unused."""
        self.insert(self.unseen(df.select(*self.schema.names)))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row for each key that is not yet in the table."""
        deduplicated = self.without_copies(df)
        if not self.folder.names():
            return deduplicated
        return deduplicated.join(
            self.near(df).select(*self.keys), self.keys, "left_anti"
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, with partial aggregation before the shuffle.

        Spark sorts on the keys, which is fastest with the highest-cardinality key first.
        """
        return df.dropDuplicates(self.keys[::-1])

    def insert(self, new_df: DataFrame) -> None:
        """Write rows returned by ``unseen``, sorted by time, in as few files per day as their size allows."""
        with_day = new_df.select(*self.schema.names).withColumn(
            DAY_COLUMN, F.to_date(self.time_column)
        )
        sorted_df = _rebalance_by_folder(with_day, self.levels).sortWithinPartitions(
            *self.levels, self.time_column
        )
        writer = sorted_df.write.mode("append").partitionBy(*self.levels)
        # With the default attempt id, this commit would also pick up task output left by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        writer.parquet(self.folder.path)

    def read(self) -> DataFrame:
        """Read all rows, including the ``day`` partition column."""
        schema = StructType([*self.schema, StructField(DAY_COLUMN, DateType())])
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.folder.path)
            .select(*schema.names)
        )

    def near(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Read stored rows in the minutes covered by ``df``, plus a margin of under a day. May return extra rows."""
        if not self.folder.names():
            return self.read().limit(0)
        time = F.col(self.time_column)
        minutes = F.col("minutes")
        padded_times = (
            time - interval_seconds(margin_seconds),
            time,
            time + interval_seconds(margin_seconds),
        )
        epoch_days = F.array_distinct(
            F.concat(
                *(F.collect_set(F.unix_date(F.to_date(ts))) for ts in padded_times)
            )
        )
        epoch_minutes = F.sort_array(
            F.collect_set(floor_div(F.unix_seconds(time), 60))
        ).alias("minutes")
        next_minutes = F.slice(minutes, 2, F.size(minutes))
        gaps = F.transform(
            next_minutes,
            lambda gap_end, i: F.array(minutes[i] - gap_end, minutes[i], gap_end),
        )
        days, min_minute, max_minute, widest_gaps = (
            df.agg(epoch_days.alias("days"), epoch_minutes)
            .select(
                "days",
                F.array_min(minutes),
                F.array_max(minutes),
                F.slice(F.sort_array(gaps), 1, _MAX_TIME_RANGES - 1),
            )
            .first()
        )
        bounds = (
            sorted(
                [
                    min_minute,
                    max_minute,
                    *(minute for gap in widest_gaps for minute in gap[1:]),
                ]
            )
            if days
            else []
        )
        range_filters = (
            _within(time, 60 * start - margin_seconds, 60 * (end + 1) + margin_seconds)
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        return self.read().filter(
            F.unix_date(DAY_COLUMN).isin(days)
            & reduce(operator.or_, range_filters, F.lit(False))
        )


def _rebalance_by_folder(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rebalance by the partition columns. Skipped without AQE, which is needed to split large partitions."""
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *partition_cols) if aqe_enabled else df


def _within(time: Column, start: int, end: int) -> Column:
    """Build a filter for the range [start, end), in epoch seconds.

    Parquet pushdown uses the Julian calendar, which lacks some dates, so all times before 1970 form a single range.
    """
    before_end = time < F.timestamp_seconds(F.lit(max(end, 0)))
    return (
        before_end
        if start < 0
        else before_end & (time >= F.timestamp_seconds(F.lit(start)))
    )
