"""Split each topic partition into load batches bounded by record count and flush interval.

Each batch boundary depends on the previous one, which would normally require a sequential scan of the whole
partition. However, the batch that is open at the start of a chunk of offsets can only end within the chunk's
first ``max_records`` records. This allows a three-step algorithm:

1. In parallel, summarize each chunk with the batch it would leave open for each candidate boundary.
2. Scan the summaries, rather than the records, to resolve the actual boundary for each chunk.
3. In parallel again, assign each chunk's records to batches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas

CHUNK_BITS = 18

_PARTITION_KEY = ["topic", "partition_no"]
_CHUNK_KEY = [*_PARTITION_KEY, "chunk"]
_CHUNK_KEY_SCHEMA = "topic string, partition_no bigint, chunk bigint"
_CHUNK_SUMMARY_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, first_times array<bigint>, "
    "open_offsets array<bigint>, open_times array<bigint>, open_sizes array<bigint>"
)
_CARRYOVER_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, carried_offset bigint, carried_records bigint"
)
_BATCH_ASSIGNMENT_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, first_offset bigint"
)


class _OpenBatch(NamedTuple):
    first_offset: int
    first_time: int
    size: int


def with_flush_batch(
    records: DataFrame,
    max_records: int,
    flush_seconds: float,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Deduplicate records and add ``first_offset``, the starting offset of each record's batch.

    In offset order, a record starts a new batch if the current one holds ``max_records``, or if it was
    appended ``flush_seconds`` or more after that batch's first record. Timestamps may be out of order.
    """
    if max_records < 1:
        raise ValueError("a batch must be allowed at least one record")
    flush_micros = round(flush_seconds * 1_000_000)

    def summarize_chunk(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        offsets, times = _sort_by_offset(chunk)
        last_starts = _find_last_batch_starts(
            _find_next_batch_starts(times, max_records, flush_micros)
        )[:max_records]
        return pd.DataFrame(
            [
                (
                    *key,
                    times[:max_records],
                    offsets[last_starts],
                    times[last_starts],
                    len(times) - last_starts,
                )
            ]
        )

    def resolve_carryovers(summaries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _propagate_open_batches(summaries, max_records, flush_micros)

    def assign_batches(
        key: tuple, chunk: pd.DataFrame, carryover: pd.DataFrame
    ) -> pd.DataFrame:
        offsets, times = _sort_by_offset(chunk)
        next_starts = _find_next_batch_starts(times, max_records, flush_micros)
        first_offsets = np.full(len(offsets), carryover["carried_offset"].item())
        start = carryover["carried_records"].item()
        while start < len(offsets):
            first_offsets[start] = offsets[start]
            start = next_starts[start]
        return pd.DataFrame(
            dict(enumerate([*key[:2], offsets, np.maximum.accumulate(first_offsets)]))
        )

    chunk_id = F.shiftright("offset_no", chunk_bits).alias("chunk")
    offset_times = records.select(
        *_PARTITION_KEY,
        chunk_id,
        "offset_no",
        F.unix_micros("appended_at").alias("time"),
    )
    chunks = offset_times.distinct().groupBy(*_CHUNK_KEY)
    summaries = chunks.applyInPandas(summarize_chunk, _CHUNK_SUMMARY_SCHEMA)
    carryovers = (
        summaries.repartition(*_PARTITION_KEY)
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInPandas(resolve_carryovers, _CARRYOVER_SCHEMA)
    )
    assignments = chunks.cogroup(carryovers.groupBy(*_CHUNK_KEY)).applyInPandas(
        assign_batches, _BATCH_ASSIGNMENT_SCHEMA
    )
    return records.dropDuplicates(schemas.TOPIC_RECORD_KEY).join(
        assignments, schemas.TOPIC_RECORD_KEY
    )


def _sort_by_offset(chunk: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    sorted_chunk = chunk[["offset_no", "time"]].sort_values("offset_no")
    return sorted_chunk["offset_no"].to_numpy(), sorted_chunk["time"].to_numpy()


def _find_next_batch_starts(
    times: np.ndarray, max_records: int, flush_micros: int
) -> np.ndarray:
    """For a batch starting at each record, return the next batch's start index, which may be past the chunk's end."""
    batch_sizes = np.full(len(times), max_records)
    for distance in range(min(max_records, len(times)) - 1, 0, -1):
        batch_sizes[:-distance][
            times[distance:] - times[:-distance] >= flush_micros
        ] = distance
    return np.arange(len(times)) + batch_sizes


def _find_last_batch_starts(next_starts: np.ndarray) -> np.ndarray:
    """Use pointer doubling to find the chunk's last batch start reachable from each record."""
    last_starts = np.where(
        next_starts < len(next_starts), next_starts, np.arange(len(next_starts))
    )
    for _ in range(len(last_starts).bit_length()):
        last_starts = last_starts[last_starts]
    return last_starts


def _propagate_open_batches(
    summaries: Iterator[pd.DataFrame], max_records: int, flush_micros: int
) -> Iterator[pd.DataFrame]:
    """Yield the batch carried over into each chunk and the number of the chunk's records that belong to it."""
    partition, batch = None, None
    for summary_pdf in summaries:
        carryovers = []
        for chunk in summary_pdf.itertuples():
            if (chunk.topic, chunk.partition_no) != partition:
                partition = (chunk.topic, chunk.partition_no)
                batch = _OpenBatch(np.iinfo(np.int64).min, 0, size=max_records)
            timeout_indices = np.flatnonzero(
                chunk.first_times - batch.first_time >= flush_micros
            )
            num_carried = min(
                max_records - batch.size, len(chunk.first_times), *timeout_indices[:1]
            )
            carryovers.append(
                (*partition, chunk.chunk, batch.first_offset, num_carried)
            )
            if num_carried < len(chunk.first_times):
                batch = _OpenBatch(
                    chunk.open_offsets[num_carried],
                    chunk.open_times[num_carried],
                    chunk.open_sizes[num_carried],
                )
            else:
                batch = batch._replace(size=batch.size + num_carried)
        yield pd.DataFrame(carryovers)
