"""Split a task's Arrow batches into chunks for processing with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices covering all items. Each slice's weight, excluding its last item, is below ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def chunk_by_bytes(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), limit_bytes
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans two batches. Rows must be sorted by ``keys``, which must be non-null.

    Yields ``(batch, bounds)`` pairs, where group ``n`` is ``batch[bounds[n] : bounds[n + 1]]``.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending:
        yield pending, np.array([0, len(pending)])
