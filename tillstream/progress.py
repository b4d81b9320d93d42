"""Per-micro-batch progress logging for monitoring streaming queries.

Progress is polled because listener events arrive late and the last ones are lost when a job ends.
"""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

logger = logging.getLogger(__name__)


def log_progress(query: StreamingQuery, after: int = -1) -> int:
    """Log batches with an id above ``after``, warn about dropped late rows, and return the last completed batch id."""
    last_progress = query.lastProgress
    if not last_progress:
        return after
    last_batch_id = (
        last_progress.batchId if _has_run(last_progress) else last_progress.batchId - 1
    )
    for batch in query.recentProgress if last_batch_id > after + 1 else [last_progress]:
        if batch.batchId > after and _has_run(batch):
            _log_batch(batch)
    return last_batch_id


def _has_run(batch: StreamingQueryProgress) -> bool:
    """Check whether the batch was executed. An idle query also reports progress, using the next batch's id."""
    return "addBatch" in batch.durationMs


def _log_batch(batch: StreamingQueryProgress) -> None:
    label = f"{batch.name}, batch {batch.batchId}"
    state_rows = sum(state.numRowsTotal for state in batch.stateOperators)
    logger.info(
        "%s: read %d rows in %d ms, holds %d",
        label,
        batch.numInputRows,
        batch.batchDuration,
        state_rows,
    )
    # Sales are partially aggregated per task before the watermark applies, so this count is a lower bound.
    if dropped_rows := sum(
        state.numRowsDroppedByWatermark for state in batch.stateOperators
    ):
        logger.warning("%s dropped at least %d late rows", label, dropped_rows)
