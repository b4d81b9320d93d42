"""Per-minute revenue in numbered, scheduled runs. Each run resumes from the previous one and reports dropped late sales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import (
    MINUTE_SUM_SCHEMA,
    is_window_closed,
    aggregate_by_minute,
    tumbling_revenue,
    with_watermark,
)
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace

logger = logging.getLogger(__name__)

_RUN_COUNTS_SCHEMA = "run_no int, sale_rows bigint, late_rows bigint"


@dataclass(frozen=True)
class RunReport:
    run_no: int
    sale_rows: int
    late_rows: int


def store_revenue_next_run(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Run per-minute revenue incrementally. Open windows persist between runs, and closed windows are final.

    Returns every closed window with the number of the run that closed it.
    """
    work = Workspace.of_job(spark, "store_revenue_next_run", work)
    run_minute_revenue(
        stream_table(spark, data_dir, "purchase_events", whole_backlog=True), work
    )
    return get_closed_windows_log(work).read()


def run_minute_revenue(sales: DataFrame, work: Workspace) -> RunReport:
    """Aggregate the sales received since the last run, append the windows that close, and stop.

    The first query pre-aggregates sales by store and minute and tracks the maximum event time itself. Sums for windows
    closed by an earlier run are counted, written to ``get_late_sums_log``, and excluded from the windowed aggregation.
    The report covers all attempts of the run and is also appended to the ``run_reports`` log.
    """
    work, reports_log = work.backlog_only(), work.log("run_reports", _RUN_COUNTS_SCHEMA)
    metrics_log = work.log(
        "batch_tallies", f"{_RUN_COUNTS_SCHEMA}, event_time timestamp"
    )
    sums_log = get_minute_sums_log(work)
    run_no = reports_log.next_batch_id() + 1

    def preaggregate_batch(batch: DataFrame, batch_id: int) -> None:
        prev_max_event_time = (
            metrics_log.read_batch(batch_id - 1).select("event_time").scalar()
        )
        sums_log.append(
            aggregate_by_minute(batch).withColumn(
                "is_late", is_window_closed(prev_max_event_time)
            ),
            batch_id,
        )
        batch_sums = sums_log.read_batch(batch_id)
        get_late_sums_log(work).append(batch_sums.filter("is_late"), batch_id)
        batch_metrics = batch_sums.agg(
            F.lit(run_no).alias("run_no"),
            F.sum("sale_count").alias("sale_rows"),
            F.sum(F.when(F.col("is_late"), F.col("sale_count"))).alias("late_rows"),
            F.max("event_time").alias("latest"),
        )
        metrics_log.append(
            batch_metrics.withColumn(
                "event_time", F.greatest("latest", prev_max_event_time)
            ),
            batch_id,
        )

    work.for_each_batch(
        "minute_sums",
        filter_timestamped_sales(sales).select(
            "store_id", "event_time", "total_amount"
        ),
        preaggregate_batch,
    )
    on_time_sums = with_watermark(
        sums_log.stream(whole_backlog=True).filter(~F.col("is_late"))
    )
    revenue = tumbling_revenue(on_time_sums).withColumn("run_no", F.lit(run_no))
    work.for_each_batch("minute_revenue", revenue, get_closed_windows_log(work).append)

    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("sale_rows", "late_rows")
    )
    run_metrics = metrics_log.read().filter(F.col("run_no") == run_no)
    reports_log.append(
        run_metrics.agg(F.lit(run_no).alias("run_no"), *totals), run_no - 1
    )
    report = RunReport(*reports_log.read_batch(run_no - 1).first())
    logger.info(
        "run %d dropped %d of %d sales as late",
        run_no,
        report.late_rows,
        report.sale_rows,
    )
    return report


def get_minute_sums_log(work: Workspace) -> AppendLog:
    """Return the log of sales from all runs, aggregated by batch, store and minute."""
    return work.log("minute_sums", f"{MINUTE_SUM_SCHEMA}, is_late boolean")


def get_late_sums_log(work: Workspace) -> AppendLog:
    """Return the log of sums that arrived after their window had closed."""
    return work.log("late_sums", MINUTE_SUM_SCHEMA)


def get_closed_windows_log(work: Workspace) -> AppendLog:
    return work.log("minute_revenue", f"{schemas.MINUTE_REVENUE_SCHEMA}, run_no int")
