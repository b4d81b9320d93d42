"""Spark session configuration and the shared folder that jobs write to."""

import atexit
import shutil
import sys
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tillstream.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Records the auto-tuned shuffle partition count, to distinguish it from a user-configured value.
_AUTO_PARTITIONS_SETTING = "tillstream.shuffle.partitions"

# On-disk input bytes per shuffle partition. Above the per-core cap, shuffle blocks are too small to fetch efficiently.
PARTITION_BYTES = 128 << 20
MAX_PARTITIONS_PER_CORE = 32

# Bytes per Arrow batch for row-at-a-time Python code, which does not benefit from large batches.
SMALL_BATCH_BYTES = 1 << 20

# Required for correctness, so these are always set.
REQUIRED_SETTINGS = {
    # Till clocks are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Emit windows closed by a run's last sales within that same run.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Use the slowest input's watermark as the global watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

# These only affect performance, so user-configured values take precedence.
PREFERRED_SETTINGS = {
    # Keep window state on local disk instead of the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a high-volume buyer's sales into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the min/max statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The frame decoder processes whole Arrow batches, which Spark also caps by byte size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}

# Without native Hadoop libraries, the default manager spawns a shell for every local file rename.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_session(app_name: str = "tillstream") -> SparkSession:
    """Return a configured session. Master, memory and shuffle partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return prepare(
        builder.config(
            "spark.python.sql.dataFrameDebugging.enabled", "false"
        ).getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Every job calls this first."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    preferred = (
        PREFERRED_SETTINGS | LOCAL_SETTINGS if _is_local(spark) else PREFERRED_SETTINGS
    )
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(PARTITIONS_SETTING, None) is None:
        cores = spark.sparkContext.defaultParallelism
        _set_shuffle_partitions(
            spark, cores if _is_local(spark) else max(4 * cores, 200)
        )
    # Pickle helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def tune_shuffle_partitions(source: Folder) -> None:
    """Scale up the shuffle partition count to the size of a table ahead of a full scan.

    A user-configured value is preserved. The count never decreases, because a job also reads small tables alongside
    its large one, and Spark automatically coalesces the partitions of small batch shuffles.
    """
    spark = source.spark
    partitions = spark.conf.get(PARTITIONS_SETTING)
    if partitions == spark.conf.get(_AUTO_PARTITIONS_SETTING, None) and source.exists():
        max_partitions = MAX_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        _set_shuffle_partitions(
            spark,
            max(int(partitions), min(source.size() // PARTITION_BYTES, max_partitions)),
        )


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Send small Arrow batches to Python workers for actions run within this context.

    A batch takes several times its size in memory once converted to Python objects. With long strings in large
    batches, worker memory would grow with the task's input. A user-configured batch size is preserved.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local mode falls back to a temp folder that is deleted on exit."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillstream-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def _set_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    for key in (PARTITIONS_SETTING, _AUTO_PARTITIONS_SETTING):
        spark.conf.set(key, str(num_partitions))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] in ("local", "local-cluster")
