"""Run document pipeline stages in sequence, checkpointing each so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.folder import Folder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def resume_stages(docs: DataFrame, stages: Sequence[Stage], work_dir: str) -> DataFrame:
    """Apply the named ``stages`` to a file-backed table, skipping those already checkpointed in ``work_dir``.

    Output is renamed into place only once complete, so partial results are never read. Checkpoints are keyed by the
    input files' paths, sizes and modification times and by the stage names so far. Changing any of these triggers
    recomputation. Changes to a stage's code are not detected and require a new stage name or directory.
    """
    spark = docs.sparkSession
    checkpoint_root = Folder(spark, work_dir) / f"input-{_fingerprint_table(docs)}"
    stage_names = []
    for name, stage in stages:
        stage_names.append(name)
        checkpoint = checkpoint_root / "-".join(stage_names)
        if not checkpoint.exists():
            with checkpoint_root.scratch() as staging_dir:
                stage(docs).write.mode("append").parquet(
                    staging_dir.path, compression="zstd"
                )
                staging_dir.rename_to(checkpoint)
        docs = spark.read.parquet(checkpoint.path)
        logger.info("stage %s is complete in %s", name, checkpoint.path)
    return docs


def _fingerprint_table(df: DataFrame) -> str:
    """Hash the metadata of the files containing the table's rows, without reading any data columns."""
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*files.columns))))
    ).first()[0]
