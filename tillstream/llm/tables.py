"""Helpers for reading corpus tables and materializing intermediate results."""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstream.session import prepare, get_shared_folder, tune_shuffle_partitions
from tillstream.sources.tables import get_table_folder


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    folder = get_table_folder(prepare(spark), data_dir, table)
    tune_shuffle_partitions(folder)
    return spark.read.parquet(folder.path)


def constant_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the plan. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that executor loss does not trigger recomputation."""
    spark = df.sparkSession
    path = f"{get_shared_folder(spark).rstrip('/')}/corpus-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
