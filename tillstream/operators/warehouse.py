"""Convert text topic records to warehouse rows, or to dead letters if conversion fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions.columns import look_up
from tillstream.functions.text import is_invalid_utf8

WAREHOUSE_ROW_SCHEMA = f"target_table string, topic string, {schemas.LOG_POSITION_SCHEMA}, record_key string, record_content string"


def failed_stage() -> Column:
    """Return the first part of a record that is invalid UTF-8 ('key' or 'value'), or null if neither is."""
    return F.when(is_invalid_utf8(F.col("msg_key")), "key").when(
        is_invalid_utf8(F.col("msg_value")), "value"
    )


def error_message(stage: Column) -> Column:
    return F.concat(F.lit("the record's "), stage, F.lit(" is not valid UTF-8"))


def to_warehouse_rows(
    records: DataFrame, tables: Mapping[str, str] = names.WAREHOUSE_TABLES
) -> DataFrame:
    """Convert valid records to ``WAREHOUSE_ROW_SCHEMA``, leaving their content unparsed."""
    return records.filter(failed_stage().isNull()).select(
        look_up(F.col("topic"), tables).alias("target_table"),
        "topic",
        *schemas.ARRIVAL_ORDER,
        F.col("msg_key").cast("string").alias("record_key"),
        F.col("msg_value").cast("string").alias("record_content"),
    )


def to_dead_letters(records: DataFrame) -> DataFrame:
    """Return records that fail conversion unchanged, with ``headers`` describing their source and error."""
    context = {
        "topic": F.col("topic"),
        "partition": F.col("partition_no").cast("string"),
        "offset": F.col("offset_no").cast("string"),
        "stage": failed_stage(),
        "error": error_message(failed_stage()),
    }
    headers = F.map_from_arrays(F.lit(list(context)), F.array(*context.values()))
    return records.filter(failed_stage().isNotNull()).withColumn("headers", headers)
