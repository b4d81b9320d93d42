"""Topic log audits: missing and duplicate offsets, throughput and partition skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.ordered import by_offset, with_preceding_max
from tillstream.sources.tables import read_table, read_topic_records


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or duplicated offset ranges in the decoded sale log."""
    return find_irregular_offset_ranges(read_table(spark, data_dir, "purchase_events"))


def find_irregular_offset_ranges(df: DataFrame) -> DataFrame:
    """Find maximal ranges of 'missing' and 'repeated' offsets between each partition's min and max offset.

    Each row is counted at its own offset and at the next, so a single aggregation gives the counts for every
    offset and its predecessor. Only the few offsets where either count is not 1 need to be sorted.
    """
    offset = F.col("offset_no")
    current_count = F.col("here")
    prev_count = F.col("before")
    boundaries = (
        df.select(
            "partition_no",
            F.posexplode(F.array(offset, offset + 1)).alias("step", "offset_no"),
        )
        .groupBy(*schemas.RECORD_KEY)
        .agg(F.sum(1 - F.col("step")).alias("here"), F.sum("step").alias("before"))
        .filter((current_count != 1) | (prev_count != 1))
    )
    range_start = F.when(
        F.signum(current_count - 1) != F.signum(prev_count - 1), offset
    )
    kind = F.when(prev_count == 0, "missing").otherwise("repeated")
    end = F.col("end")
    row_count = F.when(
        F.col("kind") == "missing", end - F.col("first_offset")
    ).otherwise(F.col("surplus"))
    return (
        with_preceding_max(
            boundaries, "first_offset", range_start, by_offset("partition_no")
        )
        .filter((prev_count != 1) & F.col("first_offset").isNotNull())
        .groupBy("partition_no", "first_offset", kind.alias("kind"))
        .agg(F.max(offset).alias("end"), F.sum(prev_count - 1).alias("surplus"))
        .select(
            "partition_no",
            "first_offset",
            (end - 1).alias("last_offset"),
            "kind",
            row_count.alias("row_count"),
        )
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's hourly record count, bytes and share of its topic, for sizing and monitoring."""
    size = F.zeroifnull("size")
    topic_record_count = F.sum("record_count").over(
        Window.partitionBy("topic", "hour_start")
    )
    return (
        read_topic_records(spark, data_dir, size=F.length("msg_value"))
        .groupBy(
            "topic",
            "partition_no",
            F.date_trunc("hour", "appended_at").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("size").isNull()).alias("null_count"),
            F.sum(size).alias("value_bytes"),
            F.max(size).cast("bigint").alias("max_value_bytes"),
        )
        .withColumn("topic_share", F.col("record_count") / topic_record_count)
    )
