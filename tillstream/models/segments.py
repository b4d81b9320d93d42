"""Buyer segmentation."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import is_finite
from tillstream.models.clustering import with_cluster
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

FEATURE_COLUMNS = ["sale_count", "spend", "mean_lines"]


def user_segments(
    spark: SparkSession, data_dir: str, work: Workspace | None = None, segments: int = 5
) -> DataFrame:
    """Cluster buyers into segments (five by default) by purchase frequency, total spend and average basket size.

    The three features are log-transformed and standardized so that neither their units nor a few outliers
    dominate the clustering. Refunds and duplicate deliveries of a record are excluded.
    """
    work = Workspace.of_job(spark, "user_segments", work)
    amount = F.col("total_amount")
    buyers = work.save(
        "buyer_habits",
        read_table(spark, data_dir, "purchase_events")
        .filter(F.col("user_id").isNotNull() & is_finite(amount) & (amount > 0))
        .select(
            *schemas.RECORD_KEY,
            "user_id",
            amount,
            F.zeroifnull(F.array_size("items.quantity")).alias("lines")
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum(amount).alias("spend"),
            F.avg("lines").alias("mean_lines"),
        ),
    )
    log_features = [F.log1p(feature) for feature in FEATURE_COLUMNS]
    feature_stats = buyers.agg(*map(_scaling_stats, log_features)).first()
    feature_vector = F.array(*map(_standardize, log_features, feature_stats))
    return work.save(
        "buyer_segments",
        with_cluster(buyers, "segment", feature_vector, segments, max_iterations=100),
    )


def _scaling_stats(value: Column) -> Column:
    has_variance = F.max(value) > F.min(value)
    return F.struct(
        F.avg(value).alias("mean"),
        F.when(has_variance, F.stddev_pop(value)).alias("deviation"),
    )


def _standardize(value: Column, scale: Row) -> Column:
    return (value - scale.mean) / scale.deviation if scale.deviation else F.lit(0.0)
