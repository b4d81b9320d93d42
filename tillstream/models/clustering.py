"""K-means clustering on array columns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEEDS = (1, 2, 3, 4, 5)


def with_cluster(
    df: DataFrame,
    output_col: str,
    features: Column,
    num_clusters: int,
    max_iterations: int,
) -> DataFrame:
    """Cluster rows by ``features`` and add the zero-based cluster id as ``output_col``. ``df`` should be materialized.

    Features should be roughly unit scale, since the convergence tolerance is 0.01. If a run leaves a cluster empty
    while the training cost is nonzero, it is retried with another seed.
    """
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    features_df = df.withColumn("features", array_to_vector(features))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            maxIter=max_iterations,
            tol=0.01,
            seed=seed,
            predictionCol=output_col,
        ).fit(features_df)
        if model.summary.trainingCost < 1e-18 or all(model.summary.clusterSizes):
            break
    return model.transform(features_df).drop("features")
