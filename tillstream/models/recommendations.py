"""Recommend items to each buyer based on the purchases of similar buyers.

1. Initialize each item with a random embedding, then average the embeddings from items to buyers, back to
   items, and to buyers again. Buyers with overlapping purchases end up with high cosine similarity.
2. Cluster the normalized buyer embeddings with k-means.
3. Rank the full catalogue for each cluster by the number of its members who bought each item.
4. Recommend the top-ranked items that each buyer has not purchased.

Every step is linear in the number of purchases. No item or buyer pairs are generated, and no buyer is scored
against the full catalogue, yet a buyer who has purchased nearly everything still gets all remaining items.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div, once
from tillstream.models.clustering import with_cluster
from tillstream.operators.joins import salted_join, salt_count_by_frequency
from tillstream.operators.ordered import Ordering, with_preceding_count
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

PREFERENCE_CLUSTERS = 40

_EMBEDDING_COLUMNS = [f"axis_{number}" for number in range(32)]
# Pseudo-count that shrinks averages toward zero, down-weighting items and buyers with few purchases.
_DAMPING = 10
# A cluster's top ranks are recommended to most of its members, so salt those join keys to avoid skew.
_HOT_RANKS = 50
_HOT_RANK_SALTS = 32
# Block size for collecting the purchased ranks of a hot buyer key, such as the id shared by all walk-in customers.
_BLOCK_RANKS = 4096


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    learn_before: str = "2025-03-14 00:00:00",
    places: int = 10,
) -> DataFrame:
    """Recommend the top ``places`` unpurchased items for each buyer, trained on sales before ``learn_before``."""
    work = Workspace.of_job(spark, "item_recommendations", work)
    purchases = (
        read_table(spark, data_dir, "purchase_events")
        .filter(
            F.col("user_id").isNotNull()
            & (F.col("appended_at") < F.lit(learn_before).cast("timestamp"))
        )
        .select("user_id", F.inline("items"))
        .filter(F.col("item_id").isNotNull() & (F.col("quantity") > 0))
    )
    with work.scratch() as scratch:
        return work.save("recommendations", recommend(purchases, scratch, places))


def recommend(
    purchases: DataFrame,
    work: Workspace,
    places: int = 10,
    num_clusters: int = PREFERENCE_CLUSTERS,
) -> DataFrame:
    """Return ``user_id``, ``place`` and ``item_id`` for each buyer in a DataFrame of ``user_id`` and ``item_id``.

    The result is computed from intermediate tables in ``work``.
    """
    buyer_salts = salt_count_by_frequency(
        purchases.groupBy("user_id").count(), ["user_id"], "count"
    )
    # Co-locate each buyer's purchases so partial aggregation reduces them to one vector before later shuffles.
    deduplicated = purchases.select("user_id", "item_id").distinct()
    by_buyer = deduplicated.repartition(
        "user_id", F.pmod(F.hash("item_id"), buyer_salts)
    ).sortWithinPartitions("user_id")
    purchases = work.save("purchases", by_buyer)
    items = work.save(
        "item_buyers", purchases.groupBy("item_id").agg(F.count("*").alias("buyers"))
    )
    item_salts = salt_count_by_frequency(items, ["item_id"], "buyers")

    embeddings = work.save(
        "buyer_tastes",
        _compute_buyer_embeddings(purchases, items, item_salts, buyer_salts, work),
    )
    clustered = with_cluster(
        embeddings, "taste_group", F.col("taste"), num_clusters, max_iterations=10
    )
    purchases = work.save(
        "grouped_purchases",
        _join_buyers(purchases, clustered.drop("taste"), buyer_salts),
    )
    ranking = work.save(
        "group_rankings", _rank_items_by_cluster(purchases, items, num_clusters)
    )

    user_id = F.col("user_id")
    purchased_ranks = salted_join(
        purchases, ranking, ["taste_group", "item_id"], user_id, item_salts
    )
    recommended_ranks = _get_unpurchased_ranks(purchased_ranks, buyer_salts > 1, places)
    rank_salts = F.when(F.col("rank") < _HOT_RANKS, _HOT_RANK_SALTS).otherwise(1)
    recommendations = salted_join(
        recommended_ranks,
        ranking,
        ["taste_group", "rank"],
        user_id,
        rank_salts,
        "inner",
    )
    return recommendations.select(
        "user_id", (F.col("earlier") + 1).alias("place"), "item_id"
    )


def _get_unpurchased_ranks(
    purchased_ranks: DataFrame, is_hot_key: Column, places: int
) -> DataFrame:
    """Return each buyer's top ``places`` unpurchased ranks as ``rank``, with the zero-based position in ``earlier``."""
    block_size = max(_BLOCK_RANKS, places)
    block = (
        F.when(is_hot_key, floor_div(F.col("rank"), block_size))
        .otherwise(0)
        .alias("block")
    )
    start_rank = F.col("block") * block_size
    end_rank = F.least(
        start_rank + F.size("ranks") + places,
        F.when(is_hot_key, start_rank + block_size - 1),
    )
    empty_block_start = (
        F.array_min(F.array_except(F.sequence(F.lit(0), F.size("blocks")), "blocks"))
        * block_size
    )
    empty_block_ranks = F.when(
        is_hot_key, F.sequence(empty_block_start, empty_block_start + places - 1)
    ).otherwise(F.array())
    top_ranks = F.slice(F.sort_array(F.concat("open", empty_block_ranks)), 1, places)
    return (
        purchased_ranks.groupBy("user_id", "taste_group", block)
        .agg(F.collect_list("rank").alias("ranks"))
        .withColumn(
            "open",
            F.slice(
                F.array_except(F.sequence(start_rank, end_rank), "ranks"), 1, places
            ),
        )
        .groupBy("user_id", "taste_group")
        .agg(
            F.collect_list("block").alias("blocks"),
            F.flatten(F.collect_list("open")).alias("open"),
        )
        .select(
            "user_id", "taste_group", F.posexplode(top_ranks).alias("earlier", "rank")
        )
    )


def _compute_buyer_embeddings(
    purchases: DataFrame,
    items: DataFrame,
    item_salts: Column,
    buyer_salts: Column,
    work: Workspace,
) -> DataFrame:
    """Return each buyer's L2-normalized embedding in the ``taste`` column."""

    def average_embeddings(neighbours: DataFrame, key: str) -> DataFrame:
        damped_means = (
            F.expr(f"sum({column}) / (count(*) + {_DAMPING}) AS {column}")
            for column in _EMBEDDING_COLUMNS
        )
        return neighbours.groupBy(key).agg(*damped_means)

    def propagate_to_buyers(embeddings: DataFrame) -> DataFrame:
        return average_embeddings(
            salted_join(
                purchases, embeddings, ["item_id"], F.col("user_id"), item_salts
            ),
            "user_id",
        )

    random_init_exprs = (
        f"(getbit(xxhash64(item_id), {bit}) - 0.5D) / sqrt(buyers + {_DAMPING}) AS {column}"
        for bit, column in enumerate(_EMBEDDING_COLUMNS)
    )
    initial_buyer_embeddings = propagate_to_buyers(
        items.selectExpr("item_id", *random_init_exprs)
    )
    item_embeddings = average_embeddings(
        _join_buyers(purchases, initial_buyer_embeddings, buyer_salts), "item_id"
    )
    buyer_embeddings = propagate_to_buyers(work.save("item_tastes", item_embeddings))
    l2_norm = F.sqrt(F.aggregate("vector", F.lit(1e-300), lambda acc, x: acc + x * x))
    return (
        buyer_embeddings.select("user_id", F.array(*_EMBEDDING_COLUMNS).alias("vector"))
        .withColumn("length", once(l2_norm))
        .select(
            "user_id",
            F.transform("vector", lambda x: x / F.col("length")).alias("taste"),
        )
    )


def _join_buyers(
    purchases: DataFrame, buyers: DataFrame, num_salts: Column
) -> DataFrame:
    """Sort-merge join purchases to buyers. Both grow with sales, so avoid a broadcast even if they compress well."""
    return salted_join(
        purchases,
        buyers.hint("merge"),
        ["user_id"],
        F.col("item_id"),
        num_salts,
        "inner",
    )


def _rank_items_by_cluster(
    purchases: DataFrame, items: DataFrame, num_clusters: int
) -> DataFrame:
    """Give every item a zero-based ``rank`` per cluster, by buyer count within the cluster and then overall."""
    cluster_counts = purchases.groupBy("taste_group", "item_id").agg(
        F.count("*").alias("group_buyers")
    )
    # The hash splits the long tail of tied items, which would otherwise be sorted in a single task.
    sort_key = F.struct(
        -F.zeroifnull("group_buyers"),
        -F.col("buyers"),
        F.pmod(F.hash("item_id"), F.lit(16)),
    )
    candidates = (
        items.withColumn(
            "taste_group", F.explode(F.sequence(F.lit(0), F.lit(num_clusters - 1)))
        )
        .join(cluster_counts, ["taste_group", "item_id"], "left")
        .select("taste_group", "item_id", sort_key.alias("standing"))
    )
    ordering = Ordering(["taste_group"], ["item_id"], F.col("standing"))
    return with_preceding_count(candidates, "rank", ordering).drop("standing")
