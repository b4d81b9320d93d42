"""Exact frequent itemset mining with the two-phase SON algorithm.

Baskets are partitioned into shards of bounded size (Savasere, Omiecinski and Navathe, 1995). A globally frequent
itemset must reach the proportional minimum support in at least one shard. Phase one mines these candidates in
each shard, and phase two recounts over all baskets those that only some shards reported. A bestseller is spread
over all shards like any other item, and baskets are never exploded into pairs or subsets. Within a shard,
itemsets are split across tasks by their first item, and each task receives only the basket suffixes it needs.

MLlib's FP-growth is unsuitable here: it serializes its trees recursively, so a single basket with a few hundred
frequent items overflows an executor's stack.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A shard holds one to two times this many baskets: small enough for one task, large enough to be representative.
BASKETS_PER_SHARD = 250_000
TASKS_PER_SHARD = 8

# Approximate number of candidate itemsets per broadcast. Any more are counted in multiple passes.
BROADCAST_SETS = 200_000

_COUNTS_SCHEMA = "item_ids array<string>, basket_count bigint"

# Takes an itemset and each item's co-occurrence count with it, and returns the items to extend the itemset with.
ExtensionsFn = Callable[[tuple[int, ...], np.ndarray], Collection[int]]
SaveFn = Callable[[str, DataFrame], DataFrame]


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, num_shards: int, save: SaveFn
) -> DataFrame:
    """Return ``item_ids`` and ``basket_count`` for itemsets of two or more items in at least ``min_support`` baskets.

    ``baskets`` has a ``basket_hash`` and sorted, distinct ``item_ids``. ``save`` persists a named intermediate result.
    """
    baskets = baskets.filter(F.size("item_ids") >= 2)
    local_min_support = math.ceil(min_support / num_shards)

    def mine_candidates(
        task_key: tuple[pa.Scalar, ...], suffixes: pa.Table
    ) -> pa.Table:
        items, counts = pc.list_flatten(suffixes["item_ids"]).value_counts().flatten()
        items = items.filter(counts.to_numpy() >= local_min_support)
        task_ids = np.array(
            [zlib.crc32(item.encode()) % TASKS_PER_SHARD for item in items.to_pylist()]
        )
        is_assigned = task_ids == task_key[1].as_py()

        def get_extensions(itemset: tuple[int, ...], counts: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                (counts >= local_min_support) & (is_assigned | bool(itemset))
            )

        return _count_itemsets(suffixes, items, get_extensions)

    total_count = F.sum("basket_count").alias("basket_count")
    missing_shards = F.col("silent_shards")
    local_counts = (
        build_mining_tasks(baskets, num_shards)
        .groupBy("shard", "part")
        .applyInArrow(mine_candidates, _COUNTS_SCHEMA)
    )
    merged = local_counts.groupBy("item_ids").agg(
        total_count, (num_shards - F.count("*")).alias("silent_shards")
    )
    candidates = save("proposals", merged)
    exact_counts = candidates.filter(missing_shards == 0).drop("silent_shards")

    upper_bound = F.col("basket_count") + missing_shards * (local_min_support - 1)
    to_recount = candidates.filter(
        (missing_shards > 0) & (upper_bound >= min_support)
    ).select("item_ids")
    num_passes = math.ceil(to_recount.count() / BROADCAST_SETS)
    for pass_index in range(num_passes):
        batch = to_recount.filter(
            F.pmod(F.hash("item_ids"), F.lit(num_passes)) == pass_index
        )
        totals = (
            _count_candidates(baskets, batch.toArrow()["item_ids"])
            .groupBy("item_ids")
            .agg(total_count)
        )
        exact_counts = exact_counts.unionByName(
            save(f"recount_{pass_index}", totals.join(batch, "item_ids", "left_semi"))
        )
    return exact_counts.filter(F.col("basket_count") >= min_support)


def build_mining_tasks(baskets: DataFrame, num_shards: int) -> DataFrame:
    """Emit a basket suffix per task (``shard``, ``part``), starting at the first item assigned to that task."""
    basket_size = F.size("item_ids")
    task_ids = F.transform(
        F.slice("item_ids", 1, basket_size - 1),
        lambda item: F.crc32(item) % TASKS_PER_SHARD,
    )
    suffix = F.slice(
        "item_ids", F.array_position("owners", F.col("part")).cast("int"), basket_size
    )
    return (
        baskets.withColumn("owners", task_ids)
        .withColumn("part", F.explode(F.array_distinct("owners")))
        .select(
            F.pmod("basket_hash", F.lit(num_shards)).alias("shard"),
            "part",
            suffix.alias("item_ids"),
        )
    )


def _count_candidates(baskets: DataFrame, candidates: pa.ChunkedArray) -> DataFrame:
    """Compute partial counts of the candidate itemsets and their prefixes without shuffling the baskets."""
    items = pc.list_flatten(candidates).unique()
    prefix_tree = defaultdict(set)
    item_to_index = {item: index for index, item in enumerate(items.to_pylist())}
    for item_ids in candidates.to_pylist():
        itemset = tuple(map(item_to_index.get, item_ids))
        for prefix_length, item_index in enumerate(itemset):
            prefix_tree[itemset[:prefix_length]].add(item_index)
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(
        (items, dict(prefix_tree))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, prefix_tree = broadcast_candidates.value

        def get_extensions(itemset: tuple[int, ...], counts: np.ndarray) -> list[int]:
            return [item for item in prefix_tree.get(itemset, ()) if counts[item]]

        for batch in batches:
            yield from _count_itemsets(
                pa.table(batch), items, get_extensions
            ).to_batches()

    return baskets.select("item_ids").mapInArrow(count_partition, _COUNTS_SCHEMA)


def _count_itemsets(
    shard: pa.Table, items: pa.Array, get_extensions: ExtensionsFn
) -> pa.Table:
    """Count itemsets of ``items`` depth first. Each step scans only the basket suffixes after the current itemset."""
    baskets = shard["item_ids"].combine_chunks()
    encoded_items = pc.index_in(baskets.flatten(), items)
    item_indices = encoded_items.drop_null().to_numpy()
    basket_indices = (
        baskets.value_parent_indices().filter(encoded_items.is_valid()).to_numpy()
    )
    basket_ends = np.searchsorted(basket_indices, basket_indices, side="right")

    def get_suffix_positions(positions: np.ndarray) -> np.ndarray:
        lengths = basket_ends[positions] - positions - 1
        return np.repeat(
            basket_ends[positions] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())

    def extend_itemset(
        itemset: tuple[int, ...], positions: np.ndarray
    ) -> Iterator[tuple[tuple[int, ...], int]]:
        counts = np.bincount(item_indices[positions], minlength=len(items))
        if len(extensions := get_extensions(itemset, counts)):
            by_item = positions[np.argsort(item_indices[positions])]
            ends = np.cumsum(counts)
            for item in extensions:
                yield (*itemset, item), counts[item]
                yield from extend_itemset(
                    (*itemset, item),
                    get_suffix_positions(
                        by_item[ends[item] - counts[item] : ends[item]]
                    ),
                )

    item_ids = items.to_pylist()
    supports = {
        itemset: count
        for itemset, count in extend_itemset((), np.arange(len(item_indices)))
        if len(itemset) >= 2
    }
    itemsets = pa.array(
        [[item_ids[index] for index in itemset] for itemset in supports],
        pa.list_(pa.string()),
    )
    return pa.table(
        {
            "item_ids": itemsets,
            "basket_count": pa.array(list(supports.values()), pa.int64()),
        }
    )
