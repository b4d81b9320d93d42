"""Lookup joins that handle skewed join keys."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 1,000.
HOT_KEY_FRACTION = 0.001

# Row limit for broadcasting a narrow lookup table, and the salts per key when a larger one is shuffled instead.
BROADCAST_ROWS = 100_000
_UNIFORM_SALTS = 64


def join_narrow_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: Column
) -> DataFrame:
    """Left join to a narrow, materialized lookup table keyed by partition or schema. ``df`` may be streaming."""
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), keys, "left")
    return salted_join(df, lookup.hint("merge"), keys, salt_by, F.lit(_UNIFORM_SALTS))


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: Column
) -> DataFrame:
    """Left join to a narrow, materialized table that may have as many rows as ``df``. Only hot keys are salted."""
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), keys, "left")
    return salted_join(
        df,
        lookup,
        keys,
        salt_by,
        salt_count_by_frequency(df.groupBy(*keys).count(), keys, "count"),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Column,
    num_salts: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on salted ``keys``. Supports left, inner, semi and anti joins.

    Each key's rows are split into ``num_salts`` buckets by the hash of ``salt_by``, and its lookup rows are
    replicated to every bucket. ``num_salts`` must depend only on the join keys; see ``salt_count_by_frequency``.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def salt_count_by_frequency(
    counts: DataFrame, keys: list[str], count_column: str
) -> Column:
    """Derive salt counts from per-key row counts so a hot key's buckets each fill at most half a shuffle partition.

    All other keys get one salt. Replication therefore adds at most four lookup rows per shuffle partition, too
    few to affect Spark's choice between a broadcast join and a shuffle join.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = F.col(count_column) / counts.agg(F.sum(count_column)).scalar()
    key_hash = F.xxhash64(*keys)
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, hot_fraction in (
        counts.filter(fraction > max(HOT_KEY_FRACTION, 0.5 / num_partitions))
        .select(key_hash, fraction)
        .collect()
    ):
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(2 * num_partitions * hot_fraction))
        ].append(hot_hash)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
