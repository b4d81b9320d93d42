"""Cell-partitioned distance joins. Each point has one primary cell (``is_resident``) and is replicated to nearby cells.

Each cell compares its primary points with all its members. To handle skew, large cells are split into tiles that pair
a bucket of primary points (query side) with a bucket of members (candidate side), so no task gets an entire large cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import materialize
from tillstream.operators.joins import join_narrow_lookup


def compute_cell_sizes(
    members_df: DataFrame, cell_cols: list[str], scale: int = 1
) -> DataFrame:
    """Count the primary points (``residents``) and all points (``members``) per cell, multiplied by ``scale``."""
    return members_df.groupBy(*cell_cols).agg(
        (F.count_if("is_resident") * scale).alias("residents"),
        (F.count("*") * scale).alias("members"),
    )


def partition_into_tiles(
    members_df: DataFrame,
    sizes_df: DataFrame,
    cell_cols: list[str],
    id_col: str,
    tile_rows: int,
) -> DataFrame:
    """Repartition ``members_df`` by cell and ``tile``, sorting each tile's candidates before its queries (``is_host``).

    Each primary point is paired with each member of its cell, including itself, in exactly one tile. This holds for
    any ``sizes_df``, which only controls how finely a cell is split into buckets of about ``tile_rows`` points.
    """
    skewed_cells_df = sizes_df.filter(F.col("members") > tile_rows).select(
        *cell_cols,
        F.ceil(F.col("residents") / tile_rows).alias("host_shares"),
        F.ceil(F.col("members") / tile_rows).alias("guest_shares"),
    )
    query_buckets, candidate_buckets = (
        F.greatest(name, F.lit(1)) for name in ("host_shares", "guest_shares")
    )
    # Replicate every point once per query bucket (ids >= 0), and primary points also per candidate bucket (ids < 0).
    replica_ids = F.sequence(
        F.when(F.col("is_resident"), -candidate_buckets).otherwise(0), query_buckets - 1
    )
    replica_id = F.col("visit")
    point_hash = F.xxhash64(id_col)
    query_tile = F.pmod(point_hash, query_buckets) * candidate_buckets + (
        -replica_id - 1
    )
    candidate_tile = replica_id * candidate_buckets + F.pmod(
        point_hash, candidate_buckets
    )
    return (
        join_narrow_lookup(
            members_df, materialize(skewed_cells_df), cell_cols, F.col(id_col)
        )
        .withColumn("visit", F.explode(replica_ids))
        .withColumns(
            {
                "tile": F.when(replica_id < 0, query_tile).otherwise(candidate_tile),
                "is_host": replica_id < 0,
            }
        )
        .drop("visit", "host_shares", "guest_shares")
        .repartition(*cell_cols, "tile")
        .sortWithinPartitions(*cell_cols, "tile", "is_host")
    )
