"""Tests for the ranking, tiling and connected-components utilities shared by several operators."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, expected_component_roots
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import fail_first_task_attempts
from tillstream.llm.batches import rebatch_by_group
from tillstream.llm.cells import compute_cell_sizes, partition_into_tiles
from tillstream.llm.components import find_component_roots, compute_spanning_edges
from tillstream.llm.ranking import bounded_sample, exact_quantile, with_global_rank
from tillstream.llm.tables import materialize


def test_materialize_writes_to_checkpoint_dir_exactly_once_despite_task_retries(spark):
    df = materialize(fail_first_task_attempts(spark.range(0, 20, 1, 2)))
    assert collect_sorted_rows(df) == [(i,) for i in range(20)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_global_ranks_are_consecutive_across_partitions(spark):
    ranked_df = with_global_rank(
        spark.range(1000).withColumn("value", F.col("id") % 7), F.desc("value"), "id"
    )
    sorted_ids = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert collect_sorted_rows(ranked_df, "rank", "id") == list(enumerate(sorted_ids))
    assert len(ranked_df.inputFiles()) == 3


@pytest.mark.parametrize(
    "share, value", [(0, 1.0), (0.5, 2.0), (0.8, 9.0), (1, math.inf)]
)
def test_exact_quantile_does_not_interpolate(spark, share, value):
    df = create_df(spark, [(2.0,), (9.0,), (1.0,), (2.0,), (2.0,)], "value double")
    assert exact_quantile(df, "value", share) == value


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 50_000, 1, n_partitions), 30))
        for n_partitions in (2, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert bounded_sample(spark.range(20), 30).count() == 20


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}, pa.schema({"key": pa.int64()}))
        for keys in ([1, 1], [], [1, 2, 3], [3])
    ]
    rebatched = rebatch_by_group(batches, ["key"])
    groups = [
        group.tolist()
        for batch, bounds in rebatched
        for group in np.split(batch["key"].to_numpy(), bounds[1:-1])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3]]


def test_oversized_cell_is_split_into_tiles_covering_each_pair_once(spark):
    members_df = spark.range(200).withColumns(
        {"cell": F.lit(1), "is_resident": F.col("id") < 90}
    )
    tiles = {}
    for row in partition_into_tiles(
        members_df,
        compute_cell_sizes(members_df, ["cell"]),
        ["cell"],
        "id",
        tile_rows=30,
    ).collect():
        tiles.setdefault(row.tile, ([], []))[row.is_host].append(row.id)
    pair_counts = Counter(
        (host_id, probe_id)
        for probe_ids, host_ids in tiles.values()
        for host_id in host_ids
        for probe_id in probe_ids
    )
    assert pair_counts == Counter(
        (host_id, probe_id) for host_id in range(90) for probe_id in range(200)
    )
    assert (
        max(len(probe_ids) + len(host_ids) for probe_ids, host_ids in tiles.values())
        < 100
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-60, 0), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2
    roots = expected_component_roots({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            find_component_roots(
                create_df(spark, [*edges, (None, 1)], "node long, other long")
            )
        )
        == expected
    )
    assert list(zip(*compute_spanning_edges(*np.array(edges).T))) == expected
