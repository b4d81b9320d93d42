"""Tests for the embedding range join, checked against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    expected_component_roots,
    load,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillstream.llm.embedding_dedup import (
    find_cells_to_probe,
    find_embedding_duplicates,
)
from tillstream.llm.queries import embedding_groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def _expected_duplicates(rows, min_cosine=0.93):
    def is_near_duplicate(left, right):
        if left[2] != right[2]:
            return False
        return (
            np.dot(left[1], right[1])
            / np.linalg.norm(left[1])
            / np.linalg.norm(right[1])
            >= min_cosine
        )

    edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if is_near_duplicate(left, right)
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    roots = expected_component_roots([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_corpus_embedding_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (row["vec_id"], np.array(row["embedding"]), row["label"])
        for row in load(corpus_dir, "embeddings")
    ]
    assert_same_rows(embedding_groups(spark, corpus_dir), _expected_duplicates(rows))


@pytest.mark.parametrize(
    "dimensions, cell_rows, tile_rows", [(5, 8, 1024), (24, 60, 25)]
)
def test_finds_duplicates_across_cells_and_tiles(
    spark, no_broadcasts, dimensions, cell_rows, tile_rows
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(300, dimensions))
    dense_cluster = vectors[0] + 0.25 * rng.normal(size=(120, dimensions))
    all_vectors = np.concatenate(
        [
            vectors,
            dense_cluster,
            np.repeat(dense_cluster[:2], 20, axis=0),
            3 * vectors[:10],
        ]
    )
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate(rng.permutation(all_vectors))
    ]
    result_df = find_embedding_duplicates(
        create_df(spark, rows, SCHEMA), cell_rows=cell_rows, tile_rows=tile_rows
    )
    assert_same_rows(result_df, _expected_duplicates(rows))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
        (3, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], 1),
        (4, [1.0, 1.0], 1),
        (5, [1e300, 1e300], 1),
        (6, [1e-300, 1e-300], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "id point kept n_links tile pivot copies"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [1, 2, 3, *range(100, 112)]]
    duplicates = [(4, 3, 4, True), (4, 3, 4, True), (5, 3, 4, False), (6, 3, 4, False)]
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, cell_rows=1),
        [(None, 0, None, False), *singletons, *duplicates],
    )


def test_cosine_threshold_is_inclusive_and_labels_can_be_ignored(spark):
    embeddings_df = create_df(
        spark, [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 2), (3, [2.999, -4.0], 1)], SCHEMA
    )
    result_df = find_embedding_duplicates(embeddings_df, min_cosine=0.6, within=None)
    assert_same_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_vectors_far_from_cell_boundaries_probe_only_the_nearest_cell():
    pivots = np.eye(8)
    vectors = np.repeat(pivots, 10, axis=0) + np.random.default_rng(0).normal(
        0, 0.02, (80, 8)
    )
    nearest_cells, probe_mask = find_cells_to_probe(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), pivots, radius=0.37
    )
    assert (
        nearest_cells.tolist() == np.repeat(np.arange(8), 10).tolist()
        and probe_mask.sum() == 80
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(create_df(spark, [], SCHEMA)).isEmpty()
