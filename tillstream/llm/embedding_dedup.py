"""Find near-duplicate embeddings with an exact metric range join, partitioned by pivot cell.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``. Each vector is
assigned to the cell of its nearest pivot (its primary cell) and probes the other cells that the triangle inequality
cannot prune. Cells are then joined independently in tiles of bounded size. The choice of pivots does not affect results.

Exact duplicates are collapsed before the join. Tiles return match counts and a spanning forest instead of all pairs.
Pivots prune well on clustered vectors. No exact method prunes uniform high-dimensional data well, so it is quadratic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.columns import is_finite
from tillstream.llm.batches import rebatch_by_group
from tillstream.llm.cells import compute_cell_sizes, partition_into_tiles
from tillstream.llm.components import find_component_roots, compute_spanning_edges
from tillstream.llm.ranking import bounded_sample
from tillstream.llm.tables import materialize
from tillstream.operators.joins import (
    join_skewed_lookup,
    salted_join,
    salt_count_by_frequency,
)

# Vectors are compared only within one space: the same label and the same number of dimensions.
_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_SPACE_KEYS, "pivot"]

# Well above the rounding error of a distance. It can add probes, but never matches.
_TOLERANCE = 1e-5

_DISTANCES_PER_BATCH = 250_000
_VISITS_PER_BATCH = 4096


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = "label",
    cell_rows: int = 1024,
    max_pivots: int = 4096,
    tile_rows: int = 4096,
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``) with equal ``within`` and cosine similarity of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest ID
    in its connected component) and ``kept`` (whether the two IDs are equal). A row has no matches if its ID or label
    is null, or its vector is null, zero or contains a null or non-finite value. ``kept`` is false for null IDs.
    Vectors of different lengths never match. Duplicate rows are retained and match each other, and rows with the
    same ID share a component. Other columns are ignored, and empty input produces empty output.

    One pivot is sampled per ``cell_rows`` distinct vectors, capped at ``max_pivots`` to limit the broadcast size.
    """
    label = F.col(within) if within else F.lit(0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), label.alias("label"), "embedding"
    )
    valid_rows = rows.filter(_is_linkable())
    deduplicated = valid_rows.groupBy("label", "embedding").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    points = materialize(
        deduplicated.withColumns(
            {
                "point": F.monotonically_increasing_id(),
                "dimensions": F.size("embedding"),
            }
        )
    )

    pivots = _sample_pivots(
        points, min(max_pivots, math.ceil(points.count() / cell_rows))
    )
    assignments = _assign_cells(
        points, pivots, radius=math.sqrt(max(2 - 2 * min_cosine, 0)) + _TOLERANCE
    )
    tiles = partition_into_tiles(
        assignments,
        compute_cell_sizes(assignments, _CELL_KEYS),
        _CELL_KEYS,
        "point",
        tile_rows,
    )
    result_schema = "point long, links long, node long, other long"
    tile_results = materialize(
        tiles.mapInArrow(
            lambda batches: _join_tiles(batches, min_cosine), result_schema
        )
    )

    match_counts = (
        tile_results.filter(F.col("point").isNotNull())
        .groupBy("point")
        .agg(F.sum("links").alias("links"))
    )
    n_exact_matches = (F.col("copies") - 1) * int(min_cosine <= 1)
    points_with_counts = points.join(match_counts, "point", "left").withColumn(
        "n_links", F.zeroifnull("links") + n_exact_matches
    )
    join_keys = ["label", "embedding"]
    joined = salted_join(
        valid_rows,
        points_with_counts,
        join_keys,
        F.col("id"),
        salt_count_by_frequency(points, join_keys, "copies"),
    )
    invalid_rows = rows.filter(~_is_linkable()).select(
        "id", F.col("id").alias("first_id"), F.lit(0).alias("n_links")
    )
    all_rows = materialize(
        joined.select(*invalid_rows.columns).unionByName(invalid_rows)
    )

    duplicate_edges = (
        all_rows.filter(F.col("n_links") > 0)
        .select("id", "first_id")
        .toDF("node", "other")
    )
    roots = find_component_roots(
        tile_results.select("node", "other").unionByName(duplicate_edges)
    ).withColumnRenamed("node", "id")
    component_id = F.coalesce("root", "id")
    return join_skewed_lookup(all_rows, roots, ["id"], F.col("first_id")).select(
        F.col("id").alias("vec_id"),
        "n_links",
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(False)).alias("kept"),
    )


def find_cells_to_probe(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's primary cell and a boolean matrix marking its primary and probed cells.

    By the triangle inequality, a vector within ``radius`` of a point in another cell is at most ``2 * radius`` further
    from that cell's pivot than from its own. It is also within ``radius`` of the hyperplane bisecting the two pivots.
    Index parity decides which of two cells probes the other, so each pair is compared once and load is balanced.
    """
    distances = _compute_pivot_distances(vectors, pivots)
    primary_cell = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    in_range = distances - min_distance <= 2 * radius
    near_boundary = (
        distances**2 - min_distance**2
        <= 2 * radius * _compute_pivot_distances(pivots[primary_cell], pivots)
        + _TOLERANCE
    )
    offset = np.arange(len(pivots)) - primary_cell[:, None]
    return primary_cell, (offset == 0) | (
        in_range & near_boundary & ((offset > 0) == (offset % 2 == 1))
    )


def _is_linkable() -> Column:
    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return F.coalesce(
        is_valid_vector & F.col("id").isNotNull() & F.col("label").isNotNull(),
        F.lit(False),
    )


def _sample_pivots(points: DataFrame, n_pivots: int) -> dict[tuple, np.ndarray]:
    """Sample pivots by hash, in proportion to the size of each space. A space with no pivots is a single cell."""
    sample = bounded_sample(
        points.select(*_SPACE_KEYS, "embedding"), n_pivots
    ).toArrow()
    vectors = sample["embedding"].combine_chunks()
    return {
        space: _l2_normalize(_to_scaled_matrix(vectors.take(rows)))
        for space, rows in _group_rows_by_space(sample).items()
    }


def _group_rows_by_space(points: pa.Table | pa.RecordBatch) -> dict[tuple, list[int]]:
    rows_by_space = defaultdict(list)
    for row, space in enumerate(
        zip(*(points[name].to_pylist() for name in _SPACE_KEYS))
    ):
        rows_by_space[space].append(row)
    return rows_by_space


def _assign_cells(
    points: DataFrame, pivots: dict[tuple, np.ndarray], radius: float
) -> DataFrame:
    """Replicate each point to its cells, adding ``pivot`` and ``is_resident`` (true in its primary cell)."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_space = _group_rows_by_space(batch)
            for space in rows_by_space.keys() & broadcast_pivots.value.keys():
                yield from _iter_cell_assignments(
                    batch.take(rows_by_space.pop(space)),
                    broadcast_pivots.value[space],
                    radius,
                )
            if rows_by_space:
                yield from _iter_cell_assignments(
                    batch.take(np.concatenate(list(rows_by_space.values()))),
                    None,
                    radius,
                )

    output_schema = (
        StructType(list(points.schema))
        .add("pivot", "long")
        .add("is_resident", "boolean")
    )
    return points.mapInArrow(assign, output_schema)


def _iter_cell_assignments(
    points: pa.RecordBatch, pivots: np.ndarray | None, radius: float
) -> Iterator[pa.RecordBatch]:
    chunk_size = (
        len(points) if pivots is None else max(1, _DISTANCES_PER_BATCH // len(pivots))
    )
    for chunk in (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    ):
        if pivots is None:
            primary_cell = np.zeros(len(chunk), int)
            cell_mask = np.ones((len(chunk), 1), bool)
        else:
            primary_cell, cell_mask = find_cells_to_probe(
                _l2_normalize(_to_scaled_matrix(chunk["embedding"])), pivots, radius
            )
        assignments = np.argwhere(cell_mask)
        for row, pivot in (
            part.T
            for part in np.array_split(
                assignments, math.ceil(len(assignments) / _VISITS_PER_BATCH)
            )
        ):
            replicated = chunk.take(row).append_column("pivot", pa.array(pivot))
            yield replicated.append_column(
                "is_resident", pa.array(pivot == primary_cell[row])
            )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Join each tile, yielding match counts (``point``, ``links``) and spanning edges (``node``, ``other``)."""
    for rows, bounds in rebatch_by_group(batches, [*_CELL_KEYS, "tile"]):
        point, first_id, copies, is_build_side, is_primary = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("point", "first_id", "copies", "is_host", "is_resident")
        )
        match_counts = np.zeros(len(rows), np.int64)
        forests = [np.zeros((2, 0), np.int64)]
        for start, end in pairwise(bounds):
            build_start = end - np.count_nonzero(is_build_side[start:end])
            if not start < build_start < end:
                continue
            build_vectors = _to_scaled_matrix(rows["embedding"][build_start:end])
            chunk_size = math.ceil(_DISTANCES_PER_BATCH / (end - build_start))
            build_sq_norms = (build_vectors**2).sum(axis=1)
            for chunk_start in range(start, build_start, chunk_size):
                probe_vectors = _to_scaled_matrix(
                    rows["embedding"][
                        chunk_start : min(chunk_start + chunk_size, build_start)
                    ]
                )
                cosines = (
                    probe_vectors
                    @ build_vectors.T
                    / np.sqrt(np.outer((probe_vectors**2).sum(axis=1), build_sq_norms))
                )
                probe_idx, build_idx = np.nonzero(cosines >= min_cosine) + np.array(
                    [[chunk_start], [build_start]]
                )
                # Points with the same primary cell appear on both sides of the join. Count each pair only once.
                is_unique_pair = ~is_primary[probe_idx] | (
                    point[probe_idx] < point[build_idx]
                )
                if is_unique_pair.any():
                    probe_idx = probe_idx[is_unique_pair]
                    build_idx = build_idx[is_unique_pair]
                    np.add.at(match_counts, probe_idx, copies[build_idx])
                    np.add.at(match_counts, build_idx, copies[probe_idx])
                    forests.append(
                        compute_spanning_edges(first_id[probe_idx], first_id[build_idx])
                    )
        nodes, roots = compute_spanning_edges(*np.concatenate(forests, axis=1))
        yield _build_result_batch(
            point=point[match_counts > 0], links=match_counts[match_counts > 0]
        )
        yield _build_result_batch(node=nodes, other=roots)


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        {
            name: columns.get(name, null_column)
            for name in ("point", "links", "node", "other")
        }
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling rows by powers of two so cosines are preserved and squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute distances from unit vectors to pivots. Rounding keeps tie-breaking deterministic across task retries."""
    return np.sqrt(np.maximum(2 - 2 * np.round(vectors @ pivots.T, 12), 0))
