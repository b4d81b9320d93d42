"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), using covering-code anchors as join keys.

The join shuffles fingerprints, never text. Identical fingerprints are deduplicated first, skewed anchors
are split into tiles, and each task emits a spanning forest of its matches instead of all pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_by_weight, concat_ranges, rebatch_by_group
from tillstream.llm.cells import compute_cell_sizes, partition_into_tiles
from tillstream.llm.components import find_component_roots, compute_spanning_edges
from tillstream.llm.covering import FINGERPRINT_BITS, replicate_to_anchors
from tillstream.llm.tables import materialize
from tillstream.llm.text import null_to_empty
from tillstream.operators.joins import join_skewed_lookup

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 500_000

# Sample one in this many fingerprints to detect skewed anchors. This affects partitioning only, never the results.
_SAMPLE_STRIDE = 64


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, including duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting all distinct fingerprints within Hamming distance ``max_distance``."""
    sample = fingerprints.sample(1 / _SAMPLE_STRIDE, seed=0)
    cell_sizes = compute_cell_sizes(
        replicate_to_anchors(sample, max_distance), ["anchor"], scale=_SAMPLE_STRIDE
    )
    # Each fingerprint explodes into about 100 rows, so base the partition count on cluster size rather than input size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicated = replicate_to_anchors(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )
    tiles = partition_into_tiles(
        replicated, cell_sizes, ["anchor"], "fingerprint", tile_rows
    ).drop("is_resident")
    return tiles.mapInArrow(
        lambda batches: _compare_tiles(batches, max_distance), "node long, other long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the minimum id in the document's connected component, where edges link fingerprints at most
    ``max_distance`` bits apart. Text is never truncated. Null and blank texts have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_rows).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the minimum id in each ``find_near_duplicates`` component.

    Exactly one row per component is kept, even with duplicate or null ids. The documents are shuffled once.
    """
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance, tile_rows)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    unique_docs = docs.select(
        _document_key(), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return unique_docs.join(canonical_keys, "identity", "left_semi").select("row.*")


def _document_key() -> Column:
    """Build a key from the id and text hash. It is never null, so the aggregation and the join can share one shuffle."""
    return F.concat_ws(" ", "doc_id", F.xxhash64("text")).alias("identity")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    hashed = materialize(
        docs.select(
            "doc_id",
            _document_key(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        link_similar_fingerprints(
            distinct.select("fingerprint"), max_distance, tile_rows
        )
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labeled = materialize(
        join_skewed_lookup(
            with_roots.drop("first_id"), component_ids, ["root"], F.col("fingerprint")
        )
    )
    return join_skewed_lookup(hashed, labeled, ["fingerprint"], F.col("doc_id"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's ``is_host`` rows with its non-host rows. Vectorized across tiles, since most are tiny."""
    for batch, tile_offsets in rebatch_by_group(batches, ["anchor", "tile"]):
        fingerprints = batch["fingerprint"].to_numpy()
        is_host = batch["is_host"].to_numpy(zero_copy_only=False)
        host_indices = np.flatnonzero(is_host)
        tile_indices = np.searchsorted(tile_offsets, host_indices, side="right") - 1
        starts = tile_offsets[tile_indices]
        counts = np.add.reduceat(~is_host, tile_offsets[:-1], dtype=np.int64)[
            tile_indices
        ]
        for chunk in chunk_by_weight(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(fingerprints[host_indices[chunk]], counts[chunk])
            right = fingerprints[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (left != right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(compute_spanning_edges(left[is_match], right[is_match])),
                names=["node", "other"],
            )
