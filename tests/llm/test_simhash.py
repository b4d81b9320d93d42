"""Tests for SimHash fingerprints and their connected components against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    expected_component_roots,
    load,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillstream.llm.covering import COVERING_RADIUS, build_covering_blocks
from tillstream.llm.queries import simhash_groups
from tillstream.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)


def _reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def _to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def _expected_components(fingerprints: dict, max_distance: int = 4) -> dict:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return expected_component_roots(fingerprints, edges)


def test_recorded_documents_match_reference(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: _reference_simhash(row["text"])
        for row in load(corpus_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in _expected_components(fingerprints).items()
    ]
    assert_same_rows(simhash_groups(spark, corpus_dir), expected)


def test_edge_case_long_and_near_duplicate_texts_match_reference(spark, no_broadcasts):
    base_text = generate_text(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {generate_text(seed, 8)}" for seed in range(60)),
        base_text.upper(),
        "ab cd " * 40_000,
    ]
    fingerprints = dict(enumerate(map(_reference_simhash, texts)))
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint component_id root anchor text_hash"
    )
    expected = [
        (doc_id, _to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in _expected_components(fingerprints).items()
    ]
    assert_same_rows(find_near_duplicates(docs, tile_rows=16), expected)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_links_pairs_at_max_hamming_distance_but_not_beyond(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(400):
        base_fingerprint, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), distance + rng.randrange(2)
        )
        fingerprints |= {
            base_fingerprint,
            base_fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    fingerprints_by_node = {
        _to_signed_int64(fingerprint): fingerprint for fingerprint in fingerprints
    }
    edges_df = link_similar_fingerprints(
        create_df(spark, zip(fingerprints_by_node), "fingerprint long"),
        distance,
        tile_rows=40,
    )
    assert expected_component_roots(
        fingerprints_by_node, collect_sorted_rows(edges_df)
    ) == _expected_components(fingerprints_by_node, distance)


def test_every_bit_pattern_has_an_anchor_within_covering_radius():
    for distance in range(64):
        blocks = build_covering_blocks(distance)
        assert sum(block.threshold + 1 for block in blocks) == distance + 1
        for block in blocks:
            nearest_anchor_masks = [
                flip_masks[0] % 2**64 for flip_masks in block.flips().values()
            ]
            assert len(nearest_anchor_masks) == max(block.checks.values()) + 1
            assert max(map(int.bit_count, nearest_anchor_masks)) <= COVERING_RADIUS


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "row identity"
    )
    expected = [(5, text_a), (5, text_b), (None, text_c), (9, None)]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "clash", "clash") for row in expected]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
