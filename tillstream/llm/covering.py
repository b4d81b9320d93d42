"""A covering code for 64-bit fingerprints, whose codewords are the anchors (join keys) of a Hamming-distance join.

This is a Hamming code, so every word is at most one bit from its nearest anchor. Two words that differ in
``threshold`` bits are therefore both within ``1 + threshold`` bits of either word's nearest anchor and can be joined
on it (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Over all 64 bits, a threshold of 4 would give each fingerprint 130,000 candidate anchors. To limit this fan-out, the
threshold is split across blocks of at most 32 bits: if two fingerprints differ in 4 bits, either the first half
differs in at most 2 or the second in at most 1. This leaves about 188 anchors, with no false negatives.
"""

import math
from collections import defaultdict
from functools import reduce
from itertools import combinations
from operator import xor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import constant_table

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1

# Wider blocks or higher thresholds multiply the candidate anchors. These limits allow 5,489 flip masks per block.
_MAX_BLOCK_BITS = 32
_MAX_BLOCK_THRESHOLD = 2


class FingerprintBlock(NamedTuple):
    """A subset of fingerprint bits and the maximum Hamming distance over those bits for a pair to match."""

    bits: range
    threshold: int

    @property
    def checks(self) -> dict[int, int]:
        """Each bit's column of the parity-check matrix. All non-zero columns occur, so the covering radius is 1."""
        n_columns = (1 << int(math.log2(len(self.bits) + 1))) - 1
        return {bit: index % n_columns + 1 for index, bit in enumerate(self.bits)}

    def syndrome(self, fingerprint: Column) -> Column:
        """Return the bitmask of failed parity checks, which is zero for an anchor."""
        checks = self.checks
        rows = (1 << row for row in range(max(checks.values()).bit_length()))
        masks = {
            row: _build_bitmask(bit for bit, column in checks.items() if column & row)
            for row in rows
        }
        return sum(
            F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * row
            for row, mask in masks.items()
        )

    def flips(self) -> dict[int, list[int]]:
        """Map each syndrome to the XOR masks that turn a word into its candidate anchors, nearest anchor first."""
        checks = self.checks
        masks_by_syndrome = defaultdict(list)
        for n_flips in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(self.bits, n_flips):
                masks_by_syndrome[reduce(xor, map(checks.get, bits), 0)].append(
                    _build_bitmask(bits)
                )
        return masks_by_syndrome


def build_covering_blocks(max_distance: int) -> list[FingerprintBlock]:
    """Build blocks such that any pair within ``max_distance`` bits is within at least one block's threshold."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    n_blocks = max(
        FINGERPRINT_BITS // _MAX_BLOCK_BITS,
        max_distance // (_MAX_BLOCK_THRESHOLD + 1) + 1,
    )
    return [
        FingerprintBlock(
            range(first_bit, FINGERPRINT_BITS, n_blocks),
            (max_distance - first_bit) // n_blocks,
        )
        for first_bit in range(min(n_blocks, max_distance + 1))
    ]


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to its candidate anchors, returning ``anchor``, ``fingerprint``, ``is_resident``.

    ``is_resident`` marks the fingerprint's nearest anchor. A pair only needs to join on the greater of its two
    nearest anchors, so anchors with a lower value than the fingerprint's nearest anchor are skipped.
    """
    blocks = build_covering_blocks(max_distance)
    fingerprint = F.col("fingerprint")
    syndrome_lookup = constant_table(
        fingerprints.sparkSession,
        [
            (block_id, syndrome, _build_bitmask(block.bits), flips[0], flips)
            for block_id, block in enumerate(blocks)
            for syndrome, flips in block.flips().items()
        ],
        "block int, syndrome int, mask long, home_flip long, flips array<long>",
    )
    syndromes = F.posexplode(
        F.array(*(block.syndrome(fingerprint) for block in blocks))
    ).alias("block", "syndrome")
    anchor, nearest_anchor = (
        fingerprint.bitwiseAND(F.col("mask")).bitwiseXOR(F.col(flip))
        for flip in ("flip", "home_flip")
    )
    return (
        fingerprints.select(fingerprint, syndromes)
        .join(F.broadcast(syndrome_lookup), ["block", "syndrome"])
        .withColumn("flip", F.explode("flips"))
        .filter(anchor >= nearest_anchor)
        .select(
            anchor.alias("anchor"),
            fingerprint,
            (anchor == nearest_anchor).alias("is_resident"),
        )
    )


def _build_bitmask(bits) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
