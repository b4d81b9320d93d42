"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous passes.

Each pass range-sorts the pending pieces together with the gaps (free space) in open sequences, largest first. In that
order, each piece is assigned the smallest gap that fits it and is not taken by an earlier piece. Treating gaps as
opening brackets and pieces as closing brackets reduces this to bracket matching, which a prefix sum solves for all
pieces at once. Gap sizes are then updated, and unmatched pieces carry over to the next pass.

Only the piece and gap counts per size are collected to the driver, and new sequences are opened only when those counts
prove them necessary. Any number of pieces may have the same length.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.ranking import long_array, with_global_rank
from tillstream.llm.tables import materialize

# Row kinds in the packing state. Gaps sort before pieces of the same size so that exact fits are found.
_GAP, _WAITING, _PLACED = 0, 1, 2

# A piece is small if it occupies at most this fraction of a sequence.
_SMALL_SHARE = 0.2


class Census(NamedTuple):
    """Histograms of gap sizes and pending piece sizes, indexed from 0 to the capacity."""

    gaps: np.ndarray
    pieces: np.ndarray

    @property
    def longest(self) -> int:
        return int(np.flatnonzero(self.pieces)[-1])

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences needed.

        For each size, count the pieces at least that long that do not fit in the existing gaps. The bound based on
        total length is often tighter and saves passes. It is used only once all pieces are small, because it would
        spread large pieces over too many sequences and leave gaps that cannot be filled.
        """
        capacity = len(self.gaps) - 1
        gaps_at_least, pieces_at_least = (
            np.cumsum(counts[::-1])[::-1] for counts in self
        )
        sizes = np.flatnonzero(self.pieces)
        overflow_counts = pieces_at_least[sizes] - [
            gaps_at_least[size::size].sum() for size in sizes
        ]
        lower_bound = np.ceil(overflow_counts / (capacity // sizes)).max()
        if self.longest <= capacity * _SMALL_SHARE:
            excess_length = (
                ((self.pieces - self.gaps) * np.arange(capacity + 1))[::-1]
                .cumsum()
                .max()
            )
            lower_bound = max(lower_bound, np.ceil(excess_length / capacity))
        return max(int(lower_bound), 0)

    def in_slots(self, num_new_sequences: int) -> "Census":
        """Return the histograms after adding new sequences and replicating large gaps like ``_split_gaps_into_slots``."""
        gaps = self.gaps.copy()
        gaps[-1] += num_new_sequences
        return Census(
            gaps * np.maximum(np.arange(len(gaps)) // self.longest, 1), self.pieces
        )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, filling each sequence contiguously from offset 0.

    Pieces whose ``length`` is null or not between 1 and ``capacity`` get nulls. Duplicate rows are placed separately.
    Pieces of equal length are placed in a deterministic pseudorandom order, so copies of a document, which are adjacent
    in a mixed corpus, rarely share a sequence. The two output columns are overwritten if present. All other columns are
    preserved, but only lengths go through the packing passes. Empty input returns an empty DataFrame.
    """
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    placements = _compute_placements(
        indexed_pieces.select("id", F.col("row.length").alias("length")), capacity
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(placements, "id", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute ``sequence_id`` and ``offset`` for each piece ``id``. Gap rows use their sequence's id as ``id``."""
    valid_pieces = pieces.filter(F.col("length").between(1, capacity))
    state = valid_pieces.select(
        F.lit(_WAITING).alias("kind"), "id", F.col("length").cast("int").alias("size")
    )
    placements = pieces.sparkSession.range(0).select(
        "id", F.col("id").alias("sequence_id"), F.col("id").alias("offset")
    )
    num_sequences = 0
    while (histogram := _count_gaps_and_pieces(state, capacity)).pieces.any():
        num_new_sequences = histogram.sequences_needed()
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new_sequences
        )
        state = state.unionByName(
            new_sequences.withColumns({"kind": F.lit(_GAP), "size": F.lit(capacity)})
        )
        num_sequences += num_new_sequences
        assignments = _match_pieces_to_gaps(
            _split_gaps_into_slots(state, histogram.longest),
            histogram.in_slots(num_new_sequences),
        )
        pass_result = materialize(_update_gaps(assignments, capacity))
        placements = placements.unionByName(
            pass_result.filter(F.col("kind") == _PLACED).select(*placements.columns)
        )
        min_length = int(np.flatnonzero(histogram.pieces)[0])
        state = pass_result.filter(
            (F.col("kind") != _PLACED) & (F.col("size") >= min_length)
        ).select("kind", "id", "size")
    return placements


def _count_gaps_and_pieces(state: DataFrame, capacity: int) -> Census:
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in state.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return Census(counts[_GAP], counts[_WAITING])


def _split_gaps_into_slots(state: DataFrame, max_length: int) -> DataFrame:
    """Replicate each large gap as many times as the longest piece fits in it, so it can be filled in one pass."""
    num_slots = F.greatest(F.floor(F.col("size") / max_length), F.lit(1))
    return state.withColumn("slot", F.explode(F.sequence(F.lit(1), num_slots))).drop(
        "slot"
    )


def _match_pieces_to_gaps(state: DataFrame, histogram: Census) -> DataFrame:
    """Add ``sequence_id``: gaps use their own id, and pieces use their matched gap's id, or null if unmatched.

    Each row's bracket depth is derived from its rank and the histogram. A depth occurs at most once per size and
    kind, and a piece matches the previous row at the same depth if that row is a gap. When pieces compete for a gap,
    the one with the lowest rank gets it and the following piece gets the next larger gap.
    """
    gaps_at_least, pieces_at_least = (
        np.cumsum(counts[::-1])[::-1] for counts in histogram
    )
    is_gap = F.col("kind") == _GAP
    rank = F.col("rank")
    size = F.col("size")
    depth_after_gap = (
        rank + 1 - 2 * long_array(pieces_at_least - histogram.pieces)[size]
    )
    depth_before_piece = 2 * long_array(gaps_at_least)[size] - rank
    prev_gap_id = F.lag(F.when(is_gap, F.col("id"))).over(
        Window.partitionBy("depth").orderBy("rank")
    )
    return (
        with_global_rank(state, size.desc(), "kind", F.xxhash64("id"), "id")
        .withColumn(
            "depth", F.when(is_gap, depth_after_gap).otherwise(depth_before_piece)
        )
        .select(
            "kind",
            "id",
            "size",
            F.when(is_gap, F.col("id")).otherwise(prev_gap_id).alias("sequence_id"),
        )
    )


def _update_gaps(assignments: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces and keep one gap row per sequence with its remaining capacity."""
    is_gap = F.col("kind") == _GAP
    size = F.col("size")
    sequence_id = F.col("sequence_id")
    # Each unmatched piece gets its own window partition.
    window = Window.partitionBy(F.coalesce(sequence_id, -1 - F.col("id"))).orderBy(
        "kind", size.desc(), "id"
    )
    used_space = F.sum(F.when(is_gap, 0).otherwise(size))
    free_before, free_after = (
        F.first(size).over(window)
        - used_space.over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (-1, Window.unboundedFollowing)
    )
    return (
        assignments.withColumns({"free_before": free_before, "free_after": free_after})
        .filter(~is_gap | F.col("free_before").isNull())
        .select(
            F.when(is_gap, _GAP)
            .when(sequence_id.isNull(), _WAITING)
            .otherwise(_PLACED)
            .alias("kind"),
            "id",
            F.when(is_gap, F.col("free_after").cast("int"))
            .otherwise(size)
            .alias("size"),
            sequence_id,
            (capacity - F.col("free_before")).alias("offset"),
        )
    )
