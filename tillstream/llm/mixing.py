"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its word count, every document is included at least twice. The remaining 0.4 is
sampled to a fixed word budget: documents are ranked by random odds divided by their inclusion odds, then selected in
order until the word count is closest to the target. A source therefore misses its target by at most half a document.

Ranking uses only ids and sizes and produces one cutoff per source, which is applied to the documents in their existing
partitions. Text is never shuffled, large sources are ranked in chunks, and the list of sources is never collected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import once
from tillstream.llm.ranking import with_global_rank
from tillstream.llm.tables import materialize
from tillstream.llm.text import word_count
from tillstream.operators.joins import join_narrow_lookup
from tillstream.operators.ordered import Ordering, with_preceding_sum

# Inclusion probabilities are clamped this far from 0 and 1 to keep their log-odds finite.
_MARGIN = 1e-12
_RANDOM_BITS = 52


def cycling_weights(source: Column, rank: Column) -> Column:
    """Assign the repeating weights 1, 2, 3 to sources in sorted order."""
    return rank % 3 + 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the corpus mix.

    ``weight(source, rank)`` returns a source's weight from its name and zero-based rank in code point order, nulls
    last. A budget of ``volume`` times the total word count is split by these weights. Each source is capped at
    ``max_copies`` times its own size, and the excess is redistributed to the others. Within a source, a document's
    inclusion probability is proportional to ``priority(size)``, which by default favours full documents over fragments.
    """

    weight: Callable[[Column, Column], Column] = cycling_weights
    volume: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0


def allocate_copies(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and each document's number of ``copies`` in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``size`` defaults to the word count of ``text``. A null text has
    size 0 and gets only its source's full copies. A null source is treated like any other; a source with no words, or
    with a null or zero weight, has target 0. The random draw depends only on id, size and seed, so reruns are
    deterministic. Rows of a source with the same id and size all count towards the target and are sampled together.
    The four output columns are overwritten if present, and empty input returns an empty DataFrame.
    """
    size = word_count("text") if size is None else F.zeroifnull(size).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = docs.select(
        F.struct("source").alias("key"),
        "doc_id",
        once(size).alias("size"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"))
    docs_with_cutoffs = join_narrow_lookup(
        keyed_docs,
        _compute_rank_cutoffs(
            doc_sizes, _compute_source_targets(doc_sizes, config), config
        ),
        ["key"],
        F.col("doc_id"),
    )
    is_sampled = F.coalesce(
        (F.col("size") > 0) & (_pareto_rank(config) <= F.col("cut_off")), F.lit(False)
    )
    row = F.col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, F.col(name))
    row = row.withField("copies", F.col("whole_copies") + is_sampled.cast("int"))
    return docs_with_cutoffs.select(row.alias("row")).select("row.*")


def mix_corpus(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with one unchanged row for each copy assigned by ``allocate_copies``."""
    allocated = allocate_copies(
        docs.select("doc_id", "source", "text", F.struct("*").alias("original")), config
    )
    return allocated.select(
        "original", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("original.*")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full copies, remaining words to sample and probability scale factor."""
    size = F.col("size")
    totals = doc_sizes.groupBy("key").agg(
        F.sum(size).alias("source_size"),
        F.sum(size * config.priority(size)).alias("priority_mass"),
    )
    source = F.col("key.source")
    weight = F.greatest(config.weight(source, F.col("rank")).cast("double"), F.lit(0.0))
    sources = with_global_rank(totals, source.asc_nulls_last()).withColumns(
        {
            "weight": weight,
            "ceiling": (F.col("source_size") * config.max_copies).cast("double"),
        }
    )
    target = F.when(
        F.col("weight") > 0,
        F.least(F.col("weight") * _solve_words_per_weight(sources, config), "ceiling"),
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
        "int"
    )
    return (
        sources.withColumn("target", F.zeroifnull(target))
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "to_sample", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
        .withColumn("chance_per_priority", F.try_divide("to_sample", "priority_mass"))
        .select(
            "key",
            "source_size",
            "target",
            "whole_copies",
            "to_sample",
            "chance_per_priority",
        )
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for words per unit of weight by water-filling, redistributing the excess from capped sources.

    Returns infinity if every source is capped.
    """
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight < F.col("ceiling")
        )
        capped_words = F.when(
            (F.col("weight") > 0) & ~is_uncapped, F.col("ceiling")
        ).otherwise(0.0)
        remaining_words = F.sum("source_size") * config.volume - F.sum(capped_words)
        uncapped_count, estimate = sources.agg(
            F.count_if(is_uncapped),
            remaining_words / F.sum(F.when(is_uncapped, F.col("weight"))),
        ).first()
        if uncapped_count == prev_uncapped_count:
            return words_per_weight
        if not uncapped_count:
            return float("inf")
        words_per_weight = max(words_per_weight, estimate)
        prev_uncapped_count = uncapped_count


def _pareto_rank(config: MixConfig) -> Column:
    """Return the log ratio of a document's random odds to its inclusion odds."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "size"), 64 - _RANDOM_BITS
    )
    uniform = (hash_bits + 0.5) / (1 << _RANDOM_BITS)
    inclusion_prob = F.col("chance_per_priority") * config.priority(F.col("size"))
    inclusion_prob = F.least(
        F.greatest(inclusion_prob, F.lit(_MARGIN)), F.lit(1 - _MARGIN)
    )
    return F.log(uniform / (1 - uniform)) - F.log(inclusion_prob / (1 - inclusion_prob))


def _compute_rank_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``cut_off`` to each source: the maximum rank in its sample, or null if the sample is empty."""
    candidates = (
        join_narrow_lookup(
            doc_sizes.filter(F.col("size") > 0), targets, ["key"], F.col("doc_id")
        )
        .filter(F.col("to_sample") > 0)
        .groupBy("key", "to_sample", _pareto_rank(config).alias("rank"))
        .agg(F.sum("size").alias("words"))
    )
    # Ranks follow a logistic distribution (density at most 1/4), so a chunk is at most a quarter of an average partition.
    num_partitions = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ordering = Ordering(["key"], ["rank"], F.floor(F.col("rank") * num_partitions))
    cutoffs = (
        with_preceding_sum(candidates, "words_before", F.col("words"), ordering)
        .filter(F.col("words_before") + F.col("words") / 2 <= F.col("to_sample"))
        .groupBy("key")
        .agg(F.max("rank").alias("cut_off"))
    )
    return materialize(targets.join(cutoffs, "key", "left"))
