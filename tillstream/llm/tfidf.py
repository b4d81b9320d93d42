"""Match passages to a small set of templates by the cosine similarity of their sparse TF-IDF vectors."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once
from tillstream.llm.tables import materialize
from tillstream.llm.text import null_to_empty, map_ngrams
from tillstream.operators.joins import join_narrow_lookup

TOKEN_PATTERN = r"[0-9]++(?:\.[0-9]++)?|\p{L}[\p{L}0-9]*+"

# Round similarities so that floating-point summation order does not affect ties.
_ROUNDING_DIGITS = 9


def tokenize(text: Column | str) -> Column:
    """Extract lowercase words and version numbers."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TOKEN_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract unigrams and bigrams."""
    return evaluate_once(
        tokenize(text),
        lambda tokens: F.concat(
            tokens, map_ngrams(tokens, 2, lambda bigram, _: bigram)
        ),
    )


def compute_template_similarity(
    passages: DataFrame, templates: DataFrame, min_cosine: float = 0.0
) -> DataFrame:
    """Compute ``cosine`` similarity between passages (``passage_id``, ``text``) and templates (``template_id``, ``text``).

    Both ids must be unique. Pairs with no shared terms or a similarity below ``min_cosine`` are omitted. Term weights
    are sublinear TF, ``1 + ln(count)``, times smoothed IDF, ``1 + ln((1 + templates) / (1 + templates with the
    term))``. IDF is fitted on the templates only, so terms that distinguish templates get the highest weights and a
    passage's scores are independent of other passages.
    """
    return _compute_cosine_similarity(passages, templates, [], min_cosine)


def compute_paired_similarity(
    passages: DataFrame, templates: DataFrame, min_cosine: float = 0.0
) -> DataFrame:
    """Like ``compute_template_similarity``, but compare each passage only with the template matching its ``template_id``."""
    return _compute_cosine_similarity(passages, templates, ["template_id"], min_cosine)


def _compute_cosine_similarity(
    passages: DataFrame, templates: DataFrame, join_keys: list[str], min_cosine: float
) -> DataFrame:
    unseen_idf = 1 + math.log(1 + templates.count())
    template_terms = _count_terms(templates, ["template_id"])
    idf = materialize(
        template_terms.groupBy("term").agg(
            (unseen_idf - F.log(1 + F.count("*"))).alias("idf")
        )
    )
    weight = F.col("frequency") * F.coalesce("idf", F.lit(unseen_idf))
    template_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template_id"))
    )
    postings = materialize(
        template_terms.join(idf, "term").select(
            "term", "template_id", template_weight.alias("factor")
        )
    )

    # Terms and products are far larger than their passage. Repartition by id first so the aggregations need no shuffle.
    passage_id = F.col("passage_id")
    keys = ["passage_id", *join_keys]
    passage_terms = join_narrow_lookup(
        _count_terms(passages.repartition(passage_id), keys), idf, ["term"], passage_id
    )
    # Out-of-vocabulary terms only affect the passage's L2 norm, so aggregate them into one row with a null term.
    vocab_term = F.when(F.col("idf").isNotNull(), F.col("term")).alias("term")
    squared_weights = passage_terms.groupBy(*keys, vocab_term).agg(
        F.sum(weight * weight).alias("square")
    )
    square = F.col("square")
    in_vocab = F.col("term").isNotNull()
    passage_window = Window.partitionBy(passage_id)
    passage_weight = F.sqrt(square / F.sum(square).over(passage_window))
    # Similarity is bounded by the norm of the in-vocabulary part of the passage's unit vector (Cauchy-Schwarz).
    upper_bound = F.sqrt(
        F.sum(F.when(in_vocab, square)).over(passage_window)
        / F.sum(square).over(passage_window)
    )
    vectors = squared_weights.select(
        *keys, "term", passage_weight.alias("share"), upper_bound.alias("ceiling")
    )
    candidates = vectors.filter(
        in_vocab & (F.col("ceiling") >= min_cosine - 10**-_ROUNDING_DIGITS)
    )
    return (
        join_narrow_lookup(candidates, postings, ["term", *join_keys], passage_id)
        .filter(F.col("factor").isNotNull())
        .groupBy("passage_id", "template_id")
        .agg(
            F.round(F.sum(F.col("share") * F.col("factor")), _ROUNDING_DIGITS).alias(
                "cosine"
            )
        )
        .filter(F.col("cosine") >= min_cosine)
    )


def _count_terms(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each text's distinct terms and their sublinear ``frequency`` by run-length encoding its sorted term array."""

    def compute_frequencies(terms: Column) -> Column:
        def mark_run_end(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                count = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    terms[end].alias("term"), (1 + F.log(count)).alias("frequency")
                )

            return F.transform(run_ends, encode_run)

        return evaluate_once(
            F.array_compact(F.transform(terms, mark_run_end)), encode_runs
        )

    return df.select(
        *keys,
        F.inline(
            evaluate_once(F.sort_array(extract_terms("text")), compute_frequencies)
        )
    )
