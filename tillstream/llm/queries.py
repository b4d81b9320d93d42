"""Report queries that run each operator on a full table in a data directory, with one row per input row or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import quality_rules
from tillstream.llm.embedding_dedup import find_embedding_duplicates
from tillstream.llm.html_text import extract_main_text
from tillstream.llm.mixing import allocate_copies
from tillstream.llm.packing import pack_pieces
from tillstream.llm.pieces import tokenize_into_pieces
from tillstream.llm.pii import detect_pii
from tillstream.llm.pii_patterns import PATTERNS
from tillstream.llm.quality_model import score_documents, train_on_labels
from tillstream.llm.simhash import find_near_duplicates
from tillstream.llm.tables import read_corpus, materialize
from tillstream.llm.text import word_count

FOLDS = 5
QUALITY_SCORE_THRESHOLD = 0.3


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component within its label, at cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. One fifth of the documents are ``held_out`` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = read_corpus(spark, data_dir, "documents")
    model = train_on_labels(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "utility",
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, replacing token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        read_corpus(spark, data_dir, "documents"), capacity=2048
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocate_copies(sizes_df, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: per-kind counts and a digest of the pattern matches, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag.

    The base rules are evaluated from the metrics, so the cascade only runs the style rules.
    """
    flagged_df = quality_rules.apply_rules(
        read_corpus(spark, data_dir, "documents"), quality_rules.STYLE_RULES
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    passes_all_rules = F.col("kept") & ~F.col("base_failed")
    return quality_rules.with_quality_metrics(flagged_df).select(
        "doc_id", *metric_cols, "base_failed", passes_all_rules.alias("kept")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups_df = find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
