"""Convert raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage's output is written to shared storage as Parquet and read back as the next stage's input. All stages except
the last preserve their input columns, including extra columns with any name. Every stage processes texts of any length
without truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. With ``--work-dir``, an interrupted run resumes
after its last completed stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import get_session
from tillstream.llm.mixing import mix_corpus
from tillstream.llm.packing import pack_pieces
from tillstream.llm.pieces import assemble_sequences, tokenize_into_pieces
from tillstream.llm.pii import redact_pii
from tillstream.llm.quality_rules import drop_rejected
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.stages import resume_stages
from tillstream.llm.tables import read_corpus, materialize

SEQUENCE_TOKENS = 2048


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type name and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, treating null as its own source.

    Upsampled copies keep their ``doc_id``. Duplicate input rows are kept or dropped together.
    """
    return mix_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence.

    Each copy of a document is packed independently. A null or empty text yields only the end-of-document token.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, capacity=SEQUENCE_TOKENS), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` and skip stages that are already checkpointed."""
    stages = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in PIPELINE_STAGES
    ]
    return resume_stages(read_corpus(spark, sf_dir, "documents"), stages, work_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps finished stages for the next attempt",
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write one row per sequence instead of per piece",
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    data_dir = args.data_dir
    pieces_df = (
        run_with_checkpoints(spark, data_dir, args.work_dir)
        if args.work_dir
        else run(spark, data_dir)
    )
    (assemble_sequences(pieces_df) if args.sequences else pieces_df).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
