"""Consumers of the framed sale topic that store full records: the document sink and the dead-letter log.

Like the revenue job, they reload the subject's schema versions for every batch, so producers can switch to a
new schema without a consumer restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import names, schemas
from tillstream.operators.frames import (
    DEAD_LETTER_FRAME_SCHEMA,
    decode_frames,
    get_valid_frames,
    load_sale_subject,
    get_invalid_frames,
)
from tillstream.sinks import Sink
from tillstream.sinks.files import DocumentCollection
from tillstream.sources.registry import SchemaRegistry
from tillstream.workspace import Workspace, cached


def document_sink(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Copy the sale topic into a collection of nested documents, one per record, and return them."""
    work = Workspace.of_job(spark, "document_sink", work)
    collection = get_folder_collection(work)
    frames = work.subscribe(data_dir, "sale_frames", names.SALE_TOPIC, spread=True)
    write_documents(frames, work.registry(data_dir), collection, work)
    return collection.read().select(*schemas.RECORD_KEY, *schemas.SALE_FIELDS)


def frame_dead_letters(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write undecodable sale topic records to a dead-letter log, with their failure reasons and raw bytes."""
    work = Workspace.of_job(spark, "frame_dead_letters", work)
    registry = work.registry(data_dir)
    dead_letters = work.log("dead_frames", DEAD_LETTER_FRAME_SCHEMA)

    def write_dead_letters(frames: DataFrame, batch_id: int) -> None:
        subject = load_sale_subject(frames, registry)
        # Only decoding success matters here, so project just the narrowest field.
        decoded = decode_frames(
            frames, subject, StructType.fromDDL("total_amount float")
        )
        dead_letters.append(get_invalid_frames(decoded, subject), batch_id)

    work.for_each_batch(
        "dead_frames",
        work.subscribe(data_dir, "sale_frames", names.SALE_TOPIC),
        write_dead_letters,
    )
    return dead_letters.read().select(
        *schemas.RECORD_KEY,
        "reason",
        "schema_id",
        F.hex("msg_value").alias("value_hex"),
    )


def write_documents(
    frames: DataFrame, registry: SchemaRegistry, collection: Sink, work: Workspace
) -> None:
    """Write each decodable frame in a stream as a document and quarantine the rest.

    Each document contains its log position, its ``version_no`` and all fields of that schema version. Fields
    that exist only in other versions are null.
    """
    quarantine = work.log("unreadable_frames", DEAD_LETTER_FRAME_SCHEMA)
    payload_if_invalid = F.when(F.col("sale").isNull(), F.col("msg_value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        subject = load_sale_subject(batch, registry)
        decoded = decode_frames(
            batch,
            subject,
            subject.shape(StructType.fromDDL(schemas.SALE_SCHEMA), fill_defaults=False),
        )
        with cached(decoded.withColumn("msg_value", payload_if_invalid)) as decoded:
            collection.append(get_valid_frames(decoded), batch_id)
            quarantine.append(get_invalid_frames(decoded, subject), batch_id)

    work.for_each_batch("documents", frames, write_batch)


def get_folder_collection(work: Workspace) -> DocumentCollection:
    """Return a document collection backed by nested Parquet files. See ``mongodb_collection`` for the MongoDB sink."""
    folder = work.folder / names.DOCUMENT_DATABASE / names.DOCUMENT_COLLECTION
    return DocumentCollection(folder, f"{schemas.SALE_RECORD_SCHEMA}, version_no int")
