"""Tokenize documents into pieces that fit a training sequence, and concatenate packed pieces into sequences."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import concat_ranges, chunk_by_bytes
from tillstream.llm.text import null_to_empty
from tillstream.llm.tokens import BatchEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_CHUNK = 3 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 token ids). Only a document's first piece can be shorter than
    ``capacity``. Null or empty text produces one piece containing only ``eos_token_id``. Rows are split independently,
    even if their id is null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.

    The tokenizer file is read on the driver. The default file is loaded from the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            for chunk in chunk_by_bytes(batch["text"], _TEXT_BYTES_PER_CHUNK):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    _ID_TYPE, copy=False
                )
                yield _pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets).astype(np.int64) + 1,
                    capacity,
                )

    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {doc_id_type}, piece int, start long, length long, ids binary",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    ``pieces`` holds each piece's document, offset and length, which are needed to build an attention mask.
    """
    columns = ["offset", "doc_id", "piece", "length"]
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*columns, "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = (
        np.concatenate([[0], np.cumsum(end - start)]) * _ID_TYPE.itemsize
    ).astype(np.int32)
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            start,
            end - start,
            token_bytes,
        ],
        names=["doc_id", "piece", "start", "length", "ids"],
    )
