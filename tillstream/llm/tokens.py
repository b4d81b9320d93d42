"""Batch-encode texts to token ids using a ``tokenizers`` tokenizer file.

A byte-level BPE tokenizer never merges across the space before a word, so texts can be split there. Each distinct
word is encoded once and cached, and the ids are reassembled with vectorized operations. The output is identical to
calling the tokenizer directly, at a fraction of the cost.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillstream.llm.batches import chunk_by_bytes

_SPACE = 0x20

# Bytes that may start a UTF-8 whitespace character: ASCII control characters, space, and four lead bytes.
_WHITESPACE_LEAD_BYTES = [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]

# Words are concatenated into strings of about this size; one tokenizer call per word would double the runtime.
_JOINED_BYTES = 4096

# Cache size limit per encoder. There is no eviction, since the first words seen include all the common ones.
_MEMORY_BYTES = 16 << 20


class BatchEncoder:
    """Encodes batches of text without adding special tokens, padding or truncating."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_before_words(self._tokenizer)
            else None
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets delimiting each text. Texts must not be null."""
        if self._token_bytes is None:
            ids = self._each_alone(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, text_offsets = _split_before_words(texts)
        dict_encoded = words.dictionary_encode()
        is_first_word = np.zeros(len(dict_encoded.dictionary), bool)
        is_first_word[
            dict_encoded.indices.to_numpy()[text_offsets[text_offsets < len(words)]]
        ] = True
        ids_per_word = self._distinct_words(
            dict_encoded.dictionary, is_first_word
        ).take(dict_encoded.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[text_offsets],
        )

    def _ids(self, text: str) -> list[int]:
        """Encode one text, skipping the offset tracking that ``Tokenizer.encode`` performs."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each_alone(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text.as_py()) for text in texts], pa.list_(pa.uint32())
        )

    def _distinct_words(
        self, words: pa.Array, is_first_word: np.ndarray
    ) -> pa.ListArray:
        """Return each word's token ids. A text's first word has no leading space, so it must be encoded separately."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        inner_misses, first_misses = (
            np.flatnonzero((cache_indices < 0) & mask)
            for mask in (~is_first_word, is_first_word)
        )
        misses = np.concatenate([inner_misses, first_misses])
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        parts = [
            self._known_ids,
            self._joined(words.take(inner_misses)),
            self._each_alone(words.take(first_misses)),
        ]
        ids = pa.concat_arrays(parts)
        if self._known_words.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _joined(self, words: pa.Array) -> pa.ListArray:
        joined_chunks = (
            "".join(words[chunk].to_pylist())
            for chunk in chunk_by_bytes(words, _JOINED_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, joined_chunks)), np.uint32)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], id_ends]).astype(np.int32), ids
        )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token lengths in bytes, indexed by id. A byte-level vocabulary represents each byte as one character."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and the word offsets delimiting each text."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    starts = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[starts[0] : starts[-1]]
    can_start_word = np.ones(256, bool)
    can_start_word[_WHITESPACE_LEAD_BYTES] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == _SPACE) & can_start_word[data[1:]]
    is_boundary[starts - starts[0]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, starts - starts[0])
