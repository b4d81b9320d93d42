"""Word-shape features, which map uppercase letters to ``A``, other letters to ``a`` and digits to ``0``.

Shapes have low cardinality regardless of corpus size. Vectorized operations therefore reduce words to *types* (a shape
and a cue class), and Python code processes only the distinct types.
"""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Size of the feature context window, in words on each side.
CONTEXT_WORDS = 2

# Cue words that signal or form part of PII. Only the class is retained, so the model cannot memorize individual words.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora".split(),
    "greeting": "dear name signed sincerely regards attn".split(),
    "given_name": """alice anna carlos david elizabeth emma hans james jane jean john josé juan laura linda maria marie
        mary michael paul peter pierre robert sarah susan thomas william""".split(),
    "street": "street st avenue ave road rd lane boulevard blvd drive".split(),
    "phone": "phone tel telephone mobile fax call".split(),
    "account": "account iban ssn passport card".split(),
    "secret": "token password passwd secret api_key apikey bearer".split(),
}

_CUE_CLASSES = ["", *CUES]
_CUE_WORDS = {
    word: class_id for class_id, name in enumerate(CUES, 1) for word in CUES[name]
}

# Padding tokens inserted between texts so that context windows never cross into another text.
_BOUNDARY_PADDING = " " + "\0 " * CONTEXT_WORDS

# Code points above the Basic Multilingual Plane are clipped to its last code point, which is not a letter.
_UNICODE_PLANE_SIZE = 0x10000

_MAX_EXACT_SHAPE_LENGTH = 20
_MAX_SHORT_SHAPE_LENGTH = 7

# Mixed alphanumeric words of at least this length share the same short shape.
_MIN_CODE_LENGTH = 12


class WordType(NamedTuple):
    shape: str
    cue: str

    @property
    def core(self) -> slice:
        """The word's span without surrounding punctuation. Keeps an opening parenthesis before a digit, as in an area code."""
        match = re.search(r"\(?0|[Aa]", self.shape)
        return (
            slice(match.start(), max(map(self.shape.rfind, "Aa0")) + 1)
            if match
            else slice(0, len(self.shape))
        )

    def features(self) -> list[str]:
        span = self.core
        prefix = self.shape[: span.start][-1:]
        core = self.shape[span]
        suffix = self.shape[span.stop :][:1]
        short_shape = re.sub(r"(.)\1++", r"\1", core)[:_MAX_SHORT_SHAPE_LENGTH]
        if (
            len(core) >= _MIN_CODE_LENGTH
            and "0" in core
            and core.lower().count("a") > 2
        ):
            short_shape = "code"
        # Cue words share no features with other words, so "Dr." does not affect the weight of an ordinary trailing period.
        features = [
            f"{self.cue} as {short_shape}",
            f"{self.cue} before {prefix}",
            f"{self.cue} after {suffix}",
        ]
        if self.cue:
            features.append(self.cue)
        if num_digits := core.count("0"):
            charset = "".join(sorted(set(core)))
            features += [
                f"{short_shape} with {min(num_digits, 20)} digits",
                f"of {charset}, length {min(len(core) // 4, 8)}",
            ]
        if len(core) == 1 or (
            num_digits and len(core) <= _MAX_EXACT_SHAPE_LENGTH and "a" not in core
        ):
            features.append(f"shape {core}")
        return features


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Offsets count code points in the padded, concatenated text."""

    start: np.ndarray
    type_no: np.ndarray
    is_edge: np.ndarray
    types: list[WordType]
    text_start: np.ndarray


class WordTokenizer:
    """Splits texts on whitespace and assigns each word a ``WordType``."""

    def __init__(self) -> None:
        characters = list(map(chr, range(_UNICODE_PLANE_SIZE)))
        self._shapes = np.frombuffer(
            "".join(map(_get_char_shape, characters)).encode("ascii"), np.uint8
        )

    def read(self, texts: list[str]) -> WordBatch:
        padded_text = _BOUNDARY_PADDING.join(["", *texts, ""])
        char_shapes = self._shapes.take(
            np.frombuffer(padded_text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        word_starts, word_shapes = _split_words(char_shapes)
        encoded_shapes = word_shapes.dictionary_encode()
        type_codes = encoded_shapes.indices.to_numpy().astype(np.int64) * len(
            _CUE_CLASSES
        ) + _classify_cues(padded_text)
        encoded_types = pa.array(type_codes).dictionary_encode()
        shape_names = encoded_shapes.dictionary.to_pylist()
        id_pairs = (
            divmod(code, len(_CUE_CLASSES))
            for code in encoded_types.dictionary.to_pylist()
        )
        types = [
            WordType(shape_names[shape_id], _CUE_CLASSES[cue_id])
            for shape_id, cue_id in id_pairs
        ]
        pad_starts = np.cumsum(
            [0, *(len(_BOUNDARY_PADDING) + len(text) for text in texts)]
        )
        is_padding = np.zeros(len(word_starts), bool)
        is_padding[
            np.searchsorted(word_starts, pad_starts)[:, None] + np.arange(CONTEXT_WORDS)
        ] = True
        return WordBatch(
            word_starts,
            encoded_types.indices.to_numpy(),
            is_padding,
            types,
            pad_starts[:-1] + len(_BOUNDARY_PADDING),
        )


def _get_char_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isdigit():
        return "0"
    return character if character.isascii() else "~"


def _split_words(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split UTF-8 bytes into start offsets and words. The input must begin and end with whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    offsets = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return offsets[::2], segments.take(np.arange(0, len(segments), 2))


def _classify_cues(padded_text: str) -> np.ndarray:
    """Return each word's cue class id, or 0 for none. Consecutive repeats of a cue word are ignored as noise."""
    _, words = _split_words(np.frombuffer(padded_text.encode().lower(), np.uint8))
    cue_indices = (
        pc.index_in(
            pc.ascii_trim(words, string.punctuation), pa.array(list(_CUE_WORDS))
        )
        .fill_null(-1)
        .to_numpy()
    )
    is_repeated = (cue_indices == np.roll(cue_indices, 1)) | (
        cue_indices == np.roll(cue_indices, -1)
    )
    return np.array([*_CUE_WORDS.values(), 0])[np.where(is_repeated, -1, cue_indices)]
