"""Language-independent, document-level features for a text quality model."""

import math
import string
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.stop_words import STOP_WORDS
from tillstream.llm.text import null_to_empty

_BYTE_CLASSES = {
    "letters": [*string.ascii_lowercase.encode(), *range(0x80, 0x100)],
    "capitals": list(string.ascii_uppercase.encode()),
    "digits": list(string.digits.encode()),
    "line_feeds": list(b"\n"),
    "stops_and_commas": list(b".,;:"),
    "exclamations": list(b"!?"),
    "symbols": list(b"#*$%&|<>{}[]=_~^\\"),
}
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)

_RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "stop_words",
    "top_word",
    "repeated_words",
    "stutter",
    "repeated_pairs",
    "repeated_lines",
)

# Include the square root of each ratio so that a linear model can better distinguish small values from large ones.
FEATURES = (
    "is_empty",
    "log_words",
    "brevity",
    "log_word_length",
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
)


def feature_vector(text: Column | str) -> Column:
    """Return the text's features as an array of doubles in ``FEATURES`` order. Null text is treated as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(value.as_py()) for value in texts],
            pa.list_(pa.float64()),
        )

    return features(null_to_empty(text).cast("binary"))


def extract_text_features(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return [1.0, 0.0, 1.0, *[0.0] * (len(FEATURES) - 3)]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = Counter(words)
    word_stats = (
        sum(word_counts[word] for word in word_counts.keys() & _STOP_WORDS),
        max(word_counts.values()) - 1,
        len(words) - len(word_counts),
        sum(map(eq, words, words[1:])),
        len(words) - 1 - len(set(pairwise(words))),
    )
    ratios = [
        *(
            byte_counts[byte_values].sum() / len(text)
            for byte_values in _BYTE_CLASSES.values()
        ),
        *(count / len(words) for count in word_stats),
        1 - len(set(lines)) / len(lines),
    ]
    length_features = [
        math.log(len(words)),
        1 / math.sqrt(len(words)),
        math.log(len(text) / len(words)),
    ]
    return [0.0, *length_features, *ratios, *map(math.sqrt, ratios)]
