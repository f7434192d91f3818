"""Surface-level text features for any language with whitespace-delimited words."""

import math
import operator
import string

import numpy as np
import pyarrow as pa

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "separator": b"|/\\<>",
    "symbol": b"#*$%&@^~=+_{}[]",
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    int,
)

FEATURES = (
    "log_words",
    "mean_word_length",
    "distinct_word_share",
    "doubled_word_share",
    "log_words_per_line",
    "distinct_line_share",
    "finished_line_share",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def _extract_text_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        math.log(len(words)),
        len(text) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        math.log(len(words) / len(lines)),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)).tolist(),
    ]


def measure(texts: pa.Array) -> pa.Array:
    """Compute :data:`FEATURES` for each UTF-8 encoded text. Texts with no words get all zeros."""
    return pa.array(
        [_extract_text_features(text.as_py()) for text in texts], pa.list_(pa.float64())
    )
