"""Language-agnostic surface features that distinguish prose from spam, menus and noise.

Each feature is a ratio or a mean and does not drift with text length, so a model trained only on
short documents generalises to long ones.
"""

import math
import operator
import string
from itertools import batched

import numpy as np

# ASCII character classes, each measured as a fraction of the text.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
SENTENCE_ENDS = (b".", b"?", b"!", b'"')
SHORT_WORD_BYTES = 3
# Passage length in words. A word counts as reused if it occurred earlier in the same passage.
PASSAGE_WORDS = 64
RATIO_FEATURES = (
    *CHARACTER_CLASSES,
    "short_words",
    "reused_words",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
    "one_word",
)
# Include each ratio's square root so that a linear model can distinguish small values from zero.
FEATURES = (
    "log_word_length",
    *RATIO_FEATURES,
    *(f"root_of_{name}" for name in RATIO_FEATURES),
)

_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in CHARACTER_CLASSES.values()
    ],
    int,
)


def measure(text: bytes) -> list[float] | None:
    """Compute the ``FEATURES`` of a full UTF-8 text, or return ``None`` if it has no words."""
    words = text.split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *(class_counts / len(text)).tolist(),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        1
        - sum(len(set(passage)) for passage in batched(words, PASSAGE_WORDS))
        / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith(SENTENCE_ENDS) for line in lines) / len(lines),
        1 / len(words),
    ]
    return [math.log(lengths.sum() / len(words)), *ratios, *map(math.sqrt, ratios)]
