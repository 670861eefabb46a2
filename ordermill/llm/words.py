"""ASCII whitespace tokenization shared by all operators in this package."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Space, plus the five control characters from tab to carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


class HashedWords(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: np.ndarray  # 64-bit hash of each distinct word
    codes: np.ndarray  # index into ``distinct`` for each word
    per_text: np.ndarray  # word count of each text


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), "")


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase (ASCII only) and tokenize texts, then hash the words. Null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return HashedWords(
        distinct=np.fromiter(
            map(xxh3_64_intdigest, utf8_values(words.dictionary)), np.uint64
        ),
        codes=words.indices.to_numpy(),
        per_text=np.bincount(text_indices, minlength=len(texts)),
    )


def utf8_values(texts: pa.Array) -> np.ndarray:
    """Return each text as UTF-8 ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
