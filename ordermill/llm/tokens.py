"""Pack token ids into bytes, and encode texts with the ``tokenizers`` library."""

import os
import re
import struct
import weakref
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice
from pathlib import Path

from tokenizers import Tokenizer

# Token ids are little-endian uint32 values. Read them with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = "<u4"
ID_BYTES = 4
# These limits cap each worker's cache at about 200 MB.
MAX_CACHED_PIECES = 1_200_000
MAX_CACHED_LENGTH = 32
# Latin letters with optional trailing punctuation, and samples to check how they are tokenized.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")
_PLAIN_SAMPLES = ("tokenizing", "Tokenizing,", "ÉCOLE.!!", "größer;:?", "Ñu#$%&*")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to the binary format used for caching, slicing and storage."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCache[T: (str, bytes)](dict[T, bytes]):
    """A cache from words to packed token ids that encodes each word on first access.

    A full cache evicts its newest entries, since frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[T], Sequence[int]]) -> None:
        self._encode = encode

    def __missing__(self, piece: T) -> bytes:
        ids = pack_ids(self._encode(piece))
        if len(self) >= MAX_CACHED_PIECES:
            # Clear and refill, because deleting entries would make the hash table grow again.
            oldest_keys = list(islice(self, MAX_CACHED_PIECES * 7 // 8))
            oldest_values = list(islice(self.values(), len(oldest_keys)))
            self.clear()
            self.update(zip(oldest_keys, oldest_values))
        if len(piece) <= MAX_CACHED_LENGTH:
            self[piece] = ids
        return ids


class WorkerLocal[T]:
    """A lazy value to broadcast. Each worker builds it once and frees it after the job."""

    def __init__(self, factory: Callable[..., T], *args: object) -> None:
        self._make, self._arguments = factory, args

    @cached_property
    def own(self) -> T:
        """This worker's value, created on first access."""
        return self._make(*self._arguments)


def text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed ids, without adding special tokens.

    A tokenizer that drops whitespace encodes words independently, so results are cached per word.
    If it is also case-insensitive and splits off punctuation, case and punctuation variants of a
    word reuse the cached result. Any other tokenizer encodes the whole text at once.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    probe = b" It's  one,\ttwo\r\n3\x0b4\x0c(five) "
    if encode(probe) != [token for word in probe.split() for token in encode(word)]:
        return lambda text: pack_ids(encode(text))

    def encode_fast(word: bytes) -> Sequence[int]:
        """Encode a word, skipping normalization and pre-tokenization where possible.

        Those steps cost more than the tokenizer's model itself.
        """
        if not (match := _PLAIN_WORD.fullmatch(word.decode(errors="replace"))):
            return encode(word)
        letters = match[1].lower()
        if letters == match[0]:
            return (
                [token.id for token in tokenize(letters)]
                if word.isascii()
                else encode(word)
            )
        return memoryview(
            cache_proxy[letters.encode()] + cache_proxy[match[2].encode()]
        ).cast("I")

    tokenize, cache = tokenizer.model.tokenize, PieceCache(encode_fast)
    # Avoid a reference cycle so that the cache is freed as soon as its job ends.
    cache_proxy = weakref.proxy(cache)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    samples = [word.encode() for word in (*_PLAIN_SAMPLES, *added_tokens)]
    if any(list(encode_fast(word)) != encode(word) for word in samples):
        cache = PieceCache(encode)
    return lambda text: b"".join(map(cache.__getitem__, text.split()))
