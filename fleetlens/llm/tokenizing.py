"""Tokenize texts, using a cache to encode each distinct word once per worker.

A ``token_ids`` column is binary and holds the ids as little-endian unsigned 32-bit integers. Spark
can slice, hash and store this far more cheaply than an array, and ``numpy.frombuffer`` can read it.
"""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from fleetlens.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    with_arrow_columns,
)

ID = np.dtype("<u4")

# Large slices tokenize more efficiently because they contain more repeated words.
SLICE_BYTES = 8 << 20
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 20_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Split before whitespace that follows a visible character, and punctuation that follows a letter.
SPACES = b" \n"
PUNCTUATION = b".,;:!?"

# Covers every kind of word boundary. Used to check that a tokenizer respects them.
PROBE_TEXT = "One of the 12 cafés,  it's\n\n said: \tto be.\nIn 1\nYork; no, a.b? Yes! "

Encoder = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file (a few megabytes), since executors may not have it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(token_ids: Column | str = "token_ids") -> Column:
    """Return the number of tokens in each value of a token id column."""
    return (octet_length(token_ids) / ID.itemsize).cast("long")


def split_token_ids(ids: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Split a flat id array into ``token_ids`` values of the given lengths."""
    return build_binary_array(
        np.ascontiguousarray(ids, ID), lengths_to_offsets(lengths) * ID.itemsize
    )


def concat_binary_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive ``bounds``."""
    data, offsets = get_bytes_and_offsets(values)
    return build_binary_array(data, offsets[bounds])


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    Each word includes its leading whitespace or punctuation. If the tokenizer never merges across
    these boundaries, the ids match those of the whole text exactly. When the cache is full, the
    newer half is evicted, because the older half holds the common words.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, bounds = pretokenize(texts)
        words = pieces.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        # Workers are long-lived, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()
        return concat_binary_runs(ids, bounds)

    def _look_up(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Hashing the slice and scanning the cache is cheaper than the reverse.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_words(
                misses[start : start + WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            for start in range(0, len(misses), WORDS_PER_CALL)
        ]
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        return self._ids.take(cache_indices)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat binary array, and each text's offsets into it."""
    data, text_starts = get_bytes_and_offsets(texts)
    candidates = (
        np.flatnonzero(_byte_membership_mask(data[2:], SPACES + PUNCTUATION)) + 2
    )
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    follows_visible = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_byte_membership_mask(prev2_byte, WIDE_SPACE_BYTES)
    )
    can_split = np.where(
        _byte_membership_mask(data[candidates], SPACES),
        follows_visible,
        _byte_membership_mask(prev_byte, ascii_letters.encode()),
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[candidates[can_split]] = is_word_start[text_starts] = True
    word_offsets = np.flatnonzero(is_word_start)
    return build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_starts
    )


def is_unsplittable(token: str) -> bool:
    """Return whether ``pretokenize`` never splits inside the token or before its leading space."""
    return len(pretokenize(pa.array([f"--{token}"]))[0]) == 1


def _byte_membership_mask(data: np.ndarray, members: Sequence[int]) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    text_indices = np.array(encoding.word_ids, np.int64)
    return split_token_ids(
        np.array(encoding.ids, ID), np.bincount(text_indices, minlength=len(texts))
    )


@lru_cache(maxsize=1)
def _build_library_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_batch, tokenizer)
    cached_encoder = CachedWordEncoder(encode)
    if _supports_word_splitting(tokenizer) and cached_encoder(
        pa.array([PROBE_TEXT])
    ) == encode([PROBE_TEXT]):
        return cached_encoder
    return lambda texts: pa.concat_arrays(
        [encode([text]) for text in texts.to_pylist()]
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    def split(texts: list[str]) -> list[str]:
        parts = map(tokenizer.pre_tokenizer.pre_tokenize_str, texts)
        return [piece for part in parts for piece, _ in part]

    words = pretokenize(pa.array([PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and split([PROBE_TEXT]) == split(words)
        and all(
            is_unsplittable(t.content) and not (t.rstrip or t.single_word)
            for t in added_tokens
        )
    )


def encode_documents(definition: str, texts: pa.Array, end_id: int) -> pa.Array:
    """Encode each text with the ``tokenizers`` library and append ``end_id``.

    ``definition`` is the tokenizer's JSON. No special tokens are added, and nothing is truncated.
    Falls back to encoding whole texts if the tokenizer can merge across word boundaries.
    """
    end_bytes = np.array(end_id, ID).tobytes()
    return pc.binary_join_element_wise(
        _build_library_encoder(definition)(texts), end_bytes, b""
    )


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Add ``token_ids`` using ``encode_documents``. An empty text encodes to just ``end_id``."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> dict:
        return {"token_ids": encode_documents(tokenizer_bc.value, texts, end_id)}

    return with_arrow_columns(
        docs, {"token_ids": "binary"}, encode, slice_bytes=SLICE_BYTES
    )
