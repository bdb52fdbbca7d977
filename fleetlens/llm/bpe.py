"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

Each word's tree has one leaf per position, storing ``rank * width + position`` for the symbol pair
that starts there. Internal nodes store the minimum of their children, so the root identifies the
leftmost pair with the lowest rank. A merge updates three leaves in O(log n) each, so even a
megabyte without whitespace is cheap to encode. Trees for short words are vectorized in batches.
"""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from fleetlens.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    with_arrow_columns,
)
from fleetlens.llm.tokenizing import (
    ID,
    SLICE_BYTES,
    CachedWordEncoder,
    split_token_ids,
    concat_binary_runs,
    broadcast_tokenizer,
    is_unsplittable,
)

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Exclusive upper bound of the Latin blocks, which are stable across Unicode versions.
END_OF_LATIN = "\u0250"

# Bytes that map to themselves in a byte-level vocabulary; the rest map sequentially from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Longer words are too rare to benefit from vectorization and are merged one at a time.
MAX_FOREST_WIDTH = 64


def with_bpe_ids(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` by encoding each text with the byte-level BPE in a tokenizer JSON file.

    Output matches the tokenizers library with ``add_special_tokens=False``; special tokens that
    appear literally in the text still get their ids. Null and empty texts produce no ids. Rows are
    encoded independently, without a shuffle. Raises ``ValueError`` for other tokenizer types.

    ``round_trip`` also adds ``decoded``, like ``with_decoded_text``, but avoids a second worker per
    task.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _check_supported(json.loads(definition.value))

    def encode(texts: pa.Array) -> dict:
        codec = _load_codec(definition.value)
        token_ids = codec.encode(texts)
        return {
            "token_ids": token_ids,
            "decoded": codec.decode(token_ids) if round_trip else None,
        }

    columns = {"token_ids": "binary"} | ({"decoded": "string"} if round_trip else {})
    return with_arrow_columns(docs, columns, encode, slice_bytes=SLICE_BYTES)


def with_decoded_text(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    definition = broadcast_tokenizer(rows.sparkSession, tokenizer_path)
    _check_supported(json.loads(definition.value))

    def decode(token_ids: pa.Array) -> dict:
        return {"decoded": _load_codec(definition.value).decode(token_ids)}

    token_ids = coalesce("token_ids", lit(b""))
    return with_arrow_columns(rows, {"decoded": "string"}, decode, [token_ids])


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token.get(flag) for token in spec["added_tokens"] for flag in flags)
        or not all(is_unsplittable(token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class ByteCodec:
    """Byte-level BPE encoder and decoder that holds one tokenizer's lookup tables on a worker."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        nonprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + n): byte for n, byte in enumerate(nonprintable_bytes)
        }
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        # The first id past the vocabulary is a padding sentinel: it has no bytes and never merges.
        self._gap = max(id_to_bytes) + 1
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._gap + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = pd.Index([self._pair(vocab[a], vocab[b]) for a, b in merges], np.int64)
        dedup_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[dedup_mask]
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)[dedup_mask]
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs)}
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids."""
        return self._memo(texts)

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each sequence of token ids to text."""
        data, offsets = get_bytes_and_offsets(token_ids)
        token_bytes = self._spelling.take(np.minimum(data.view(ID), self._gap))
        texts = concat_binary_runs(token_bytes, offsets // ID.itemsize)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _pair(self, left, right):
        return left * (self._gap + 1) + right

    def _pieces(self, word: str) -> list[str]:
        if word.isascii() or max(word) < END_OF_LATIN:
            return PRETOKENIZE_PATTERN.findall(word)
        # Other letter and digit classes vary by Unicode version, so use the tokenizers library.
        return [
            word[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(word)
        ]

    def _split(self, word: str) -> list[str]:
        parts = self._added_pattern.split(word)
        piece_lists = (
            [part] if part in self._added else self._pieces(part) for part in parts
        )
        return list(chain.from_iterable(piece_lists))

    def _encode_words(self, words: list[str]) -> pa.Array:
        has_added_tokens = self._added_pattern.search("".join(words))
        piece_lists = list(
            map(self._split if has_added_tokens else self._pieces, words)
        )
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return concat_binary_runs(ids, lengths_to_offsets(list(map(len, piece_lists))))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        row_indices, encoded_chunks = [], []
        for token, token_id in self._added.items():
            if (row := pieces.index(token).as_py()) >= 0:
                widths[row] = 0
                row_indices.append([row])
                encoded_chunks.append(split_token_ids(np.array([token_id]), [1]))
        for row in np.flatnonzero(widths > MAX_FOREST_WIDTH):
            merged = self.merge_word(
                symbols[offsets[row] : offsets[row + 1]], int(widths[row])
            )
            row_indices.append([row])
            encoded_chunks.append(split_token_ids(merged, [len(merged)]))
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_FOREST_WIDTH)]):
            batch_rows = np.flatnonzero(widths == width)
            columns = np.arange(width + 1)
            padded = symbols.take(offsets[batch_rows, None] + columns, mode="clip")
            padded[columns >= lengths[batch_rows, None]] = self._gap
            row_indices.append(batch_rows)
            encoded_chunks.append(self.merge_forest(padded))
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.concatenate(row_indices))
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank; unmergeable pairs get the maximum rank plus one."""
        ranks = self._pairs.get_indexer(self._pair(left, right).ravel())
        return np.where(ranks < 0, len(self._pairs), ranks).reshape(left.shape)

    def _trees(self, padded: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, with the root at 1 and n's children at 2n and 2n+1."""
        width = padded.shape[1] - 1
        levels = [self._rank(padded[:, :-1], padded[:, 1:]) * width + np.arange(width)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        return np.hstack([levels[-1], *reversed(levels)])

    def merge_forest(self, padded: np.ndarray) -> pa.Array:
        """Apply BPE merges to a batch of words, one per row, padded to a power of two plus one."""
        num_words = len(padded)
        width = padded.shape[1] - 1
        tree = self._trees(padded).ravel()
        symbols = padded.ravel()
        next_pos = np.tile(np.arange(1, width + 2), num_words)
        prev_pos = np.tile(np.arange(-1, width).clip(0), num_words)
        active = np.arange(num_words)
        unmergeable_key = len(self._pairs) * width
        while len(active := active[tree[active * 2 * width + 1] < unmergeable_key]):
            tree_offset = active * 2 * width
            offset = active * (width + 1)
            rank, pos = np.divmod(tree[tree_offset + 1], width)
            right_pos = next_pos[offset + pos]
            successor = next_pos[offset + right_pos]
            symbols[offset + pos], symbols[offset + right_pos] = (
                self._merged[rank],
                self._gap,
            )
            next_pos[offset + pos], prev_pos[offset + successor] = successor, pos
            for leaf in (right_pos, pos, prev_pos[offset + pos]):
                right = symbols[offset + next_pos[offset + leaf]]
                node = width + leaf
                value = self._rank(symbols[offset + leaf], right) * width + leaf
                for _ in range(width.bit_length()):
                    tree[tree_offset + node] = value
                    node, value = node >> 1, np.minimum(
                        value, tree[tree_offset + (node ^ 1)]
                    )
        is_token = symbols != self._gap
        return split_token_ids(
            symbols[is_token], is_token.reshape(num_words, -1).sum(axis=1)
        )

    def merge_word(self, word: np.ndarray, width: int) -> np.ndarray:
        """Apply BPE merges to a word of up to ``width`` symbols; ``width`` is a power of two."""
        padded = np.pad(word, (0, width + 1 - len(word)), constant_values=self._gap)
        tree = self._trees(padded[None])[0].tolist()
        symbols = padded.tolist()
        next_pos = list(range(1, width + 2))
        prev_pos = [0, *range(width)]
        unmergeable_rank = len(self._pairs)
        while tree[1] < unmergeable_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            successor = next_pos[right_pos]
            symbols[pos], symbols[right_pos] = int(self._merged[rank]), self._gap
            next_pos[pos], prev_pos[successor] = successor, pos
            for leaf in (right_pos, pos, prev_pos[pos]):
                pair = self._pair(symbols[leaf], symbols[next_pos[leaf]])
                node = width + leaf
                value = self._ranks.get(pair, unmergeable_rank) * width + leaf
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        merged = np.array(symbols)
        return merged[merged != self._gap]


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> ByteCodec:
    return ByteCodec(json.loads(definition))
