"""Vectorized text processing over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetlens.columns import Columns, to_ddl
from fleetlens.llm.corpus import temp_column_name, sanitized_text
from fleetlens.session import ship_package

# Intermediate arrays are a small multiple of the slice size, so this bounds memory per task.
SLICE_BYTES = 2 << 20


def with_arrow_columns(
    docs: DataFrame,
    columns: Columns,
    compute: Callable[..., Mapping[str, Sequence]],
    inputs: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``columns`` by applying ``compute`` to each slice of rows in an Arrow UDF.

    ``compute`` takes one Arrow array per input and returns values keyed by column name. The first
    input determines the slice size, and ``inputs`` defaults to the full text. No shuffle is needed,
    and other columns stay in the JVM.
    """
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_bytes):
                values = compute(*batch[row_slice].flatten())
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Spark would inline a deterministic UDF into downstream filters and evaluate it twice.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    input_cols = (
        col.alias(f"input{i}") for i, col in enumerate(inputs or [sanitized_text()])
    )
    result_col = temp_column_name()
    return (
        docs.withColumn(result_col, compute_udf(struct(*input_cols)))
        .withColumns({name: F.col(result_col)[name] for name in columns})
        .drop(result_col)
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``slice_bytes``; an oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        max_stop = np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte ``offsets``."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in their original order.

    ``codes`` holds each word's index in ``vocabulary``, and ``owners`` the index of its text. Words
    are delimited by ASCII whitespace. Word-level features are computed once per vocabulary entry
    and then summed per text by ``total``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        text_idx = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum word values for each text, given one value per vocabulary entry."""
        return np.bincount(
            self.owners, np.asarray(vocab_values)[self.codes], len(self.counts)
        )

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask or index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))
