"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlens.llm.batches import lengths_to_offsets, iter_slices, with_arrow_columns
from fleetlens.llm.corpus import temp_column_name, sanitized_text
from fleetlens.session import ship_package

UNDETERMINED = "und"
LONGEST_GRAM = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# Together with BUCKETS, bounds the counts collected to the driver and the broadcast matrix (128 MB).
MAX_LANGUAGES = 256

# Naive Bayes is overconfident on long texts, even those split evenly between two languages.
# Capping the effective length at this many characters keeps the score a useful confidence measure.
EVIDENCE_CHARS = 40

WINDOW_CHARS = 1 << 16
BORDER, BLANK = 0, 0x20
MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a row of n-gram log-probabilities per language, in alphabetical order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        chars, offsets = _to_code_points(texts)
        log_likelihood = np.zeros((len(self.languages), len(texts)))
        # Each window is a sparse text-by-bucket matrix, with ``indptr`` as its row pointers.
        for start, buckets in _iter_ngram_windows(chars):
            first, last = (
                np.searchsorted(offsets, [start, start + buckets.shape[1] - 1], "right")
                - 1
            )
            indptr = np.maximum(offsets[first : last + 1] - start, 0)
            for total, log_probs in zip(log_likelihood, self.log_probabilities):
                per_char = log_probs.take(buckets).sum(axis=0)
                total[first : last + 1] += np.add.reduceat(
                    per_char, indptr, dtype=np.float64
                )
        weight = np.minimum(1, EVIDENCE_CHARS / np.diff(offsets)) / LONGEST_GRAM
        log_posterior = (log_likelihood + self.log_priors[:, None]) * weight
        scores = 1 / np.exp(log_posterior - log_posterior.max(axis=0)).sum(axis=0)
        predicted = np.array(self.languages, object)[log_posterior.argmax(axis=0)]
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return np.where(has_letters, predicted, UNDETERMINED), np.where(
            has_letters, scores, 0.0
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the smoothed n-gram counts of all documents with a ``lang`` label.

    Counts are pre-aggregated in each task, so a dominant language does not become a hot key.
    Null and empty texts are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    ship_package(docs.sparkSession)
    labelled_docs = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter(col("lang").isNotNull() & (col("text") != ""))
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))
    lang_index = {language: index for index, language in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            for language in chunk["lang"].unique():
                chars, _ = _to_code_points(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                for _, buckets in _iter_ngram_windows(chars):
                    totals[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=BUCKETS
                    )
        for language, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": lang_index[language] * BUCKETS + nonzero, "n": total[nonzero]}
            )

    cells = (
        labelled_docs.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), BUCKETS), smoothing)
    counts.ravel()[cells[0].to_numpy()] += cells[1].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.array([doc_counts[language] for language in languages]) / max(
        1, sum(doc_counts.values())
    )
    return LanguageModel(languages, np.log(priors), np.log(counts, dtype=np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    columns = {"lang_pred": "string", "score": "double"}

    def predict(texts: pa.Array) -> dict:
        return dict(zip(columns, broadcast_model.value.predict(texts)))

    return with_arrow_columns(docs, columns, predict)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Texts without letters are dropped. A model with no languages cannot classify the remaining
    texts, so they are all kept unless ``languages`` is given. Columns are unchanged.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    allowed_languages = list(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    mask_col = temp_column_name()

    def compute_mask(texts: pa.Array) -> dict:
        predicted, scores = broadcast_model.value.predict(texts)
        return {mask_col: np.isin(predicted, allowed_languages) & (scores >= min_score)}

    return (
        with_arrow_columns(docs, {mask_col: "boolean"}, compute_mask)
        .filter(col(mask_col))
        .drop(mask_col)
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts, and the texts' offsets.

    Each text is padded with a space at both ends and prefixed with a ``BORDER`` sentinel. Runs of
    non-letter ASCII characters are collapsed to a single space.
    """
    padded = [f"  {text} " for text in pc.utf8_lower(texts).to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_separator = (chars < 0x80) & ((chars < ord("a")) | (chars > ord("z")))
    chars = np.where(is_separator, np.uint32(BLANK), chars)
    boundaries = lengths_to_offsets(list(map(len, padded)))[:-1]
    chars[boundaries], is_separator[boundaries] = BORDER, False
    chars = chars[~(is_separator & np.roll(is_separator, 1))]
    return chars, np.append(np.flatnonzero(chars == BORDER), len(chars))


def _iter_ngram_windows(chars: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's start offset and the buckets of the n-grams ending at each character.

    Hashes reset at text boundaries, so n-grams never depend on adjacent texts in the batch.
    """
    for start in range(0, len(chars), WINDOW_CHARS):
        overlap = min(start, LONGEST_GRAM - 1)
        window = chars[start - overlap : start + WINDOW_CHARS]
        boundaries = np.flatnonzero(window == BORDER)
        hashes = np.zeros((LONGEST_GRAM, len(window)), np.uint32)
        hashes[0] = window * MULTIPLIER
        for shorter, longer in zip(hashes, hashes[1:]):
            longer[1:] = (shorter[:-1] + window[1:]) * MULTIPLIER
            longer[boundaries] = 0
        yield start, (hashes[:, overlap:] >> (32 - BUCKET_BITS)).astype(np.intp)
