"""PCA whitening: centre embeddings and scale their leading components to unit variance.

Fitting takes two scans, one for the mean and one for the outer products of the centred vectors.
Both aggregate within each partition, so only partial sums are shuffled. The data sent to and from
the driver is bounded by the square of the dimension, regardless of the row count.

A vector is *valid* if it is not null or empty, and has no null, NaN or infinite elements.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fleetlens.functions.numbers import is_finite
from fleetlens.llm.batches import lengths_to_offsets
from fleetlens.llm.spectrum import Spectrum
from fleetlens.session import ship_package

DEFAULT_COMPONENTS = 32

# Components below this explained variance ratio are only rounding noise.
MIN_VARIANCE_RATIO = 1e-12

ARRAY_FIELDS = ("mean", "axes", "variances")


@dataclass(frozen=True)
class WhiteningModel:
    """A transform fitted on ``count`` vectors. ``axes`` has a column for each of ``variances``."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.mean) @ (self.axes / np.sqrt(self.variances))


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its elements are finite. Never null."""
    # Spark sorts NaN highest, and array_contains returns null if no match is found among
    # elements that include a null.
    all_finite = is_finite(array_min(vector)) & is_finite(array_max(vector))
    return coalesce(all_finite & ~array_contains(vector, float("inf")), lit(False))


def fit_whitening(
    embeddings: DataFrame,
    components: int = DEFAULT_COMPONENTS,
    input_col: str = "embedding",
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors in ``input_col``, including duplicates.

    Components are the eigenvectors of the population covariance (divisor n), by descending
    variance; ties get an arbitrary orthonormal basis. Zero-variance directions cannot be scaled, so
    low-rank data may yield fewer than ``components``: none for empty input or a single distinct
    vector. If dimensions differ, only the most common is used, with ties going to the larger.
    """
    vector = col(input_col).cast("array<double>")
    vectors_df = embeddings.select(vector.alias("vector")).filter(
        is_valid_vector(col("vector"))
    )
    count, mean = _count_and_mean(vectors_df)
    mean, covariance = _compute_moments(
        vectors_df.filter(F.size("vector") == len(mean)), mean
    )
    spectrum = Spectrum(covariance)
    total_variance = float(np.trace(covariance))
    variances, axes = spectrum.leading(
        min(components, spectrum.count_above(MIN_VARIANCE_RATIO * total_variance))
    )
    return WhiteningModel(count, mean, axes, variances, total_variance)


def with_whitened_embeddings(
    embeddings: DataFrame, model: WhiteningModel, input_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, an array with one element per component. No shuffle is required.

    The result is null if the vector is invalid or its dimension does not match the model's.
    """
    ship_package(embeddings.sparkSession)

    def whiten(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null()
        values = model.apply(_matrix(vectors.drop_null(), len(model.mean)))
        lengths = np.where(
            null_mask.to_numpy(zero_copy_only=False), 0, len(model.variances)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), values.ravel(), mask=null_mask
        )

    vector = col(input_col).cast("array<double>")
    valid_vector = when(
        is_valid_vector(vector) & (F.size(vector) == len(model.mean)), vector
    )
    # Spark would inline a deterministic UDF into downstream filters and evaluate it twice.
    whiten_udf = arrow_udf(whiten, "array<double>").asNondeterministic()
    return embeddings.withColumn("whitened", whiten_udf(valid_vector))


def compute_whitening_error(
    embeddings: DataFrame, model: WhiteningModel, input_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this is only rounding error. On new data it measures drift. Returns 0 if
    there are no components or no valid vectors.
    """
    whitened_df = (
        with_whitened_embeddings(embeddings.select(input_col), model, input_col)
        .select("whitened")
        .dropna()
    )
    _, covariance = _compute_moments(whitened_df, np.zeros(len(model.variances)))
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model to a new directory so later jobs can project vectors into the same space."""
    array_type = pa.list_(pa.float64())
    arrays = {
        name: pa.array([getattr(model, name).ravel()], array_type)
        for name in ARRAY_FIELDS
    }
    table = pa.table(
        {"count": [model.count], "total_variance": [model.total_variance], **arrays}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``. The round trip is bit-exact."""
    (row,) = spark.read.parquet(path).toArrow().to_pylist()
    mean, axes, variances = (np.array(row[name], np.float64) for name in ARRAY_FIELDS)
    axes = axes.reshape(len(mean), len(variances))
    return WhiteningModel(row["count"], mean, axes, variances, row["total_variance"])


def _matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _count_and_mean(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and approximate mean of the vectors with the most common dimension."""
    exploded_df = vectors_df.select(
        F.size("vector").alias("length"), posexplode("vector")
    )
    most_common = (
        exploded_df.groupBy("length", "pos")
        .agg(F.count("*").alias("vectors"), avg("col").alias("mean"))
        .groupBy("length", "vectors")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("mean"))
        .orderBy(desc("vectors"), desc("length"))
        .first()
    )
    return (
        (most_common.vectors, np.array(most_common.mean))
        if most_common
        else (0, np.zeros(0))
    )


def _compute_moments(
    vectors_df: DataFrame, approx_mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of a DataFrame's only column, given an approximate mean.

    Vectors are centred before multiplying, so a large offset does not lose precision. Each is
    augmented with a leading 1, so the same Gram matrix also yields the count and residual mean.
    """
    size = len(approx_mean) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = np.insert(
                _matrix(batch.column(0), len(approx_mean)) - approx_mean, 0, 1.0, axis=1
            )
            gram += centred.T @ centred
        if gram[0, 0]:
            yield pa.record_batch(
                {"place": np.arange(size * size), "product": gram.ravel()}
            )

    ship_package(vectors_df.sparkSession)
    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_gram, "place long, product double"
    )
    totals = partial_sums_df.groupBy("place").sum("product").toArrow().sort_by("place")
    if not totals.num_rows:
        return np.zeros(0), np.zeros((0, 0))
    gram = totals.column(1).to_numpy().reshape(size, size)
    moments = gram / gram[0, 0]
    return approx_mean + moments[0, 1:], moments[1:, 1:] - np.outer(
        moments[0, 1:], moments[0, 1:]
    )
