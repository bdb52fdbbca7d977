"""Test spectrum slicing and whitening against a dense eigensolver."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.llm import queries
from fleetlens.llm.spectrum import Spectrum
from fleetlens.llm.whitening import (
    fit_whitening,
    compute_whitening_error,
    load_whitening,
    save_whitening,
    with_whitened_embeddings,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.plans import get_plan_text

SPECTRA = {
    "spread": np.linspace(1, 50, 24),
    "indefinite": np.linspace(-3, 3, 13),
    "graded": 10.0 ** -np.arange(12),
    "repeated": np.repeat([5.0, 2.0, 0.0], 6),
    "crowded": 1 + np.arange(16) * 1e-13,
    "within rounding": 1 + np.arange(40) * 3e-15,
    "at the edge of rounding": 1 + np.arange(22) * 3e-14,
    "huge": np.linspace(1, 2, 5) * 1e200,
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray, seed: int) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings_df(spark, vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    list_type = pa.list_(pa.float64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": pa.array(vectors, list_type)})
    )


def reference_whitening(vectors: np.ndarray, components: int) -> np.ndarray:
    centered = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(vectors))
    return (centered @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1][:, :components]


def assert_equal_up_to_sign(df, expected: np.ndarray) -> None:
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(df, "vec_id", "whitened")
            if vector is not None
        ]
    )
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_orthonormal_and_sorted(name):
    expected = np.sort(SPECTRA[name])[::-1]
    for matrix in (
        np.diag(expected),
        *(make_matrix_with_spectrum(expected, seed) for seed in range(10)),
    ):
        values, vectors = Spectrum(matrix).leading(len(matrix))
        np.testing.assert_allclose(values, expected, rtol=0, atol=1e-12 * expected[0])
        np.testing.assert_allclose(
            matrix @ vectors, vectors * values, atol=1e-12 * expected[0]
        )
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)


def test_inertia_counts_eigenvalues_above_shift_even_with_zero_pivot():
    spectrum = Spectrum(make_matrix_with_spectrum(np.arange(10.0), 0))
    assert [spectrum.count_above(n - 0.5) for n in range(11)] == list(range(10, -1, -1))
    assert Spectrum(np.array([[0.0, 1.0], [1.0, 0.0]])).count_above(0) == 1
    assert Spectrum(np.zeros((3, 3))).count_above(0) == 0


def test_isolated_eigenvalues_converge_in_few_solves(monkeypatch):
    original_solve, calls = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    Spectrum(make_matrix_with_spectrum(np.linspace(40, 90, 64), 1)).leading(32)
    assert len(calls) <= 6 * 32


def test_whitening_matches_dense_solver_with_large_mean_offset(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))
    vectors = np.vstack([vectors, np.tile(vectors[0], (150, 1))]) + 1e7
    df = make_embeddings_df(spark, vectors.tolist()).repartition(5)
    model = fit_whitening(df, components=8)
    assert model.count == 450 and 0.9 < model.explained.sum() < 1
    assert_equal_up_to_sign(
        with_whitened_embeddings(df, model), reference_whitening(vectors, 8)
    )
    assert compute_whitening_error(df, model) < 1e-9
    scaled_df = make_embeddings_df(spark, (2 * vectors - model.mean).tolist())
    assert compute_whitening_error(scaled_df, model) == pytest.approx(3)


def test_invalid_vectors_yield_null_and_are_excluded_from_fit(spark):
    valid = [[1.0, 2.0], [3.0, -1.0], [0.0, 0.5], [3.0, -1.0]]
    invalid = [
        None,
        [],
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, np.inf],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = add_conflicting_columns(make_embeddings_df(spark, invalid + valid)).selectExpr(
        "*", "1 whitened", "2 pos"
    )
    result = with_whitened_embeddings(df, fit_whitening(df))
    assert collect_sorted_rows(result.filter("whitened IS NULL"), "vec_id") == [
        (n,) for n in range(len(invalid))
    ]
    assert_equal_up_to_sign(result, reference_whitening(np.array(valid), 2))
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.1 * n, 0.3 * n, 5.0] for n in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "null", "one point", "a line", "equal variances"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    lengths_df = with_whitened_embeddings(df, model).selectExpr("array_size(whitened)")
    assert collect_sorted_rows(lengths_df) == [
        (components if vector else None,) for vector in vectors
    ]
    assert (
        len(model.explained) == components and compute_whitening_error(df, model) < 1e-9
    )


def test_job_whitens_generated_embeddings_without_shuffle(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    result = queries.whitened_embeddings(spark, corpus)
    assert_equal_up_to_sign(
        result, reference_whitening(np.array(table[1].to_pylist()), 32)
    )
    assert "Exchange" not in get_plan_text(result)


@pytest.mark.parametrize("count", [0, 1, 40])
def test_reloaded_model_matches_original_on_unseen_vectors(spark, tmp_path, count):
    vectors = np.random.default_rng(5).normal(1e6, 3, (50, 6)).tolist()
    model = fit_whitening(make_embeddings_df(spark, vectors[:count]), components=4)
    save_whitening(spark, model, str(tmp_path / "model"))
    loaded = load_whitening(spark, str(tmp_path / "model"))
    unseen_df = make_embeddings_df(spark, vectors[40:])
    assert (loaded.count, loaded.explained.tolist()) == (
        count,
        model.explained.tolist(),
    )
    assert collect_sorted_rows(
        with_whitened_embeddings(unseen_df, loaded)
    ) == collect_sorted_rows(with_whitened_embeddings(unseen_df, model))
