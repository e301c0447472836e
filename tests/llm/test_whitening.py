import numpy as np
import pytest
from matchform.llm.spectral import leading_eigenpairs, polar_factor
from matchform.llm.whitening import (
    extend_whitening,
    fit_whitening,
    identity_error,
    with_whitened,
)
from matchform.llm.whitening_store import load_whitening, save_whitening
from matchform.runtime import create_small_df
from tests.llm.support import with_colliding_columns
from tests.support import collect_tuples

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "graded": np.logspace(-12, 3, 40),
    "tied": np.repeat([1.0, 2.0, 3.0], 7),
    "nearly tied": 1 + 1e-13 * np.arange(20),
    "one outlier": np.array([1.0] * 30 + [1e6]),
    "low rank": np.array([0.0] * 20 + [1, 2, 3]),
    "all equal": np.ones(9),
    "zero": np.zeros(4),
    "single": np.array([5.0]),
    "huge": np.array([1e250, 2e250, 3e250]),
}


def make_symmetric_matrix(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    ).repartition(3)


def assert_top_eigenpairs(matrix, k):
    values, vectors = leading_eigenpairs(matrix, k)
    expected = np.linalg.eigvalsh(matrix)[::-1][:k]
    tolerance = {"rtol": 0, "atol": 1e-12 * np.abs(matrix).max()}
    assert np.allclose(values, expected, **tolerance) and np.allclose(
        matrix @ vectors, vectors * values, **tolerance
    )
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), rtol=0, atol=1e-13)


def test_polar_factor_maps_eigenvalues_to_their_signs():
    values = np.array([-3, -1e-6, 1e-5, 2, 50])
    assert np.allclose(
        polar_factor(make_symmetric_matrix(values)),
        make_symmetric_matrix(np.sign(values)),
        rtol=0,
        atol=1e-7,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_match_lapack(name):
    for seed in range(5):
        for k in (1, 16, 100):
            assert_top_eigenpairs(make_symmetric_matrix(SPECTRA[name], seed), k)


def test_eigensolver_handles_shift_equal_to_eigenvalue():
    assert_top_eigenpairs(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3)
    rng = np.random.default_rng(1)
    for _ in range(300):
        matrix = rng.integers(-1, 2, rng.integers(1, 7, 2)).astype(float)
        assert_top_eigenpairs(matrix.T @ matrix, 6)


def test_whitening_matches_numpy_with_large_offset_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    distinct = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 1e7
    vectors = np.vstack([distinct, [distinct[0]] * 150])
    df = make_embeddings(spark, vectors.tolist())
    model = fit_whitening(df, components=5)

    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((vectors - distinct.mean(axis=0)) @ axes / np.sqrt(values))[:, :-6:-1]
    actual = np.array(
        [
            vector
            for _, vector in collect_tuples(
                with_whitened(df, model), "vec_id", "whitened"
            )
        ]
    )
    assert np.allclose(
        actual * np.sign(actual[0] * expected[0]), expected, rtol=0, atol=1e-7
    )
    assert model.moments.n == 300 and np.allclose(
        model.explained, values[:-6:-1] / values.sum(), rtol=1e-10
    )
    assert identity_error(model) < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], [[0.1, 0.2]], [[0.1, 0.2], [0.7, 1e-9], [1 / 3, 5.0]]]
)
def test_model_save_load_roundtrip_is_exact(spark, out, vectors):
    def get_model_state(model):
        arrays = (
            model.moments.sums,
            model.moments.covariance,
            model.axes,
            model.variances,
        )
        return model.moments.n, [(array.shape, array.tolist()) for array in arrays]

    model = fit_whitening(make_embeddings(spark, vectors))
    save_whitening(spark, model, out)
    assert get_model_state(load_whitening(spark, out)) == get_model_state(model)


def test_incremental_fit_matches_full_fit_with_large_offset(spark):
    rng = np.random.default_rng(3)
    vectors = (
        np.floor(50 * rng.standard_normal((120, 5)) @ rng.standard_normal((5, 5))) + 1e9
    )
    vectors[80:, 0] += 300
    edge_cases = [
        None,
        [],
        [float("inf")] * 5,
        *[[float(i)] for i in range(99)],
        *[vectors[80].tolist()] * 9,
    ]

    initial = extend_whitening(
        fit_whitening(make_embeddings(spark, [])),
        make_embeddings(spark, vectors[:80].tolist()),
    )
    extended = extend_whitening(
        initial,
        with_colliding_columns(
            make_embeddings(spark, vectors[80:].tolist() + edge_cases)
        ),
        components=3,
    )
    variances, axes = np.linalg.eigh(np.cov((vectors - 1e9).T, bias=True))
    assert (
        extended.moments.n == 120
        and extended.moments.sums.tolist() == vectors.sum(axis=0).tolist()
    )
    assert np.allclose(extended.variances, variances[:1:-1], rtol=1e-12, atol=0)
    assert np.allclose(
        np.abs(extended.axes.T @ axes[:, :1:-1]), np.eye(3), rtol=0, atol=1e-12
    )
    assert (
        extend_whitening(
            extended, make_embeddings(spark, []), components=3
        ).axes.tolist()
        == extended.axes.tolist()
    )


def test_fit_raises_when_covariance_exceeds_memory_limit(spark):
    with pytest.raises(MemoryError, match="3 dimensions"):
        fit_whitening(make_embeddings(spark, [[1.0, 2.0, 3.0]]), matrix_bytes=71)
