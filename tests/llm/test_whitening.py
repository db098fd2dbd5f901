import math

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from vectorload.llm.whitening import (
    fit_whitening,
    identity_error,
    solve_triangular,
    whiten,
)

VECTORS = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return create_df(spark, list(enumerate(vectors)), VECTORS).repartition(3)


def generate_centred_vectors(stddevs, n_rows=600):
    """Generate zero-mean vectors with the given standard deviations on random orthogonal axes."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(n_rows, len(stddevs)))
    scores = np.linalg.qr(noise - noise.mean(0))[0] * math.sqrt(n_rows)
    return scores * stddevs @ np.linalg.qr(rng.normal(size=(len(stddevs),) * 2))[0]


def whitened(df, whitening):
    return [row.whitened for row in whiten(df, whitening).sort("vec_id").collect()]


@pytest.mark.parametrize("size", [1, 2, 7])
def test_substitution_solves_triangular_system(size):
    rng = np.random.default_rng(size)
    rhs = rng.normal(size=(5, size))
    upper = np.triu(rng.uniform(1, 2, (size, size)))
    assert solve_triangular(rhs, upper) @ upper == pytest.approx(rhs)


def test_components_match_covariance_eigenvectors_with_large_mean(spark):
    vectors = generate_centred_vectors(np.arange(9.0, 0, -1)) + 1e6
    vectors = np.vstack([vectors, np.tile(vectors[0], (300, 1))])
    df = table(spark, vectors.tolist())
    whitening = fit_whitening(df, n_components=4)

    centred = vectors - vectors.mean(0)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 900)
    )
    assert whitening.explained == pytest.approx(eigvals[:4] / eigvals.sum(), rel=1e-10)
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(0), np.arange(9)])
    expected = centred @ (eigvecs * signs / np.sqrt(eigvals))[:, :4]
    assert np.array(whitened(df, whitening)) == pytest.approx(expected, abs=1e-7)
    assert identity_error(df, whitening) < 1e-12


def test_preserves_small_components_when_covariance_is_ill_conditioned(spark):
    stddevs = np.logspace(0, -11, 12)
    vectors = generate_centred_vectors(stddevs)
    naive_eigvals = np.linalg.eigvalsh(vectors.T @ vectors / len(vectors))
    assert abs(naive_eigvals[0] / stddevs[-1] ** 2 - 1) > 10

    df = table(spark, vectors.tolist())
    whitening = fit_whitening(df)
    assert np.sqrt(whitening.variances) / stddevs == pytest.approx(1, rel=1e-4)
    assert identity_error(df, whitening) < 1e-4


def test_constant_and_linearly_dependent_dimensions_add_no_components(spark):
    independent = generate_centred_vectors(np.array([3.0, 1.0]))
    df = table(
        spark,
        np.column_stack([independent, independent.sum(1), np.full(600, 0.1)]).tolist(),
    )
    whitening = fit_whitening(df)
    assert len(
        whitening.components
    ) == 2 and whitening.explained.sum() == pytest.approx(1)
    assert identity_error(df, whitening) < 1e-9


def test_invalid_vectors_yield_null_and_short_vectors_are_zero_padded(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1e200, 0.0]]
    df = with_conflicting_columns(
        table(spark, [*invalid, [], [0.0, 0.0], [4.0], [1.0, 3.0]])
    )
    df = df.selectExpr("*", "'old' AS whitened", "'other' AS vector")
    whitening = fit_whitening(df)
    assert (whitening.n_rows, whitening.mean.tolist()) == (4, [1.25, 0.75])
    result = whitened(df, whitening)
    assert result[:5] == [None] * 5 and result[5] == pytest.approx(result[6])
    assert np.cov(np.array(result[5:]).T, bias=True) == pytest.approx(np.eye(2))
    assert whiten(df, whitening).columns[2:] == [
        *CONFLICTING_COLUMNS,
        "whitened",
        "vector",
    ]


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]], [[0.1, 0.7]] * 7])
def test_zero_variance_input_has_no_components(spark, vectors):
    df = table(spark, vectors)
    whitening = fit_whitening(df)
    assert (whitening.n_rows, len(whitening.explained)) == (len(vectors), 0)
    assert whitened(df, whitening) == [[]] * len(vectors)
    assert identity_error(df, whitening) == 0
