"""Test FEAST against a dense eigensolver and check that whitening yields identity covariance."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridprep.llm import feast, jobs
from gridprep.llm.whitening import Whitening
from tests.llm.corpora import assert_extra_columns_pass_through
from tests.support import create_df, collect_sorted_rows

SPECTRA = {
    "flat": np.linspace(80, 50, 64),
    "nine decades": np.geomspace(1e4, 1e-5, 12),
    "all equal": np.ones(40),
    "ties at the cut": np.repeat([9.0, 4.0, 1.0], [14, 30, 6]),
    "tight cluster": 1 + 1e-10 * np.arange(50)[::-1],
    "low rank": np.append([5.0, 3.0, 2.0], np.zeros(30)),
    "one dimension": np.array([7.0]),
    "power law": 1 / np.arange(1, 201),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def embeddings(spark, vectors, element_type="double"):
    return create_df(
        spark, f"vec_id long, embedding array<{element_type}>", list(enumerate(vectors))
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_are_accurate_and_complete(name):
    spectrum = SPECTRA[name]
    for matrix in [
        np.diag(spectrum),
        *(make_matrix_with_spectrum(spectrum, seed)[0] for seed in range(5)),
    ]:
        eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, 16)
        tolerance = 1e-13 * spectrum[0]
        np.testing.assert_allclose(
            eigenvalues, spectrum[spectrum > 0][:16], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-7
        )


def test_inertia_counts_eigenvalues_above_any_shift():
    spectrum = np.random.default_rng(1).standard_normal(50)
    shifts = np.linspace(-3, 3, 200)
    counts = feast.EigenvalueCounter(make_matrix_with_spectrum(spectrum)[0]).n_above(
        shifts
    )
    np.testing.assert_array_equal(counts, (spectrum > shifts[:, None]).sum(1))


def test_spectral_projector_selects_eigenspace_within_interval():
    matrix, basis = make_matrix_with_spectrum(np.array([9.0, 5.2, 4.9, 1.0]))
    subspace = basis[:, 1:3]
    projector = feast.spectral_projector(matrix, 4, 6)
    np.testing.assert_allclose(projector, subspace @ subspace.T, atol=1e-12)


def test_missing_eigenpair_raises_error(monkeypatch):
    incomplete_projector = np.diag([0.0, 1, 1])
    monkeypatch.setattr(feast, "spectral_projector", lambda *_: incomplete_projector)
    with pytest.raises(ArithmeticError, match="of the . eigenvalues"):
        feast.leading_eigenpairs(np.diag([1.0, 1.0, 1e6]), 3)


def test_preserves_precision_with_large_mean_and_nulls_invalid_vectors(cluster_like):
    rng = np.random.default_rng(2)
    valid_vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e9
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        *([x, *[0.0] * 5] for x in (None, math.nan, -math.inf, 1e200)),
    ]
    df = embeddings(
        cluster_like, [*valid_vectors.tolist(), *invalid_vectors]
    ).repartition(7)
    model = Whitening.fit(df, n_components=4)
    expected = np.linalg.eigvalsh(np.cov(valid_vectors.T - 1e9, bias=True))[::-1]
    np.testing.assert_allclose(
        model.explained, expected[:4] / expected.sum(), rtol=1e-10
    )
    whitened = [
        vector
        for _, vector in collect_sorted_rows(model.transform(df), "vec_id", "whitened")
    ]
    assert whitened[300:] == [None] * len(invalid_vectors)
    covariance = np.cov(whitened[:300], rowvar=False, bias=True)
    np.testing.assert_allclose(covariance, np.eye(4), atol=1e-9)
    assert model.identity_error(df) < 1e-9
    scaled_df = embeddings(cluster_like, (2 * valid_vectors).tolist())
    assert model.identity_error(scaled_df) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.0, 0.0], [1.0, 2.0], [2.0, 4.0]], 1),
    ],
    ids=["empty", "null", "copies", "on a line"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = embeddings(spark, vectors)
    model = Whitening.fit(df)
    assert len(model.explained) == n_components
    lengths = [
        x and len(x) for (x,) in collect_sorted_rows(model.transform(df), "whitened")
    ]
    assert [length or 0 for length in lengths] == [n_components] * len(vectors)


def test_preserves_extra_columns(spark):
    embeddings_df = embeddings(spark, [[0.0, 1.0], [2.0, 0.0], [5.0, 5.0], None])
    assert_extra_columns_pass_through(
        lambda df: Whitening.fit(df).transform(df),
        embeddings_df,
        ["vector", "length", "count"],
    )


def test_job_matches_dense_eigensolver_on_distinct_quantized_vectors(
    spark, tiny, tmp_path
):
    vectors = pq.read_table(f"{tiny}/embeddings.parquet")["embedding"].to_pylist()
    vectors += [vectors[0]] * 200
    input_df = embeddings(
        spark, [*vectors, None, [math.nan] * 64, [None] * 64], "float"
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_pdf = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    points = np.unique(quantized, axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((quantized - points.mean(0)) @ components / np.sqrt(eigenvalues))[
        :, :-17:-1
    ]
    pivoted_pdf = result_pdf.pivot(index="vec_id", columns="component")
    assert list(pivoted_pdf["whitened"].columns) == list(range(1, 17))
    signs = np.sign((pivoted_pdf["whitened"].to_numpy() * expected).sum(0))
    np.testing.assert_allclose(pivoted_pdf["whitened"], expected * signs, atol=1e-8)
    np.testing.assert_allclose(
        pivoted_pdf["explained"].iloc[0], (eigenvalues / eigenvalues.sum())[:-17:-1]
    )
    deviations = ((len(points) * quantized - points.sum(0)) ** 2).sum(1)
    np.testing.assert_array_equal(pivoted_pdf["deviation"][1], deviations)
    assert set(result_pdf["n"]) == {len(points)}
    assert (
        result_pdf["identity_error"].nunique() == 1
        and result_pdf["identity_error"][0] < 1e-12
    )


def test_job_returns_no_rows_for_empty_input(spark, tmp_path):
    embeddings(spark, [], "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
