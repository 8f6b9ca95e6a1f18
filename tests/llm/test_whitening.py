"""Test that refined eigenvectors reach double precision and that whitening matches a NumPy reference."""

from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare.llm import eigen, queries
from reelcare.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.support import make_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(1, 100, 64),
    "pairs closer than single precision": np.repeat(np.arange(1.0, 17), 2)
    + np.tile([0, 1e-9], 16),
    "clusters within clusters": 1
    + np.array([0, 1e-13, 1e-10, 1.001e-10, 1e-6, 1.00001e-6, 1e-3, 1, 1 + 1e-8]),
    "repeated": np.repeat([0.0, 1, 5], 7),
    "graded": 10.0 ** -np.arange(0, 15, 0.5),
    "all equal": np.full(10, 3.0),
    "beyond single range": np.linspace(1, 2, 12) * 1e200,
    "one": np.array([2.0]),
    "many": np.random.default_rng(0).random(400),
}


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def table(vectors):
    return make_df(VECTORS_SCHEMA, enumerate(vectors)).repartition(3)


def whitened(df, model):
    return [
        vector
        for _, vector in sorted(collect_tuples(whiten(df, model), "vec_id", "whitened"))
    ]


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_refines_eigenvectors_from_single_to_double_precision(spectrum):
    matrix, _ = make_matrix_with_spectrum(spectrum)
    with patch.object(np.linalg, "eigh", wraps=np.linalg.eigh) as eigh_spy:
        eigenvalues, eigenvectors = eigen.refined_eigh(matrix)
    assert all(call.args[0].dtype == np.float32 for call in eigh_spy.call_args_list)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() < 1e-14 * spectrum.max()
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * spectrum.max()
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_refinement_resolves_eigenvalue_clusters_below_single_precision():
    matrix, basis = make_matrix_with_spectrum(
        SPECTRA["pairs closer than single precision"]
    )
    _, float32_vectors = np.linalg.eigh(matrix.astype(np.float32))
    _, refined_vectors = eigen.refined_eigh(matrix)
    assert np.abs((basis * float32_vectors).sum(axis=0)).min() < 0.9
    assert np.abs((basis * refined_vectors[:, ::-1]).sum(axis=0)).min() > 1 - 1e-9


def test_whitening_matches_reference_regardless_of_duplicates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 7
    df = table([*vectors.tolist(), *[vectors[0].tolist()] * 150])
    model = fit_whitening(df, components=5)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (
        (vectors - vectors.mean(axis=0))
        @ eigenvectors[:, :-6:-1]
        / np.sqrt(eigenvalues[:-6:-1])
    )
    actual = np.array(whitened(df, model))
    assert np.allclose(
        actual[:300] * np.sign(actual[0] * expected[0]), expected, rtol=0, atol=1e-11
    )
    assert (
        np.allclose(actual[300:], actual[0], rtol=0, atol=1e-14)
        and model.moments.count == 300
    )
    assert np.allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert identity_error(df, model) < 1e-13
    assert identity_error(table((vectors * 2).tolist()), model) == pytest.approx(3)


def test_preserves_precision_with_large_mean():
    offsets = [0, 1, 3, 4, 9, 11, 12]
    df = table([[1e15 + offset] for offset in offsets])
    mean = Fraction(sum(offsets), 7)
    stddev = float(sum((offset - mean) ** 2 for offset in offsets) / 7) ** 0.5
    expected = [[float(offset - mean) / stddev] for offset in offsets]
    assert np.allclose(whitened(df, fit_whitening(df)), expected, rtol=1e-14, atol=0)


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null():
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0], [-0.0, 2.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    df = table([*valid_vectors, *invalid_vectors]).withColumns(
        dict.fromkeys(["vector", "count", "length", "whitened"], F.lit("extra"))
    )
    model, sqrt2 = fit_whitening(df), 2**0.5
    actual = whitened(df, model)
    assert np.allclose(
        actual[:5], [[0, sqrt2], [0, -sqrt2], [sqrt2, 0], [-sqrt2, 0], [sqrt2, 0]]
    )
    assert (
        actual[5:] == [None] * len(invalid_vectors)
        and whiten(df, model).columns == df.columns
    )


def test_whitens_components_with_equal_variances():
    df = table([*np.eye(6).tolist(), *(-np.eye(6)).tolist()])
    model = fit_whitening(df)
    assert np.allclose(model.explained, 1 / 6) and identity_error(df, model) < 1e-14


@pytest.mark.parametrize("count, components", [(0, 0), (1, 0), (2, 1), (5, 4)])
def test_drops_zero_variance_components(count, components):
    df = table((np.random.default_rng(2).normal(size=(count, 20)) + 1e6).tolist())
    model = fit_whitening(df, components=16)
    assert [len(vector) for vector in whitened(df, model)] == [components] * count
    assert len(model.variances) == components and identity_error(df, model) < 1e-12


@pytest.mark.parametrize("count", [0, 1, 40])
def test_model_save_load_round_trip_is_exact(spark, output, count):
    model = fit_whitening(
        table((np.random.default_rng(3).normal(size=(count, 9)) + 1e6).tolist()),
        components=4,
    )
    save_whitening(spark, model, output)
    loaded_model = load_whitening(spark, output)
    model_params = (
        (*m.moments, m.variances, m.components) for m in (model, loaded_model)
    )
    assert all(np.array_equal(saved, loaded) for saved, loaded in zip(*model_params))


def test_reuses_saved_model_and_rejects_incomplete_or_incompatible_model(
    spark, tmp_path, output
):
    table([[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]).write.parquet(
        str(tmp_path / "old/embeddings.parquet")
    )
    table([[3.0, 2.0]]).write.parquet(str(tmp_path / "new/embeddings.parquet"))
    queries.whitened_embeddings(spark, str(tmp_path / "old"), save_model=output)
    result_df = queries.whitened_embeddings(
        spark, str(tmp_path / "new"), use_model=output
    )
    assert np.allclose(collect_tuples(result_df, "whitened"), [[[2**0.5, 3 * 2**0.5]]])
    spark.read.parquet(output).filter("axis = 0").write.parquet(
        str(tmp_path / "damaged")
    )
    with pytest.raises(ValueError, match="whole"):
        load_whitening(spark, str(tmp_path / "damaged"))
    with pytest.raises(ValueError, match="components"):
        queries.whitened_embeddings(
            spark, str(tmp_path / "new"), components=1, use_model=output
        )


def test_invalid_input_raises_descriptive_error():
    with pytest.raises(ValueError, match="positive"):
        fit_whitening(table([]), components=0)
    with pytest.raises(ValueError, match="range of doubles"):
        fit_whitening(table([[1e200], [-1e200]]))
