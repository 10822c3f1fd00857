"""Test whitening against exact rational arithmetic and LAPACK."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.spectrum import (
    characteristic_polynomial,
    leading_eigenpairs,
    count_roots_above,
)
from closebook.llm.whitening import (
    fit_whitening_from_moments,
    fit_whitening,
    identity_error,
    compute_moment_table,
    whiten,
)
from closebook.session import map_concurrently
from tests.llm.corpus import create_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@st.composite
def scatter_matrices(draw) -> np.ndarray:
    shape = draw(st.integers(1, 8)), draw(st.integers(1, 7))
    bound = draw(st.sampled_from([1, 3, 10**17]))
    rng = np.random.default_rng(draw(st.integers(0)))
    points = (
        rng.integers(-bound, bound + 1, shape) * rng.integers(0, 2, shape)
    ).astype(object)
    return points.T @ points


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    polynomial, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + polynomial[-1] * np.identity(len(matrix), object))
        polynomial.append(-power.trace() // step)
    return polynomial


@settings(deadline=None, database=None)
@given(scatter_matrices())
def test_characteristic_polynomial_is_exact(matrix):
    assert characteristic_polynomial(matrix) == reference_characteristic_polynomial(
        matrix
    )


@settings(deadline=None, database=None, max_examples=50)
@given(scatter_matrices())
def test_eigenpairs_reconstruct_matrix(matrix):
    pairs = leading_eigenpairs(matrix, len(matrix))
    eigenvalues = [float(pair.value) for pair in pairs]
    eigenvectors = np.array([pair.vector for pair in pairs], float).reshape(
        -1, len(matrix)
    )
    assert eigenvalues == sorted(eigenvalues, reverse=True)
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.identity(len(pairs)), atol=1e-14
    )
    reconstructed = eigenvectors.T * eigenvalues @ eigenvectors
    np.testing.assert_allclose(
        reconstructed, matrix.astype(float), atol=1e-14 * matrix.trace()
    )


def test_separates_roots_closer_than_double_precision():
    matrix = np.diag(np.array([10**30, 10**30 + 1, 10**30, 3, 0], object))
    polynomial = characteristic_polynomial(matrix)
    assert [count_roots_above(polynomial, Fraction(n)) for n in (0, 3, 10**30)] == [
        4,
        3,
        1,
    ]
    first, *repeated, last = leading_eigenpairs(matrix, 5)
    assert [round(pair.value) for pair in (first, *repeated, last)] == [
        10**30 + 1,
        10**30,
        10**30,
        3,
    ]
    np.testing.assert_allclose(first.vector.astype(float), [0, 1, 0, 0, 0], atol=1e-20)
    assert abs(repeated[0].vector @ repeated[1].vector) < 1e-20


def check_query(spark, data_dir: str, vectors: list[tuple]) -> None:
    dim = max(len(vector) for _, vector in vectors)
    padded = (vector + [0] * (dim - len(vector)) for _, vector in vectors)
    quantized = [
        [math.floor(1024 * entry) + 100_000 for entry in vector] for vector in padded
    ]
    points = np.array(quantized, object)
    count = len(vectors)
    centered = count * points - points.sum(axis=0)
    eigenvalues, axes = np.linalg.eigh((centered.T @ centered).astype(float) / count**3)
    explained, eigenvalues, axes = (
        eigenvalues[::-1] / eigenvalues.sum(),
        eigenvalues[::-1][:8],
        axes[:, ::-1][:, :8],
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(eigenvalues))])
    coordinates = centered.astype(float) / count @ axes / np.sqrt(eigenvalues)

    rows = queries.whitened_embeddings(spark, data_dir).collect()
    index_by_id = {vec_id: index for index, (vec_id, _) in enumerate(vectors)}
    expected_keys = [
        (vec_id, n + 1) for vec_id, _ in vectors for n in range(len(eigenvalues))
    ]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(
        expected_keys, key=repr
    )
    for row in rows:
        index, axis = index_by_id[row.vec_id], row.component - 1
        assert (row.n, row.deviation) == (count, sum(centered[index] ** 2))
        assert row.whitened == pytest.approx(coordinates[index, axis], abs=1e-9)
        assert row.explained == pytest.approx(explained[axis], rel=1e-12)
        assert row.identity_error < 1e-12


def test_query_matches_lapack(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    check_query(spark, sample_dir, embeddings_df.collect())


def test_query_drops_invalid_pads_short_and_keeps_duplicate_vectors(spark, tmp_path):
    valid_rows = list(enumerate(np.random.default_rng(2).normal(size=(40, 5)).tolist()))
    valid_rows += [valid_rows[0], (None, [1.0] * 5), (50, []), (51, [-0.0001, 2.0])]
    invalid_rows = enumerate(
        [None, [None, 1.0], [math.nan], [math.inf] * 9, [1.0, -math.inf]], 100
    )
    df = with_conflicting_columns(
        create_df(spark, [*valid_rows, *invalid_rows], EMBEDDINGS_SCHEMA)
    ).drop("nothing")
    df.repartition(12).write.parquet(f"{tmp_path}/embeddings.parquet")
    check_query(spark, str(tmp_path), valid_rows)


def test_whitens_ill_conditioned_and_degenerate_inputs(spark):
    noise = np.random.default_rng(3).normal(size=(50, 4))
    cases = [
        (np.concatenate([np.identity(4), -np.identity(4)]), 4),
        (noise + 1e11, 4),
        (noise + 1e11 * noise[:, :1], 4),
        (np.concatenate([noise, [[3e38, -3e38, 0, 1e300]]]), 4),
        (np.floor(noise[:, :1] * 9) * [1, 2, 0, -1], 1),
        (np.ones((5, 4)), 0),
        (np.ones((3, 0)), 0),
        (np.ones((0, 4)), 0),
    ]

    def check_case(case: tuple[np.ndarray, int]) -> None:
        points, rank = case
        df = with_conflicting_columns(
            create_df(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
        )
        model = fit_whitening(df)
        whitened_df = whiten(df, model)
        assert (model.count, len(model.components)) == (len(points), rank)
        assert sum(model.explained) == pytest.approx(min(rank, 1))
        assert identity_error(whitened_df, rank) < 1e-9
        actual = whitened_df.selectExpr("size(whitened)", "row").collect()
        assert actual == [(rank, "row")] * len(points)

    map_concurrently(spark, check_case, cases)


def test_fit_from_stored_batch_moments_equals_direct_fit(spark, tmp_path):
    rng = np.random.default_rng(4)
    narrow_df, wide_df, outlier_df = (
        create_df(
            spark,
            list(enumerate((magnitude * rng.normal(size=(30, dim))).tolist())),
            EMBEDDINGS_SCHEMA,
        )
        for magnitude, dim in ((1, 3), (1, 5), (1e30, 5))
    )
    batch_moments = [
        compute_moment_table(df)
        for df in (narrow_df, wide_df.union(outlier_df), wide_df.limit(0))
    ]
    for moments_df in (*batch_moments, compute_moment_table(outlier_df, removed=True)):
        moments_df.write.parquet(str(tmp_path), "append")
    stored_df = spark.read.parquet(str(tmp_path))

    incremental_fit, direct_fit = (
        (
            model.count,
            model.trace,
            list(model.sums),
            [(e, list(v)) for e, v in model.components],
        )
        for model in (
            fit_whitening_from_moments(stored_df),
            fit_whitening(narrow_df.union(wide_df)),
        )
    )
    assert incremental_fit == direct_fit and len(incremental_fit[-1]) == 5
    with pytest.raises(ValueError, match="scales"):
        fit_whitening_from_moments(
            stored_df.union(compute_moment_table(wide_df, scale=256))
        )
    with pytest.raises(ValueError, match="never added"):
        fit_whitening_from_moments(
            stored_df.union(compute_moment_table(outlier_df, removed=True))
        )


def test_deviation_stays_exact_on_long_overflow(spark, tmp_path):
    df = create_df(spark, [(1, [0.0]), (2, [2.0**30])], EMBEDDINGS_SCHEMA)
    df.write.parquet(f"{tmp_path}/wide/embeddings.parquet")
    actual = sorted(queries.whitened_embeddings(spark, f"{tmp_path}/wide").collect())
    assert [(r.deviation, r.wide_deviation, r.whitened) for r in actual] == [
        (None, 2**80, -1),
        (None, 2**80, 1),
    ]
    df.limit(0).write.parquet(f"{tmp_path}/empty/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{tmp_path}/empty").collect() == []
