import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook.llm import queries, row_blocks
from meterbook.llm.whitening import (
    Moments,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.support import NAN

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
INVALID_VECTORS = [
    None,
    [1, None, 2],
    [NAN, 1, 2],
    [1, float("inf"), 2],
    [1, 2, float("-inf")],
]


def make_embedding_table(vectors):
    return pa.table([[n or None for n in range(len(vectors))], vectors], SCHEMA)


def embeddings(spark, vectors):
    df = spark.createDataFrame(make_embedding_table(vectors)).repartition(3)
    return df.selectExpr(
        "*", *(f"'kept' AS {name}" for name in ("row", "vector", "whitened"))
    )


def test_matches_numpy_across_blocks_and_slabs_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_ENTRIES", 6 * 7)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_SLAB", 32)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e8
    points[:130] = points[0]
    embeddings_df = embeddings(spark, [*points.tolist(), *INVALID_VECTORS])
    model = fit_whitening(embeddings_df)
    covariance = np.cov(points.T, bias=True)
    assert model.count == 400 and model.explained.sum() == pytest.approx(1)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1])
    assert model.matrix.T @ covariance @ model.matrix == pytest.approx(
        np.eye(6), abs=1e-8
    )

    whitened_df = whiten(embeddings_df, model)
    assert whitened_df.columns == ["vec_id", "row", "vector", "whitened"]
    actual = whitened_df.orderBy("vec_id").collect()
    assert [row[:3] for row in actual] == [
        (n or None, "kept", "kept") for n in range(400)
    ]
    expected = (points - model.mean) @ model.matrix
    assert np.array([row.whitened for row in actual]) == pytest.approx(expected)
    assert identity_error(whitened_df, 6) < 1e-8


def test_merging_saved_and_new_moments_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(90, 4)) @ rng.normal(size=(4, 4)) + [1e7, 1e7, 1e7, 0]
    # The first batch has fewer dimensions and a different mean.
    points[:30] = (points[:30] + 5) * [1, 1, 1, 0]
    moments_path = f"{tmp_path}/moments.npz"
    compute_moments(embeddings(spark, points[:30, :3].tolist())).save(
        spark, moments_path
    )
    new_moments, empty_moments = (
        compute_moments(embeddings(spark, v))
        for v in (points[30:].tolist(), INVALID_VECTORS)
    )
    assert not (empty_moments + empty_moments).whitening().variances.size

    model = (
        empty_moments + Moments.open(spark, moments_path) + new_moments + empty_moments
    ).whitening(3)
    covariance = np.cov(points.T, bias=True)
    assert model.count == 90 and model.mean == pytest.approx(
        points.mean(axis=0), rel=1e-12
    )
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[:0:-1])
    assert model.matrix.T @ covariance @ model.matrix == pytest.approx(
        np.eye(3), abs=1e-7
    )


@pytest.mark.parametrize(
    ("vectors", "variances", "lengths"),
    [
        ([], [], []),
        ([[], *INVALID_VECTORS], [], [0]),
        ([[0.1, 0.7]] * 3, [], [0, 0, 0]),
        ([[0, 0, 0], [2, 4, 4]], [9], [1, 1]),
        ([[1], [-1], [0, 1], [0, -1], []], [0.4, 0.4], [2.5, 2.5, 2.5, 2.5, 0]),
    ],
    ids=["no row", "no entry", "one point", "a line", "ties and short vectors"],
)
def test_drops_zero_variance_components(spark, vectors, variances, lengths):
    embeddings_df = embeddings(spark, vectors)
    model = fit_whitening(embeddings_df, components=4)
    assert model.variances.tolist() == pytest.approx(variances)
    actual = whiten(embeddings_df, model).orderBy("vec_id").collect()
    assert [sum(c * c for c in row.whitened) for row in actual] == pytest.approx(
        lengths
    )
    assert whiten(embeddings_df.limit(0), model).isEmpty()


def test_query_deduplicates_vectors_before_fitting(spark, small_data, tmp_path):
    vectors = pq.read_table(f"{small_data}/embeddings.parquet")["embedding"].to_pylist()
    vectors += [vectors[0]] * 200
    pq.write_table(
        make_embedding_table(vectors + INVALID_VECTORS), tmp_path / "embeddings.parquet"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    _, component, n, deviation, whitened, explained, error = (
        column.to_numpy().reshape(-1, 4) for column in result_df.toArrow().columns
    )

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (x - distinct.mean(axis=0)) @ eigenvectors[:, :4] / np.sqrt(variances[:4])
    )
    assert (component == [1, 2, 3, 4]).all() and (n == len(distinct)).all()
    assert (
        deviation.T == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert explained[0] == pytest.approx(variances[:4] / variances.sum())
    assert 0 <= error.min() == error.max() < 1e-12


@pytest.mark.parametrize(
    ("vectors", "rows"), [([], 0), ([[1, 2]], 0), ([[1e30], [-1e30]], 2)]
)
def test_query_handles_too_few_vectors_and_overflow(spark, tmp_path, vectors, rows):
    pq.write_table(make_embedding_table(vectors), tmp_path / "embeddings.parquet")
    actual = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert [(row.component, row.deviation) for row in actual] == [(1, None)] * rows
