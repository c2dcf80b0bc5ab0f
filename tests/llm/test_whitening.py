from fractions import Fraction

import numpy as np
import pytest

from timeclerk.llm import whitening

ROWS = "vec_id long, embedding array<float>"


def whole(vectors):
    return [[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in vector] for vector in vectors]


def check(rows, vectors, ids):
    """Compares all columns with exact sums and a plain eigendecomposition."""
    x = whole(vectors)
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(row, sums)] for row in x])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    shown = min(8, int((values > 1e-12 * values.sum()).sum()))
    assert len(rows) == n * shown
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(row, sums)) for i, row in zip(ids, x)}
    for component in range(1, shown + 1):
        found = {r.vec_id: r for r in rows if r.component == component}
        expected = dict(zip(ids, centred @ directions[:, component - 1] / np.sqrt(values[component - 1])))
        sign = np.sign(sum(found[i].whitened * expected[i] for i in ids))
        for i in ids:
            assert found[i].whitened == pytest.approx(sign * expected[i], abs=1e-7)
            assert found[i].deviation == deviations[i]
            assert found[i].n == n
            assert found[i].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
            assert 0 <= found[i].identity_error < 1e-8


def test_matches_eigendecomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)
    vectors[:, 11] = vectors[:, 0] + vectors[:, 1] * 0.5 + random.normal(size=300) * 0.01
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [float("nan")] + [1.0] * 11), (904, [None] + [1.0] * 11)]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, *odd, (905, [float("-inf")] + [0.0] * 11)], ROWS)
    frame = frame.selectExpr("*", "'x' as component", "1 as key", "2 as vector").repartition(5)
    check(whitening.whiten(frame).collect(), vectors, range(300))


def test_vectors_in_few_dimensions(spark):
    """Only three directions have any variance."""
    random = np.random.default_rng(4)
    grid = random.integers(-3, 4, (200, 3)) * np.array([4, 2, 1])
    vectors = grid @ np.array([[1, 0, 0, 1, 0], [0, 1, 0, 0, 1], [0, 0, 1, 0, 0]])
    rows = [(i, [float(c) for c in vector]) for i, vector in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.component for r in found} == {1, 2, 3}
    check(found, vectors, range(200))


def test_none_and_one(spark):
    assert whitening.whiten(spark.createDataFrame([], ROWS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], ROWS)).count() == 0


def test_whole_table(spark, data_dir):
    found = whitening.embedding_components(spark, data_dir)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    check(found.collect(), [r.embedding for r in vectors], [r.vec_id for r in vectors])
