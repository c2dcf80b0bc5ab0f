import math

import numpy as np
from pyspark.sql import functions as F

from timeclerk.llm import nearest_neighbours as search
from timeclerk.llm.hilbert import hilbert_keys


def test_the_curve_moves_one_step_at_a_time():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    along = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_recall_order_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "clash")]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16]
    rows += [(2000 + 20 * i, v, "clash") for i, v in enumerate(odd)] + [(None, [1.0] * 16, "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        own = found[found.query_id == query].sort_values("rank")
        scores = vectors @ vectors[query]
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own.vec_id)
        np.testing.assert_allclose(own.score, scores[own.vec_id], rtol=1e-12)
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -np.round(scores, 10)))[:20]) & set(own.vec_id))
    assert len(found) == 75 * 20 and hits >= 0.9 * len(found)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in search.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2, 3]
    assert search.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_recall_with_one_long_vector(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search.nearest_neighbours(table, F.col("vec_id") % 40 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own.vec_id))
    assert hits >= 0.9 * 20 * 100
