import numpy as np

from pyspark.sql import functions as F

from tallyflow.llm import neighbours

KIND = "vec_id long, embedding array<float>, query string"


def test_chi_square_quantiles():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 1e-3
    assert abs(neighbours.chi_square_quantile(0.5, 2) - 1.3863) < 1e-3


def test_nearest_are_found_among_odd_vectors_and_many_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    vectors[1000:2000] = vectors[1000]  # a third of all rows are copies
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), "q") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    table = spark.createDataFrame(rows + [(3000 + 50 * i, v, None) for i, v in enumerate(odd)], KIND)
    settings = neighbours.Settings(block_rows=200, sample=1000)
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=5, settings=settings).toPandas()
    exact, right, total = vectors.astype(np.float64), 0, 0
    assert set(found["query_id"]) == set(range(0, 3000, 50))
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        assert np.allclose(own["score"], distance[own["vec_id"]])
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:5]
        right, total = right + len(set(best) & set(own["vec_id"])), total + 5
        assert own.sort_values("rank")["score"].is_monotonic_increasing and list(own.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
        if 1000 <= query < 2000:
            assert own.sort_values("rank")["vec_id"].tolist() == best.tolist()
    assert right / total >= 0.95


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0, 3.0], ""), (1, [1.0, 3.0], "")], KIND)
    rows = neighbours.nearest(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 1, 1.0), (2, 1, 1.0)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0
