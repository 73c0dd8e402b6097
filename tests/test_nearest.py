import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from trafficscope.operators.nearest import Centers, assign_clusters, nearest


def test_nearest_matches_brute_force():
    rng = np.random.default_rng(7)
    X = rng.normal(size=(500, 5)) * 1000
    C = rng.normal(size=(9, 5)) * 1000
    j, sq = nearest(X, C)
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)
    assert (j == d.argmin(axis=1)).all()
    assert np.allclose(sq, d.min(axis=1))


def test_ties_go_to_lowest_index_and_nan_rows_are_unassigned():
    C = np.array([[0.0, 0.0], [2.0, 0.0]])
    X = np.array([[1.0, 0.0], [np.nan, 0.0]])
    j, sq = nearest(X, C)
    assert j[0] == 0 and sq[0] == 1.0
    assert j[1] == -1 and np.isnan(sq[1])


def test_assign_clusters_uses_cluster_ids(spark):
    centers = Centers(ids=np.array([3, 7]), matrix=np.array([[0.0, 0.0], [10.0, 10.0]]))
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [9.0, 9.0]), (3, [1.0]), (4, None)],
                               "id int, features array<double>")
    rows = {r["id"]: r for r in assign_clusters(df, centers).collect()}
    assert rows[1]["cluster"] == 3 and abs(rows[1]["distance"] - 2 ** 0.5) < 1e-12
    assert rows[2]["cluster"] == 7
    assert rows[3]["cluster"] is None and rows[4]["cluster"] is None


def test_result_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    data = [(i, rng.normal(size=4).tolist()) for i in range(300)]
    centers = Centers(ids=np.arange(6), matrix=rng.normal(size=(6, 4)))
    df = spark.createDataFrame(data, "id int, features array<double>")
    a = {r["id"]: r["cluster"] for r in assign_clusters(df.repartition(1), centers).collect()}
    b = {r["id"]: r["cluster"] for r in assign_clusters(df.repartition(7), centers).collect()}
    assert a == b
    assert assign_clusters(df, centers).filter(F.col("cluster").isNull()).count() == 0


def test_twin_centres_are_compared_exactly_without_all_the_others():
    rng = np.random.default_rng(5)
    C = rng.normal(size=(1000, 38)) * 100
    C[700] = C[20] + 1e-14 * np.abs(C[20])
    X = np.repeat(C[[20, 700]], 1000, axis=0)
    tracemalloc.start()
    j, sq = nearest(X, C)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (j == np.repeat([20, 700], 1000)).all() and (sq == 0).all()
    assert peak < 8 * 2**20  # all exact differences at once take 16 MB a block and more


def test_filters_on_the_cluster_do_not_run_the_kernel_again(spark):
    centers = Centers(ids=np.array([3, 7]), matrix=np.array([[0.0, 0.0], [10.0, 10.0]]))
    df = spark.createDataFrame([([1.0, 1.0],), ([9.0, 9.0],), ([8.0, 9.0],)], "features array<double>")
    counts = assign_clusters(df, centers).groupBy("cluster").count()
    joined = spark.range(9).select(F.col("id").cast("int").alias("cluster")).join(counts, "cluster", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [") == 1
    assert {r["cluster"]: r["count"] for r in joined.dropna().collect()} == {3: 1, 7: 2}
