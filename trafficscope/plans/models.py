"""Jobs over stored model versions: restart point, drift, separation, k-means steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.functions.vector import euclidean_distance
from trafficscope.operators.kmeans import (
    kmeans_step, model_rows, split_dying_cluster as split_rule, update_local,
)
from trafficscope.operators.model_batch import ScaledModel, any_record_moves, batch_sums, packed_features
from trafficscope.operators.nearest import assign_clusters, collect_centers
from trafficscope.schema import DEFAULT_DIM, DEFAULT_K
from trafficscope.session import new_run_dir, work_dir
from trafficscope.sinks.model_store import ModelStore
from trafficscope.sources.models import (
    complete_versions, latest_complete_model as newest_complete, model_version, read_model_centers,
)


def latest_complete_model(spark: SparkSession, data_dir: str, below: int | None = None) -> DataFrame:
    """Rows of the newest completely written model version (the restart point)."""
    return newest_complete(read_model_centers(spark, data_dir), below)


def model_drift_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre shift and weight change of every cluster between consecutive complete versions."""
    models = read_model_centers(spark, data_dir)
    versions = complete_versions(models).withColumn(
        "previous_version", F.lag("model_version").over(Window.orderBy("model_version")))
    pairs = versions.filter(F.col("previous_version").isNotNull())
    new = models.join(F.broadcast(pairs), "model_version")
    old = models.select(F.col("model_version").alias("previous_version"), "cluster",
                        F.col("center").alias("old_center"), F.col("weight").alias("old_weight"))
    joined = new.join(old, ["previous_version", "cluster"])
    return joined.select(
        "model_version", "previous_version", "cluster",
        euclidean_distance(F.col("old_center"), F.col("center")).alias("shift"),
        (F.col("weight") - F.col("old_weight")).alias("weight_change"),
    )


def centroid_separation(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """Distance between every pair of centres (i < j) of one model version.

    The output is quadratic in k by definition; it does not grow with the traffic.
    """
    model = model_version(read_model_centers(spark, data_dir), version).select("cluster", "center")
    a = model.select(F.col("cluster").alias("cluster_a"), F.col("center").alias("ca"))
    b = model.select(F.col("cluster").alias("cluster_b"), F.col("center").alias("cb"))
    pairs = a.join(b, F.col("cluster_a") < F.col("cluster_b"))
    return pairs.select("cluster_a", "cluster_b", euclidean_distance(F.col("ca"), F.col("cb")).alias("distance"))


def split_dying_cluster(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Apply the split rule once to a stored model version."""
    return split_rule(model_version(read_model_centers(spark, data_dir), version))


def kmeans_batch_update(spark: SparkSession, data_dir: str, version: int = 3, batch_no: int = 1,
                        decay: float = 0.0) -> DataFrame:
    """One forgetful k-means step of a stored model with one training file, before any split."""
    from trafficscope.plans.training import training_batch_vectors

    model = model_version(read_model_centers(spark, data_dir), version)
    batch = training_batch_vectors(spark, data_dir, batch_no)
    return kmeans_step(model, batch, decay, split=False)


def fit_model(spark: SparkSession, records: DataFrame, start: DataFrame, passes: int = 1,
              decay: float = 0.0, store: ModelStore | None = None, first_version: int = 1,
              until_stable: bool = False, max_passes: int = 50,
              dim: int = DEFAULT_DIM) -> tuple[DataFrame, int]:
    """Repeat the k-means step over the same batch of ``records``.

    Each pass starts from the previous pass's centres and reads the (checkpointed)
    records once.  Tasks add up their own records, and only k rows reach the
    driver, where the update and split rule are applied (as Spark's streaming
    k-means does) and the result is written to ``store`` as a new version.  With ``until_stable``
    the loop stops after the first pass in which no record changes cluster
    from the pass before, or after ``max_passes``.  Returns the final model and
    the number of passes run.
    """
    work_dir(spark)
    records = packed_features(records).checkpoint()
    rows = sorted(start.select("cluster", "center", "weight").collect(), key=lambda r: r["cluster"])
    ids = np.array([r["cluster"] for r in rows], dtype=np.int64)
    C = np.array([r["center"] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    W = np.array([r["weight"] for r in rows], dtype=np.float64)
    previous = counts = None
    limit = max_passes if until_stable else passes
    ran = 0
    for p in range(limit):
        centers, counts_before = C, counts
        sums = batch_sums(records, [ScaledModel(centers)])
        counts = sums.counts[0]
        C, W = update_local(C, W, counts, sums.totals[0], decay)
        ran = p + 1
        if store is not None:
            store.write(model_rows(spark, ids, C, W), first_version + p)
        # clusters of other sizes mean that records moved; only equal sizes call for a look at each record
        if (until_stable and previous is not None and np.array_equal(counts, counts_before)
                and not any_record_moves(records, previous, centers)):
            break
        previous = centers
    model = model_rows(spark, ids, C, W)
    return model, ran


def _history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from trafficscope.plans.history import valid_history_records

    return valid_history_records(spark, data_dir).select("features")


def fit_history_model(spark: SparkSession, data_dir: str, passes: int = 1, start_version: int = 0,
                      store_path: str | None = None) -> DataFrame:
    """Starting model from the archived records, applied to the random starting centres.

    Every pass is written to a model store (a fresh folder under the
    session's checkpoint folder unless ``store_path`` is given).
    """
    models = read_model_centers(spark, data_dir)
    store = ModelStore(spark, store_path or new_run_dir(spark, "history-model"))
    model, _ = fit_model(spark, _history_batch(spark, data_dir), model_version(models, start_version),
                         passes=passes, store=store, first_version=start_version + 1)
    return model.select("cluster", "center", "weight")


def fit_history_until_stable(spark: SparkSession, data_dir: str, start_version: int = 3,
                             max_passes: int = 50, store_path: str | None = None) -> DataFrame:
    """Repeat the k-means step over the archived records until no record changes cluster."""
    models = read_model_centers(spark, data_dir)
    store = ModelStore(spark, store_path or new_run_dir(spark, "stable-model"))
    model, ran = fit_model(spark, _history_batch(spark, data_dir), model_version(models, start_version),
                           store=store, first_version=start_version + 1, until_stable=True,
                           max_passes=max_passes)
    return model.select("cluster", "center", "weight", F.lit(ran).cast("int").alias("passes"))


def model_cost_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the archived records, per complete version."""
    models = read_model_centers(spark, data_dir)
    versions = [r["model_version"] for r in complete_versions(models).orderBy("model_version").collect()]
    records = _history_batch(spark, data_dir)
    scored = records
    for v in versions:
        centers = collect_centers(model_version(models, v))
        scored = assign_clusters(scored, centers, "features", f"__c{v}", f"__d{v}")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(f"__d{v}") * F.col(f"__d{v}")).alias(f"cost{v}")
                                            for v in versions]
    totals = scored.agg(*aggs)
    if not versions:
        return spark.createDataFrame([], "model_version bigint, n bigint, cost double")
    stack = F.explode(F.array(*[F.struct(F.lit(v).cast("bigint").alias("model_version"),
                                         F.col(f"cost{v}").alias("cost")) for v in versions]))
    return totals.select("n", stack.alias("s")).select("s.model_version", "n", "s.cost")
