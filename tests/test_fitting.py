"""Models fitted together, published with their statistics, and trained from a watched folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from trafficscope.plans.history import build_cluster_stats, valid_history_records
from trafficscope.plans.models import fit_history_model
from trafficscope.plans.scoring import score_traffic_batch
from trafficscope.sinks.model_store import ModelStore


@pytest.fixture(scope="module")
def archive(spark, small_dir):
    return valid_history_records(spark, small_dir).select("label", "features").toPandas()


@pytest.fixture(scope="module")
def start(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/model_centers.parquet").where("model_version = 0").orderBy("cluster").collect()
    return np.array([r.center for r in rows])


def nearest_directly(X, C):
    squared = ((X[:, None, :] - C[None]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), squared.min(axis=1)


def test_a_model_is_published_only_with_its_statistics(spark, tmp_dir):
    store = ModelStore(spark, tmp_dir, k=1, dim=1)
    model = spark.createDataFrame([(0, [1.0], 1.0)], "cluster int, center array<double>, weight double")
    stats = spark.createDataFrame([(0, 2.0, 3.0)], "cluster int, mean_distance double, stddev_distance double")
    store.publish(model, stats, 1)
    store.write(model, 2)
    assert (store.latest_complete_version(), store.latest_published_version()) == (2, 1)
    broken = spark.range(1).select(F.raise_error(F.lit("a made-up failure")).cast("int").alias("cluster"),
                                   F.array(F.lit(1.0)).alias("center"), F.lit(1.0).alias("weight"))
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(broken, stats, 3)  # the statistics are there, the model is not
    assert store.latest_published_version() == 1
    store.publish(model, stats, 3)
    assert store.latest_published_version() == 3


@pytest.fixture(scope="module")
def split_archive(spark, small_dir, tmp_path_factory):
    """The stored archive dealt over three files, one of them without a valid record."""
    folder = str(tmp_path_factory.mktemp("archive"))
    lines = spark.read.parquet(f"{small_dir}/history_lines.parquet")
    name = F.when(F.col("line_no") % 3 == 0, "b/second part.csv").otherwise("a/first.csv")
    broken = spark.createDataFrame([("c/none.csv", 1, "not a record")], "file_name string, line_no long, line string")
    lines.withColumn("file_name", name).unionByName(broken).write.parquet(f"{folder}/history_lines.parquet")
    spark.read.parquet(f"{small_dir}/model_centers.parquet").write.parquet(f"{folder}/model_centers.parquet")
    return folder
