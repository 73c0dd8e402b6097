"""Fitting, statistics and scoring share one model store; each batch is judged by what came before it."""

import os

import pytest

from trafficscope.plans.history import build_cluster_stats
from trafficscope.plans.models import fit_history_model
from trafficscope.plans.scoring import score_traffic_batch
from trafficscope.sources.traffic import read_traffic_stream


def test_fitted_model_and_its_statistics_score_traffic(spark, small_dir, tmp_dir):
    fit_history_model(spark, small_dir, store_path=tmp_dir)
    built = {r["cluster"]: r["mean_distance"] for r in
             build_cluster_stats(spark, small_dir, model_version=1, store_path=tmp_dir).collect()}
    scored = score_traffic_batch(spark, small_dir, store_path=tmp_dir).collect()
    assert scored and len(scored) == score_traffic_batch(spark, small_dir).count()
    for r in scored:
        assert r["threshold"] == pytest.approx(built.get(r["cluster"]))
        above = r["threshold"] is not None and r["distance"] > r["threshold"]
        assert r["verdict"] == ("anomalous" if above else "normal")


def _in_batches(spark, data_dir, folder, n):
    """The stored feed as a stream of ``n`` batches that share no message."""
    spark.read.parquet(f"{data_dir}/traffic_feed.parquet").repartition(n, "offset").write.parquet(folder)
    return read_traffic_stream(spark, "parquet", folder, max_files_per_trigger=1)


def _distances(rows):
    return {(r["topic"], r["partition"], r["offset"]): (r["cluster"], r["distance"]) for r in rows.collect()}
