"""The replayed detector against one that takes files and messages one at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficscope.operators import model_history
from trafficscope.plans import replay
from trafficscope.plans.scoring import extract_feature_vectors

KEY = ["topic", "partition", "offset"]


def to_each(X, centers):
    return np.sqrt(((X[:, None, :] - centers[None]) ** 2).sum(2))


def test_later_files_change_no_earlier_message(spark, data_root, tmp_dir):
    data = f"{data_root}/sf0.01"
    feed = spark.read.parquet(f"{data}/traffic_feed.parquet").where(F.col("offset") % 10 == 0)
    last = spark.read.parquet(f"{data}/training_lines.parquet").agg(F.max("arrived_at")).first()[0]
    got = []
    for name, keep in (("all", F.lit(True)), ("fewer", F.col("arrived_at") < F.lit(last))):
        feed.write.parquet(f"{tmp_dir}/{name}/traffic_feed.parquet")
        for table in ("model_centers", "traffic_arrivals", "training_lines"):
            rows = spark.read.parquet(f"{data}/{table}.parquet")
            (rows.where(keep) if table == "training_lines" else rows).write.parquet(f"{tmp_dir}/{name}/{table}.parquet")
        got.append({tuple(r)[:3]: tuple(r)[3:] for r in replay.replay_live_detector(spark, f"{tmp_dir}/{name}").collect()})
    files = max(r[0] for r in got[0].values())
    before = {k: r for k, r in got[0].items() if r[0] < files}
    assert before and len(before) < len(got[0])
    assert all(got[1][k][0] == r[0] and got[1][k][1] == pytest.approx(r[1]) for k, r in before.items())


def test_versions_shipped_at_once_are_bounded():
    n = model_history.versions_per_pass(100, 38)
    assert n * 100 * 39 * 8 <= model_history.MAX_MODEL_BYTES < (n + 1) * 100 * 39 * 8
